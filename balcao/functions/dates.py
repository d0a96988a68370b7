"""Date and time expressions. Timestamps are UTC `timestamp_ntz` and ignore the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    dayofweek,
    element_at,
    hour,
    lit,
    substring,
    timestamp_add,
    to_date,
    trim,
    when,
)

from balcao.functions.columns import ColumnOrName, column
from balcao.policy import Period

_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"
)


def utc_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal. `lit` alone would apply the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp; return null for other formats or invalid dates.

    The time, fractional seconds and offset are optional. A missing offset defaults to UTC.
    """
    text = trim(text)
    local_ts = text.try_cast("timestamp_ntz")
    suffix = substring(text, -6, 6)
    has_offset = suffix.contains(":") & (
        suffix.startswith("+") | suffix.startswith("-")
    )
    utc_ts = convert_timezone(suffix, lit("UTC"), local_ts)
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), when(has_offset, utc_ts).otherwise(local_ts)
    )


def weekday_name(date_col: ColumnOrName, day_names: Sequence[str]) -> Column:
    """Look up the weekday in `day_names` (Sunday first), independently of the JVM locale."""
    return element_at(lit(list(day_names)), dayofweek(date_col))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would convert via the session time zone."""
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def in_period(date_col: ColumnOrName, period: Period | None) -> Column:
    """Check whether a date is within `period`, inclusive. Always true if `period` is None."""
    return column(date_col).between(period.start, period.end) if period else lit(True)
