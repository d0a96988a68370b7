"""Helpers for referencing and aliasing columns and exploding records into rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record.

    Unlike `unpivot`, this supports multiple value columns and preserves the input partitioning.
    """
    return inline(array(*(struct(*alias_columns(record)) for record in records)))
