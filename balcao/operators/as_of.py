"""As-of (point-in-time) join: match each fact to the state in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hour,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from balcao.operators.frames import union_all
from balcao.operators.joins import estimate_salt_buckets


def _latest_state(*partition_cols: str, order: Sequence[str]) -> Column:
    """Forward-fill `_state`. Fact rows have a null state and sort after state rows on ties."""
    window = Window.partitionBy(*partition_cols).orderBy(*order, isnull("_state"))
    return last("_state", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Left join each fact to the latest state for its key at or before its timestamp.

    Facts and states are unioned and sorted, so each fact matches at most one state. To mitigate
    skew, hot keys are split into hourly buckets, each seeded with the last state of earlier buckets.

    Args:
        facts: Rows containing the key and time columns.
        states: State history, with at most one row per key and timestamp.
        key_cols: Join key columns. Hot keys are detected on the first column.
        time_col: Non-null time column present on both sides.
        profile: Optional cheaper DataFrame for detecting hot keys, as in `lookup`.
    """
    hot_keys = list(
        estimate_salt_buckets(facts if profile is None else profile, key_cols[0])
    )
    epoch_hour = unix_date(to_date(time_col)) * 24 + hour(time_col)
    time_bucket = when(col(key_cols[0]).isin(hot_keys), epoch_hour).alias("_cell")
    value_cols = [name for name in states.columns if name not in (*key_cols, time_col)]
    facts = facts.select("*", time_bucket)
    states = states.select(
        *key_cols, time_col, time_bucket, struct(*value_cols).alias("_state")
    )

    last_state_in_bucket = F.max(when(isnotnull("_state"), struct(time_col, "_state")))[
        "_state"
    ]
    initial_states = (
        union_all([facts.select(*key_cols, "_cell"), states])
        .filter(col(key_cols[0]).isin(hot_keys))
        .groupBy(*key_cols, "_cell")
        .agg(last_state_in_bucket.alias("_state"))
        .withColumn(
            "_state", lag("_state").over(Window.partitionBy(*key_cols).orderBy("_cell"))
        )
        .withColumn("_state", _latest_state(*key_cols, order=["_cell"]))
    )
    # Initial states have a null timestamp, so they sort first in their hourly bucket.
    return (
        union_all([facts.withColumn("_is_fact", lit(True)), states, initial_states])
        .withColumn("_state", _latest_state(*key_cols, "_cell", order=[time_col]))
        .filter("_is_fact")
        .select(*facts.drop("_cell").columns, "_state.*")
    )
