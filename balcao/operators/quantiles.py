"""Quantiles for groups that may be far too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from balcao.functions.columns import alias_columns
from balcao.operators.joins import lookup
from balcao.scratch import with_known_size

# The rank error of `percentile_approx` is at most the group size divided by this number.
_ACCURACY = 10_000


def compute_approx_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    **aggregates: Column,
) -> DataFrame:
    """Return one observed value per group and `percentil`, with a rank error of at most 0.01%.

    `aggregates` are exact per-group aggregates computed in the same pass.
    """
    estimates = percentile_approx(value_col, [p / 100 for p in percentiles], _ACCURACY)
    by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        df.groupBy(group_col)
        .agg(by_percentile.alias("_found"), *alias_columns(aggregates))
        .select(group_col, *aggregates, explode("_found").alias("percentil", value_col))
        .select(group_col, "percentil", *aggregates, value_col)
    )


def compute_lower_medians(
    df: DataFrame, group_col: str, value_col: str, spread_by: Sequence[str]
) -> DataFrame:
    """Compute the exact `median` per non-null group, using the lower middle value for even counts.

    Spark's built-in `median` collects an entire group in one task. Instead, a quantile sketch finds
    bounds guaranteed to contain the median. Clamping to them preserves the median and leaves about
    one distinct value in a thousand. A cumulative count over those values then locates the median.
    """
    margin = 3 / _ACCURACY
    approx_bounds = percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _ACCURACY
    )
    # In small groups the margin is less than one rank, so fall back to the min and max.
    min_max = array(F.min(value_col), F.max(value_col))
    bounds = df.groupBy(group_col).agg(
        when(count("*") < _ACCURACY, min_max).otherwise(approx_bounds).alias("_bounds")
    )
    clamped = least(greatest(value_col, get("_bounds", 0)), get("_bounds", 1))
    value_counts = (
        lookup(df, with_known_size(bounds), group_col, "inner", spread_by=spread_by)
        .groupBy(group_col, clamped.alias("median"))
        .count()
    )
    window = Window.partitionBy(group_col)
    is_upper_half = 2 * F.sum("count").over(window.orderBy("median")) >= F.sum(
        "count"
    ).over(window)
    upper_half = value_counts.withColumn("_past_half", is_upper_half).filter(
        "_past_half"
    )
    return upper_half.groupBy(group_col).agg(F.min("median").alias("median"))
