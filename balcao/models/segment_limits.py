"""Customer revenue distribution, used to calibrate the segment thresholds."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays, when

from balcao.functions.labels import assign_tier
from balcao.functions.money import amount
from balcao.operators.quantiles import compute_approx_percentiles
from balcao.operators.ranking import RangeSortedFrame
from balcao.plans import gold
from balcao.plans.tables import Source, Tables
from balcao.scratch import materialize
from balcao.vocabulary import SEGMENTS, TOTAL


def customer_revenue_quantiles(
    spark: SparkSession,
    source: Source,
    points: Sequence[int] = (10, 25, 50, 75, 80, 90, 95, 99),
) -> DataFrame:
    """Compute customer revenue percentiles by region and overall, counting non-buyers as 0."""
    customers = Tables.of(spark, source).customer_totals
    with_total_region = customers.withColumn(
        "regiao", explode(array("regiao", lit(TOTAL)))
    )
    return compute_approx_percentiles(
        with_total_region, "regiao", "receita", points, clientes=count("*")
    )


def _build_revenue_distribution(buyers: DataFrame) -> DataFrame:
    """Return each distinct `receita` with its buyer `count` and cumulative count (`upto`)."""
    sorted_counts = RangeSortedFrame.by(buyers.groupBy("receita").count(), ["receita"])
    return materialize(sorted_counts.running_sum("count", "upto").rows)


def _compute_segment_medians(
    distribution: DataFrame, segment: Column
) -> dict[str, Decimal]:
    """Compute the lower median revenue of each non-empty segment, lowest segment first."""
    names = SEGMENTS[::-1]
    sizes = distribution.agg(
        *(F.sum(when(segment == name, col("count"))) for name in names)
    ).first()
    medians, cumulative_count = [], 0
    for name, size in zip(names, sizes, strict=True):
        if size:
            cumulative_count += size
            at_or_above_median = col("upto") >= cumulative_count - size // 2
            medians.append(F.min(when(at_or_above_median, col("receita"))).alias(name))
    return distribution.agg(*medians).first().asDict() if medians else {}


def _nearest_segment(centers: Mapping[str, Decimal]) -> Column:
    """Assign the segment with the nearest center, choosing the lower one on ties.

    `centers` must be in ascending order.
    """
    midpoints = {
        upper: (centers[lower] + centers[upper]) / 2
        for lower, upper in pairwise(centers)
    }
    return assign_tier(
        "receita", midpoints, default=next(iter(centers)), inclusive=False
    )


def segment_limits_refit(
    spark: SparkSession,
    source: Source,
    tolerance: Decimal = Decimal("0.001"),
    max_iterations: int = 50,
) -> DataFrame:
    """Refit the segments to buyer revenue with k-medians; `receita_minima` is the new threshold.

    Medians keep the centers robust to a few very large accounts. In one dimension a cluster is a
    contiguous revenue range, so the cumulative distribution is built once and each iteration only
    looks up a few ranks in it. The fit converges when no center moves by more than `tolerance`
    times its value.
    """
    tables = Tables.of(spark, source)
    distribution = _build_revenue_distribution(
        tables.customer_totals.filter("total_compras > 0")
    )
    segment = gold.customer_segment(tables.policy.segments)
    centers = _compute_segment_medians(distribution, segment)

    iterations, converged = 0, not centers
    while not converged and iterations < max_iterations:
        segment, previous_centers = _nearest_segment(centers), centers
        centers = _compute_segment_medians(distribution, segment)
        converged = all(
            abs(centers[name] - old) <= tolerance * old
            for name, old in previous_centers.items()
        )
        iterations += 1

    center_by_segment = map_from_arrays(
        lit(list(SEGMENTS)), lit(list(map(centers.get, SEGMENTS)))
    )
    return (
        distribution.withColumn("segmento", segment)
        .groupBy("segmento", amount(center_by_segment[col("segmento")]).alias("centro"))
        .agg(
            F.sum("count").alias("clientes"),
            F.min("receita").alias("receita_minima"),
            F.max("receita").alias("receita_maxima"),
            lit(iterations).alias("rodadas"),
        )
    )
