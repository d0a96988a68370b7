import random
from statistics import median_low

from pyspark.sql import functions as F

from balcao.operators.quantiles import compute_lower_medians, compute_approx_percentiles
from tests.support.frames import create_df, collect_by_key


def create_groups_df(spark, groups):
    pairs = [(name, value) for name, values in groups.items() for value in values]
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return create_df(spark, "id int, name string, value double", rows).repartition(7)


def test_medians_are_exact_in_groups_of_any_size(spark):
    rng = random.Random(0)
    groups = {
        "one": [3.0],
        "even": [4.0, 1.0, 3.0, 2.0],
        "large": [rng.lognormvariate(0, 2) for _ in range(60_000)],
        "just sketched": [rng.random() for _ in range(10_001)],
        "split in half": 10_000 * [1.0, 2.0],
    }
    medians_df = compute_lower_medians(
        create_groups_df(spark, groups), "name", "value", spread_by=["id"]
    )
    expected = {name: median_low(values) for name, values in groups.items()}
    assert collect_by_key(medians_df, "name", "median") == expected


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark):
    df = create_groups_df(spark, {"all": [float(rank) for rank in range(1, 50_001)]})
    result_df = compute_approx_percentiles(
        df, "name", "value", [1, 50, 99], members=F.count("*")
    )
    for percentile, (count, value) in collect_by_key(
        result_df, "percentil", "members", "value"
    ).items():
        assert count == 50_000
        assert value.is_integer() and abs(value - 500 * percentile) <= 6
