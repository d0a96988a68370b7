import random
from collections import Counter
from math import nan

import pytest

from balcao.operators.dedupe import (
    deduplicate_with_prefilter,
    deduplicate_by_key,
    summarize_key_duplicates,
)
from tests.support.frames import (
    collect_multiset,
    create_df,
    get_physical_plan,
    count_shuffled_rows,
)

SCHEMA = "key string, time int, note string"
VERSIONS = [
    ("a", 1, "old"),
    ("a", 2, "B"),
    ("a", 2, "a"),
    ("a", 2, "a"),
    ("a", 2, None),
    ("a", None, "undated"),
    ("b", None, None),
    (None, 1, "x"),
    (None, 2, "y"),
]


@pytest.mark.parametrize("partitions", [1, 5])
def test_keeps_latest_version_regardless_of_row_order_and_partitioning(
    spark, partitions
):
    shuffled_rows = random.Random(partitions).sample(VERSIONS, len(VERSIONS))
    df = create_df(spark, SCHEMA, shuffled_rows).repartition(partitions)
    deduplicated_df = deduplicate_by_key(df, ["key"], ["time"])
    assert collect_multiset(deduplicated_df) == Counter(
        [("a", 2, "a"), ("b", None, None), (None, 2, "y")]
    )


def test_partial_aggregation_runs_before_single_shuffle(spark):
    plan = get_physical_plan(
        deduplicate_by_key(create_df(spark, SCHEMA, VERSIONS), ["key"], ["time"])
    )
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max" in before_shuffle


def test_prefilter_shuffles_only_rows_with_duplicate_keys(spark_at_scale):
    df = create_df(
        spark_at_scale, SCHEMA, [*VERSIONS, *((f"k{n}", n, "") for n in range(2000))]
    )
    deduplicated_df = deduplicate_with_prefilter(df, ["key"], ["time"])
    assert collect_multiset(deduplicated_df) == collect_multiset(
        deduplicate_by_key(df, ["key"], ["time"])
    )
    assert 0 < sum(count_shuffled_rows(deduplicated_df)) < 50


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark):
    rows = [
        ("copy", nan),
        ("copy", nan),
        ("conflict", 1.0),
        ("conflict", None),
        ("alone", 1.0),
    ]
    summary_df = summarize_key_duplicates(
        create_df(spark, "key string, value double", rows), ["key"]
    )
    expected = [("copy", 2, False), ("conflict", 2, True), ("alone", 1, False)]
    assert collect_multiset(summary_df) == Counter(expected)
