"""Test that bucketed lookups return the same rows as a plain left join."""

import pytest

from balcao.operators import joins
from tests.support.frames import collect_multiset


def assert_matches_left_join(spark, join_fn, row_count):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 300 END AS key"
    fact_df = spark.range(row_count).selectExpr("id", key_expr)
    dimension_df = spark.range(220).selectExpr(
        "nullif(id % 200, 3) AS key", "id AS label"
    )
    joined_df = join_fn(fact_df, dimension_df, "key", spread_by=["id"])
    assert collect_multiset(joined_df) == collect_multiset(
        fact_df.join(dimension_df, "key", "left")
    )


@pytest.mark.parametrize("count", [0, 2000])
@pytest.mark.parametrize("join", [joins.lookup_in_place, joins.bulk_lookup])
def test_lookup_handles_hot_null_unmatched_and_duplicate_keys(
    spark_at_scale, join, count
):
    assert_matches_left_join(spark_at_scale, join, count)


def test_bulk_lookup_matches_left_join_above_direct_bucket_limit(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "DIRECT_BUCKETS", 0)
    assert_matches_left_join(spark_at_scale, joins.bulk_lookup, 2000)
