from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from balcao.operators.joins import (
    find_hot_keys,
    join_in_buckets,
    join_on_key,
    apply_bloom_filter,
    lookup,
    estimate_salt_buckets,
    sparse_lookup,
)
from tests.support.frames import (
    collect_multiset,
    create_df,
    get_physical_plan,
    count_shuffled_rows,
)

FACT_ROW_COUNT = 3000


def facts(spark):
    """Build a skewed fact table: 1/3 of the keys are 0, 1/6 are null, and some are unmatched."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 1201 END AS key"
    return spark.range(FACT_ROW_COUNT).selectExpr("id", key_expr)


def dimension(spark):
    return spark.range(1000).selectExpr("NULLIF(id, 7) AS key", "-id AS attribute")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark_at_scale, how):
    fact_df = facts(spark_at_scale)
    dim_df = dimension(spark_at_scale)
    joined_df = lookup(fact_df, dim_df, "key", how, spread_by=["id"])
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        fact_df.join(dim_df, "key", how)
    )


def test_salting_spreads_hot_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = lookup(facts(session), dimension(session), "key", spread_by=["id"])
    rows_per_partition = collect_multiset(joined_df, spark_partition_id())
    assert max(rows_per_partition.values()) < FACT_ROW_COUNT / 5


def test_lookup_broadcasts_small_dimension_without_shuffling_facts(spark):
    plan = get_physical_plan(
        lookup(facts(spark), dimension(spark), "key", spread_by=["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_find_hot_keys_includes_null_and_handles_empty_input(spark):
    assert set(find_hot_keys(facts(spark), "key", share=0.1)) == {0, None}
    assert find_hot_keys(facts(spark).filter("id < 0"), "key", share=0.1) == {}


def test_salt_buckets_scale_with_key_frequency_and_bound_replication(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    # Key n holds 1 / (n (n + 1)) of the rows.
    skewed_df = session.range(400_000).selectExpr(
        "400000 DIV (1 + id * 7919 % 400000) AS key"
    )
    salt_buckets = estimate_salt_buckets(skewed_df, "key")
    for key in range(1, 30):
        assert 0.5 <= salt_buckets[key] / (8000 / (key * (key + 1))) <= 3
    assert sum(salt_buckets.values()) <= 8 * 2000


def test_find_hot_keys_scans_input_once(spark):
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda key: rows_scanned.add(1) or key, "bigint")
    find_hot_keys(
        facts(spark).coalesce(2).select(counting_udf("key").alias("key")), "key", 0.1
    )
    assert rows_scanned.value == FACT_ROW_COUNT


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark_at_scale,
):
    keys_df = spark_at_scale.range(0, 5000, 50)
    filtered_df = apply_bloom_filter(
        spark_at_scale.range(5000), keys_df, "id", cells=32
    )
    assert (
        collect_multiset(keys_df) <= collect_multiset(filtered_df)
        and filtered_df.count() < 200
    )
    assert (
        "Exchange"
        not in get_physical_plan(filtered_df).partition("Range (0, 5000, step=1,")[0]
    )


def test_sparse_lookup_matches_left_join_and_shuffles_only_candidate_rows(
    spark_at_scale,
):
    fact_df = facts(spark_at_scale)
    dim_df = dimension(spark_at_scale)
    sparse_dim_df = dim_df.filter("key BETWEEN 10 AND 20")
    for lookup_df in (dim_df, sparse_dim_df):
        joined_df = sparse_lookup(fact_df, lookup_df, "key", spread_by=["id"])
        assert collect_multiset(joined_df) == collect_multiset(
            fact_df.join(lookup_df, "key", "left")
        )
    assert sum(count_shuffled_rows(joined_df)) < FACT_ROW_COUNT / 10


def test_lookup_rejects_join_type_that_would_duplicate_dimension_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(facts(spark), dimension(spark), "key", "full", spread_by=["id"])


@pytest.mark.parametrize("join", [join_on_key, join_in_buckets])
def test_join_is_null_safe_on_trailing_key_columns(spark, join):
    left_df = create_df(spark, "id int, name string", [(1, None), (1, "a"), (2, None)])
    right_df = create_df(
        spark, "id int, name string, price int", [(1, None, 10), (2, "a", 20)]
    )
    joined_df = join(left_df, right_df, ["id", "name"], "left")
    assert collect_multiset(joined_df) == Counter(
        [(1, None, 10), (1, "a", None), (2, None, None)]
    )
