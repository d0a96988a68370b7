import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from balcao.operators.ranking import RangeSortedFrame, top_n, top_n_per_group
from tests.support.frames import create_df, collect_by_key, get_physical_plan

SCHEMA = "id int, shelf string, value bigint"
_rng = random.Random(0)
# Skewed input: a third of the rows tie on value, and half share the same shelf.
ROWS = [
    (
        row_id,
        _rng.choice(["big", "big", "small", None]),
        max(0, _rng.randrange(-25, 50)),
    )
    for row_id in range(600)
]
SORTED_ROWS = sorted(ROWS, key=lambda row: (-row[2], row[0]))


def get_sort_order():
    return [desc("value"), "id"]


def compute_expected_shelf_ranks():
    shelf_counts, ranks = Counter(), {}
    for row_id, shelf, _ in SORTED_ROWS:
        shelf_counts[shelf] += 1
        ranks[row_id] = shelf_counts[shelf]
    return ranks


@pytest.fixture(scope="module")
def ordered(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return RangeSortedFrame.by(create_df(session, SCHEMA, ROWS), get_sort_order())


def test_ranks_are_consecutive_across_partitions(ordered):
    assert len(ordered.rows.inputFiles()) == 8
    expected = {row[0]: rank for rank, row in enumerate(SORTED_ROWS, 1)}
    assert collect_by_key(ordered.rank("place").rows, "id", "place") == expected


def test_grouped_rank_treats_null_as_its_own_group(ordered):
    ranked = ordered.rank("overall").rank("place", within=["shelf"])
    assert collect_by_key(ranked.rows, "id", "place") == compute_expected_shelf_ranks()


def test_running_sum_accumulates_tied_rows_individually(ordered):
    sums = list(accumulate(value for _, _, value in SORTED_ROWS))
    expected = {
        row[0]: (running_sum, sums[-1]) for row, running_sum in zip(SORTED_ROWS, sums)
    }
    summed = ordered.running_sum("value", "so_far", total="overall")
    assert collect_by_key(summed.rows, "id", "so_far", "overall") == expected


def test_rank_returns_no_rows_for_empty_input(spark):
    assert (
        RangeSortedFrame.by(create_df(spark, SCHEMA, []), get_sort_order())
        .rank("place")
        .rows.collect()
        == []
    )


def test_top_n_avoids_full_sort(spark):
    top_df = top_n(create_df(spark, SCHEMA, ROWS), get_sort_order(), 3, "place")
    assert collect_by_key(top_df, "place", "id") == dict(
        enumerate((row[0] for row in SORTED_ROWS[:3]), 1)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        create_df(spark, SCHEMA, ROWS), ["shelf"], get_sort_order(), 3, "place"
    )
    _, pre_shuffle_plan = get_physical_plan(top_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    expected = {
        row_id: rank
        for row_id, rank in compute_expected_shelf_ranks().items()
        if rank <= 3
    }
    assert collect_by_key(top_df, "id", "place") == expected
