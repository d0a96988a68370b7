from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import udf

from balcao.operators.expectations import (
    ViolationAction,
    ViolationObserver,
    Rule,
    apply_expectations,
    filter_invalid,
    count_rule_violations,
    filter_valid,
)
from tests.support.frames import collect_multiset, create_df


@pytest.fixture
def rows(spark):
    return create_df(spark, "n int", zip([2, 3, -2, -3, None]))


def rules(positive=ViolationAction.FAIL, even=ViolationAction.FAIL):
    return [Rule("positive", "n > 0", positive), Rule("even", "n % 2 = 0", even)]


def test_splits_valid_and_invalid_rows_and_lists_all_violated_rules(rows):
    assert collect_multiset(filter_valid(rows, rules())) == Counter([(2,)])
    expected_invalid = [
        (3, "even"),
        (-2, "positive"),
        (-3, "even,positive"),
        (None, "even,positive"),
    ]
    assert collect_multiset(filter_invalid(rows, rules())) == Counter(expected_invalid)


def test_warn_only_counts_violations_and_drop_also_removes_rows(rows):
    positive, even = rules(positive=ViolationAction.DROP, even=ViolationAction.WARN)
    filtered_df, observer = apply_expectations(rows, [positive, even])
    assert collect_multiset(filtered_df) == Counter([(2,), (3,)])
    metrics = observer.tally()
    assert (metrics.tested, metrics.offending, metrics.failures) == (
        5,
        4,
        {positive: 3, even: 3},
    )


def test_fail_rule_raises_even_when_all_columns_are_pruned(rows):
    validated_df, _ = apply_expectations(rows, rules(even=ViolationAction.WARN))
    with pytest.raises(SparkRuntimeException, match="row breaks positive"):
        validated_df.count()


def test_counts_violations_without_enforcing_rules(rows):
    counts_df = count_rule_violations(rows, rules(even=ViolationAction.WARN))
    assert collect_multiset(counts_df) == Counter(
        [("positive", "fail", 5, 3), ("even", "warn", 5, 3)]
    )


def test_task_retry_does_not_double_count_metrics(spark, tmp_path):
    @udf("boolean")
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return True

    observer = ViolationObserver(spark.range(100, numPartitions=2).toDF("n"), rules())
    observer.rows.withColumn("survived", fail_first_attempt("n")).write.parquet(
        str(tmp_path / "out")
    )
    assert (observer.tally().tested, observer.tally().offending) == (100, 51)
