"""Data quality checks across tables, run as one query. Each counts violations and passes at 0."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, least, lit, when

from balcao.functions.columns import explode_records
from balcao.functions.money import or_zero
from balcao.operators.dedupe import find_duplicate_keys
from balcao.operators.frames import union_all
from balcao.policy import Period

PASSED, FAILED = "OK", "FALHOU"


@dataclass(frozen=True)
class Metric:
    """An aggregate over a table.

    If `key` is set, the aggregate runs over one row per duplicate key, with its row count in `count`.
    """

    table: str
    aggregate: Column
    key: tuple[str, ...] = ()


@dataclass(frozen=True)
class Check:
    """A named data quality check.

    `problems` takes one column per metric in `figures` and returns the violation count.
    """

    name: str
    figures: Sequence[Metric]
    problems: Callable[..., Column] = or_zero


def check_status(passed: Column) -> Column:
    """Return `PASSED` where the condition is true and `FAILED` otherwise."""
    return when(passed, PASSED).otherwise(FAILED)


def expect_condition(
    name: str, metrics: Sequence[Metric], condition: Callable[..., Column]
) -> Check:
    """Expect a condition on the metrics to hold. False or null counts as one violation."""
    return Check(
        name, metrics, lambda *values: when(condition(*values), 0).otherwise(1)
    )


def expect_every_row(table: str, description: str, condition: Column) -> Check:
    """Expect every row to meet the condition. Each false or null result is a violation."""
    return Check(
        f"{table}: {description}", [Metric(table, count("*") - count_if(condition))]
    )


def expect_not_null(table: str, *columns: str) -> Check:
    """Expect non-null columns. Each row with a null in any of them is a violation."""
    all_not_null = least(lit(True), *map(isnotnull, columns))
    return expect_every_row(
        table, f"every row has {' and '.join(columns)}", all_not_null
    )


def expect_in_domain(table: str, column: str, values: Collection[str]) -> Check:
    """Expect the column to be one of `values`. Each null or unlisted value is a violation."""
    return expect_every_row(
        table, f"{column} is one of {', '.join(values)}", col(column).isin(*values)
    )


def expect_unique(table: str, key_cols: Sequence[str]) -> Check:
    """Expect a unique key. Each row after the first for a key is a violation."""
    duplicate_count = Metric(table, F.sum("count") - count("*"), tuple(key_cols))
    return Check(f"{table}: {' + '.join(key_cols)} is unique", [duplicate_count])


def expect_rate_below(
    table: str, description: str, flag: Column, threshold: Decimal
) -> Check:
    """Expect the fraction of flagged rows to be below `threshold`. An empty table fails."""
    return expect_condition(
        f"{table}: under {float(100 * threshold):g}% {description}",
        [Metric(table, count_if(flag)), Metric(table, count("*"))],
        lambda flagged_count, row_count: flagged_count < row_count * threshold,
    )


def spans(table: str, column: str, period: Period) -> Check:
    """Expect the minimum and maximum dates to equal the period's bounds. An empty table fails."""
    return expect_condition(
        f"{table}: {column} runs from {period.start} to {period.end}",
        [Metric(table, F.min(column)), Metric(table, F.max(column))],
        lambda min_date, max_date: (min_date == period.start)
        & (max_date == period.end),
    )


def expect_equal_sums(name: str, left: Metric, right: Metric) -> Check:
    """Expect two sums to be equal, treating a null sum as 0."""
    return expect_condition(
        name,
        [left, right],
        lambda left_sum, right_sum: or_zero(left_sum) == or_zero(right_sum),
    )


def expect_same_row_count(table: str, other_table: str) -> Check:
    """Expect equal row counts. The violation count is their absolute difference."""
    counts = [Metric(table, count("*")), Metric(other_table, count("*"))]
    return Check(
        f"{table}: as many rows as {other_table}",
        counts,
        lambda left, right: F.abs(left - right),
    )


def _compute_metrics(
    metrics: Mapping[str, Metric], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute all metrics as a single row. Metrics with the same table and key share a scan."""
    scans: dict[tuple[str, tuple[str, ...]], list[Column]] = defaultdict(list)
    for name, metric in metrics.items():
        scans[metric.table, metric.key].append(metric.aggregate.alias(name))
    metrics_df = union_all(
        (
            find_duplicate_keys(tables[table], key_cols) if key_cols else tables[table]
        ).agg(*aggregates)
        for (table, key_cols), aggregates in scans.items()
    )
    return metrics_df.agg(*(F.max(name).alias(name) for name in metrics))


def run_checks(
    checks: Mapping[int, Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one result row per numbered check, with `teste`, `nome`, `problemas` and `status`."""
    metrics, results = {}, []
    for check_id, check in checks.items():
        check_metrics = {
            f"check_{check_id}_{index}": metric
            for index, metric in enumerate(check.figures)
        }
        metrics |= check_metrics
        violation_count = check.problems(*map(col, check_metrics)).cast("bigint")
        results.append(
            {
                "teste": lit(check_id),
                "nome": lit(check.name),
                "problemas": violation_count,
            }
        )
    results_df = _compute_metrics(metrics, tables).select(explode_records(results))
    return results_df.withColumn("status", check_status(col("problemas") == 0))
