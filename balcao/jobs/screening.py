"""Row-level validation for silver tables: quarantine invalid rows and record per-rule metrics."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from balcao.concurrency import run_concurrently
from balcao.functions.columns import quoted
from balcao.operators.expectations import (
    ViolationAction,
    ViolationObserver,
    Rule,
    ViolationCounts,
    filter_invalid,
    count_rule_violations,
)
from balcao.operators.frames import create_literal_df, union_all
from balcao.plans.declarations import SILVER_TABLES, SilverDeclaration
from balcao.plans.tables import Source, Tables, open_job
from balcao.sources.warehouse import Table, Warehouse

_METRICS_SCHEMA = "regra string, acao string, avaliadas bigint, falhas bigint"


def set_aside(
    warehouse: Warehouse, tables: Tables, table: SilverDeclaration
) -> ViolationCounts:
    """Quarantine raw rows that violate a fail rule in `rejected.<table>` and return the counts."""
    # Observed metrics run outside codegen, so per-rule counts cover only the few invalid rows.
    input_observer = ViolationObserver(table.tested(tables), rules=())
    rejected_observer = ViolationObserver(
        filter_invalid(input_observer.rows, table.rules), table.rules
    )
    raw_columns = map(quoted, tables.raw(table.short_name).columns)
    warehouse[f"rejected.{table.short_name}"].replace(
        rejected_observer.rows.select(*raw_columns, "regras"),
        comment=f"Raw rows kept out of {table.name}, with the rules they break.",
    )
    return replace(rejected_observer.tally(), tested=input_observer.tally().tested)


def _store_metrics(
    warehouse: Warehouse, table: SilverDeclaration, metrics_df: DataFrame
) -> Table:
    return warehouse[f"metrics.{table.short_name}"].replace(
        metrics_df.select(lit(table.short_name).alias("tabela"), "*"),
        comment=f"How many rows each rule of {table.name} tested, and how many broke it.",
    )


def store_rule_counts(
    warehouse: Warehouse,
    table: SilverDeclaration,
    violation_counts: Iterable[ViolationCounts],
) -> None:
    """Write the violation counts collected during a build to `metrics.<table>`."""
    metric_rows = [
        (rule.name, rule.action.value, counts.tested, failures)
        for counts in violation_counts
        for rule, failures in counts.failures.items()
    ]
    _store_metrics(
        warehouse,
        table,
        create_literal_df(warehouse.spark, _METRICS_SCHEMA, metric_rows),
    )


def expectation_metrics(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    extra_rules: Mapping[str, Sequence[Rule]] | None = None,
) -> DataFrame:
    """Record metrics for all 19 row rules without writing silver, e.g. to validate a new export.

    `extra_rules` maps export names to additional rules. As with the declared rules, warn rules are
    evaluated on the silver rows, and drop and fail rules on the raw rows.
    """
    tables, warehouse = open_job(spark, source, warehouse)

    def record_metrics(table: SilverDeclaration) -> DataFrame:
        rules = [
            *table.rules,
            *table.warnings,
            *(extra_rules or {}).get(table.short_name, ()),
        ]
        blocking_rules = [
            rule for rule in rules if rule.action is not ViolationAction.WARN
        ]
        metric_dfs = [count_rule_violations(table.tested(tables), blocking_rules)]
        if warn_rules := [
            rule for rule in rules if rule.action is ViolationAction.WARN
        ]:
            metric_dfs.append(count_rule_violations(table.plan(tables), warn_rules))
        return _store_metrics(warehouse, table, union_all(metric_dfs)).read()

    return union_all(
        run_concurrently(
            spark, *(partial(record_metrics, table) for table in SILVER_TABLES)
        )
    )


def rejected_rows(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine raw rows that violate a fail rule; return their table, key and violated rules."""
    tables, warehouse = open_job(spark, source, warehouse)

    def quarantine_rows(table: SilverDeclaration) -> DataFrame:
        set_aside(warehouse, tables, table)
        rejected_df = warehouse[f"rejected.{table.short_name}"].read()
        return rejected_df.select(
            lit(table.short_name).alias("tabela"),
            col(table.key[0]).alias("chave"),
            "regras",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(quarantine_rows, table) for table in SILVER_TABLES)
        )
    )
