"""Refresh the silver and gold tables in dependency order."""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from balcao.concurrency import job_pool, run_concurrently
from balcao.jobs.runs import RunAttempt
from balcao.jobs.screening import set_aside, store_rule_counts
from balcao.operators.expectations import ViolationCounts, apply_expectations
from balcao.operators.frames import union_all
from balcao.operators.schemas import conform_to_schema
from balcao.plans.declarations import (
    GOLD_TABLES,
    SILVER_TABLES,
    Declaration,
    SilverDeclaration,
)
from balcao.plans.tables import Tables
from balcao.scratch import scratch_step
from balcao.sources.warehouse import TableProperties, Table, TableVersion, Warehouse

log = logging.getLogger(__name__)


class BuildStatus(Enum):
    """Whether a table was BUILT, STOPPED by invalid rows, or SKIPPED for an unbuilt dependency."""

    BUILT = "OK"
    STOPPED = "FALHOU"
    SKIPPED = "IGNORADA"


@dataclass(frozen=True)
class BuildResult:
    """The result of building one table.

    Attributes:
        status: Whether the table was built, stopped or skipped.
        version: The table version that was written, if any.
        screening: Fail-rule violation counts for a silver source, if computed in this attempt.
    """

    status: BuildStatus
    version: TableVersion | None = None
    screening: ViolationCounts | None = None


class InvalidRowsError(RuntimeError):
    """Raised in strict mode when source rows violate a fail rule."""


def raise_if_stopped(results: Mapping[str, BuildResult]) -> None:
    """Raise `InvalidRowsError` listing any stopped tables and the rules they violated."""
    errors = [
        f"{name}: {count} rows break {rule.name}"
        for name, result in results.items()
        if result.status is BuildStatus.STOPPED
        for rule, count in result.screening.failures.items()
        if count
    ]
    if errors:
        raise InvalidRowsError("; ".join(errors))


def stage_with_schema(
    warehouse: Warehouse,
    table: Declaration,
    df: DataFrame,
    properties: TableProperties | None = None,
) -> TableVersion:
    """Conform `df` to the table's declared schema and stage it as a new, unpublished version."""
    return warehouse[table.name].stage(
        conform_to_schema(df, table.schema),
        key=table.key,
        layout=table.layout,
        comment=table.comment,
        notes=properties,
    )


@dataclass(frozen=True)
class TableRefresher:
    """Builds tables from the raw data in `tables` and writes them to `warehouse`.

    Invalid rows are always quarantined and counted. In `strict` mode they also stop the build,
    leaving the table and its downstream tables unchanged. With `hold_gold`, gold tables are only
    staged, and `publishing.release` decides whether to publish them.
    """

    warehouse: Warehouse
    tables: Tables
    strict: bool = False
    hold_gold: bool = False
    run: RunAttempt = field(default_factory=RunAttempt)

    def build_all(
        self, tables: Sequence[Declaration] = (*SILVER_TABLES, *GOLD_TABLES)
    ) -> dict[str, BuildResult]:
        """Build the tables concurrently, starting each once its dependencies are written.

        `tables` must be in dependency order. Unlisted dependencies use their current version.
        """
        futures: dict[str, Future[BuildResult]] = {}

        def resolve_version(name: str) -> TableVersion | None:
            if name in futures:
                return futures[name].result().version
            return self.warehouse[name].require()

        def build_when_ready(table: Declaration) -> BuildResult:
            reused = [name for name in table.reuses if name in futures]
            upstream_versions = {
                name: resolve_version(name) for name in (*table.needs, *reused)
            }
            if all(upstream_versions.values()):
                upstream_dfs = {
                    name: self.warehouse[name].read(version)
                    for name, version in upstream_versions.items()
                }
                result = self.build(table, upstream_dfs)
            else:
                result = self._skip(table)
            log.info("%s: %s", table.name, result.status.name.lower())
            return result

        with job_pool(self.warehouse.spark, len(tables)) as submit:
            for table in tables:
                futures[table.name] = submit(partial(build_when_ready, table))
        return {name: future.result() for name, future in futures.items()}

    def build(
        self, table: Declaration, upstream_dfs: Mapping[str, DataFrame | None]
    ) -> BuildResult:
        """Build a table unless this run already has, computing inputs not in `upstream_dfs`."""
        target = self.warehouse[table.name]
        if version := self.run.written(target):
            target.expose(version)
            return BuildResult(BuildStatus.BUILT, version)
        inputs = self.tables.built_on(upstream_dfs)
        if isinstance(table, SilverDeclaration):
            return self._build_silver(table, inputs)
        with scratch_step():
            version = stage_with_schema(
                self.warehouse, table, table.plan(inputs), self.run.notes
            )
        return BuildResult(
            BuildStatus.BUILT, version if self.hold_gold else target.publish(version)
        )

    def _build_silver(self, table: SilverDeclaration, inputs: Tables) -> BuildResult:
        """Build a silver table, publishing last so its metrics and rejected rows already exist."""
        validate = partial(set_aside, self.warehouse, inputs, table)
        stage = partial(self._stage_silver, table, inputs)
        if self.strict:
            violation_counts = validate()
            if violation_counts.offending:
                store_rule_counts(self.warehouse, table, [violation_counts])
                return BuildResult(BuildStatus.STOPPED, screening=violation_counts)
            version, warning_counts = stage()
        else:
            violation_counts, (version, warning_counts) = run_concurrently(
                self.warehouse.spark, validate, stage
            )
        store_rule_counts(self.warehouse, table, [violation_counts, warning_counts])
        return BuildResult(
            BuildStatus.BUILT,
            self.warehouse[table.name].publish(version),
            violation_counts,
        )

    def _stage_silver(
        self, table: SilverDeclaration, inputs: Tables
    ) -> tuple[TableVersion, ViolationCounts]:
        df = table.plan(inputs)
        # Observed metrics are exact only when collected after the last shuffle.
        df = table.layout.sized_for(df).gathered(df)
        df, observer = apply_expectations(
            df, [*table.warnings, *table.watched.values()]
        )
        version = stage_with_schema(self.warehouse, table, df, self.run.notes)
        violation_counts = observer.tally()
        for name, rule in table.watched.items():
            if count := violation_counts.failures[rule]:
                log.warning(
                    "%s: %d rows break %s; see %s", table.name, count, rule.name, name
                )
            if count or self.warehouse[name].current():
                staged_df = self.warehouse[table.name].read(version)
                self.warehouse[name].replace(staged_df.filter(rule.broken))
        warning_counts = {
            rule: violation_counts.failures[rule] for rule in table.warnings
        }
        return version, replace(violation_counts, failures=warning_counts)

    def _skip(self, table: Declaration) -> BuildResult:
        """Skip a table, still validating a silver source so one run reports all invalid rows."""
        if not isinstance(table, SilverDeclaration):
            return BuildResult(BuildStatus.SKIPPED)
        violation_counts = set_aside(self.warehouse, self.tables, table)
        store_rule_counts(self.warehouse, table, [violation_counts])
        return BuildResult(BuildStatus.SKIPPED, screening=violation_counts)


def count_visible_rows(table: Table) -> DataFrame:
    """Return one row with the published row count as `linhas`, null if the table is missing."""
    if version := table.current():
        return table.read(version).agg(F.count("*").alias("linhas"))
    return table.spark.sql("SELECT CAST(NULL AS BIGINT) AS linhas")


def build_refresh_report(
    warehouse: Warehouse, results: Mapping[str, BuildResult]
) -> DataFrame:
    """Return each table's build status, invalid source row count and published row count."""

    def build_report_row(name: str, result: BuildResult) -> DataFrame:
        invalid_count = result.screening.offending if result.screening else None
        return count_visible_rows(warehouse[name]).select(
            lit(name).alias("tabela"),
            lit(result.status.value).alias("status"),
            lit(invalid_count).cast("bigint").alias("linhas_invalidas"),
            "linhas",
        )

    return union_all(build_report_row(name, result) for name, result in results.items())
