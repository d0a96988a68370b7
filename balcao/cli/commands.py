"""CLI command handlers. The exit code is 0 on success and 1 on a data error."""

import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from balcao.cli import menu
from balcao.cli.arguments import parse_args
from balcao.incremental.current import (
    apply_deliveries,
    apply_export,
    movements,
    published,
)
from balcao.jobs.daily import run_daily
from balcao.jobs.dictionary import data_dictionary
from balcao.jobs.history import compare_runs
from balcao.jobs.publishing import ChecksFailedError, check_published, failed_checks
from balcao.jobs.refresh import InvalidRowsError
from balcao.plans.declarations import GOLD_TABLES
from balcao.plans.tables import Tables
from balcao.questions.answers import free_text_question_answers
from balcao.session import build_session
from balcao.sources.exports import SourceError
from balcao.sources.warehouse import MissingTableError, Warehouse
from balcao.streaming.bronze import append_deliveries
from balcao.streaming.landing import LandingZone

# Sort keys for displayed results, in order of precedence.
_SORT_COLUMNS = (
    "id_pergunta",
    "selecao",
    "dimensao",
    "ordem",
    "posicao",
    "ranking_receita",
)


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.environment)


def _load_tables(spark: SparkSession, options: Namespace) -> Tables:
    if options.source:
        return Tables.from_exports(spark, options.source, options.policy)
    return Tables.from_warehouse(_warehouse(spark, options), options.policy)


def _build_landing(options: Namespace) -> LandingZone:
    return LandingZone(options.landing, options.bytes_per_batch)


def _write_or_show(
    df: DataFrame, options: Namespace, *, already_ordered: bool = False
) -> None:
    """Write the DataFrame to `--output` if set; otherwise print its first rows."""
    if options.output:
        df.write.save(options.output, format=options.format, header=True)
        return
    if not already_ordered:
        sort_columns = [name for name in _SORT_COLUMNS if name in df.columns]
        df = df.orderBy(*sort_columns, *df.columns)
    df.show(options.rows, truncate=False)


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    failures = run_daily(
        _warehouse(spark, options),
        options.source,
        run_id=options.run_id,
        strict=options.strict,
        check_first=options.check_first,
        states_json=options.states_json,
        policy=options.policy,
    )
    if failures:
        raise ChecksFailedError(failures)


def _run_check(spark: SparkSession, options: Namespace) -> None:
    results_df = check_published(_warehouse(spark, options), options.policy)
    results_df.orderBy("teste").show(results_df.count(), truncate=False)
    if failures := failed_checks(results_df):
        raise ChecksFailedError(failures)


def _run_report(spark: SparkSession, options: Namespace) -> None:
    report = menu.REPORTS[options.name]
    tables = _load_tables(spark, options)
    if options.selection is None:
        report_df = report(spark, tables)
    elif "selections" in inspect.signature(report).parameters:
        report_df = report(spark, tables, selections={"filtro": options.selection})
    else:
        report_df = report(spark, tables, selection=options.selection)
    _write_or_show(report_df, options)


def _run_ask(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(
        free_text_question_answers(
            spark, _load_tables(spark, options), options.questions
        ),
        options,
    )


def _run_job(spark: SparkSession, options: Namespace) -> None:
    job = menu.JOBS[options.name]
    _write_or_show(
        job(spark, _load_tables(spark, options), _warehouse(spark, options)), options
    )


def _run_receive(spark: SparkSession, options: Namespace) -> None:
    append_deliveries(
        _warehouse(spark, options), _build_landing(options), options.export
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    stream = menu.STREAMS[options.name]
    warehouse = _warehouse(spark, options)
    _write_or_show(
        stream(warehouse, _build_landing(options), _load_tables(spark, options)),
        options,
    )


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL after registering the gold views, which do not persist without a metastore."""
    warehouse = _warehouse(spark, options)
    for table in (warehouse[table_spec.name] for table_spec in GOLD_TABLES):
        if version := table.current():
            table.expose(version)
    _write_or_show(spark.sql(options.statement), options, already_ordered=True)


def _run_dictionary(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(
        data_dictionary(_warehouse(spark, options)), options, already_ordered=True
    )


def _run_update(spark: SparkSession, options: Namespace) -> None:
    warehouse = _warehouse(spark, options)
    previous_snapshot = published(warehouse)
    if options.source:
        failures = apply_export(warehouse, options.source, options.policy)
    else:
        read_raw = Tables.from_warehouse(warehouse).raw
        delivery_dfs = [
            read_raw(name) if warehouse[f"bronze.{name}"].current() else None
            for name in ("vendas_lotes", "produtos_lotes")
        ]
        failures = apply_deliveries(warehouse, *delivery_dfs, options.policy)
    _write_or_show(movements(previous_snapshot, published(warehouse)), options)
    if failures:
        raise ChecksFailedError(failures)


def _run_history(spark: SparkSession, options: Namespace) -> None:
    runs_df = compare_runs(_warehouse(spark, options), options.policy)
    _write_or_show(
        runs_df.orderBy(runs_df.execucao.desc(), "tabela", "regra"),
        options,
        already_ordered=True,
    )


_COMMANDS = {
    "daily": _run_daily,
    "check": _run_check,
    "report": _run_report,
    "ask": _run_ask,
    "job": _run_job,
    "receive": _run_receive,
    "stream": _run_stream,
    "sql": _run_sql,
    "dictionary": _run_dictionary,
    "update": _run_update,
    "history": _run_history,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, reusing the `spark` session if provided."""
    options = parse_args(argv)
    if options.command == "list":
        print(menu.format_overview())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("balcao").setLevel(logging.INFO)
    try:
        _COMMANDS[options.command](spark or build_session(dict(options.conf)), options)
    except (
        ChecksFailedError,
        InvalidRowsError,
        MissingTableError,
        SourceError,
    ) as error:
        print(f"balcao {options.command}: {error}", file=sys.stderr)
        return 1
    return 0
