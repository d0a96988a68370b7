"""Argument parsing for the CLI subcommands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Collection, Sequence
from datetime import date
from pathlib import Path

from balcao.cli import menu
from balcao.policy import DEFAULT_POLICY, Period, Policy
from balcao.reports.filters import CustomerFilter, Filter, PriceFilter, SalesFilter


def _load_policy_file(path: str) -> Policy:
    try:
        return Policy.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _validate_identifier(text: str) -> str:
    if not text.isidentifier():
        raise ArgumentTypeError(f"expected a plain name, not {text!r}")
    return text


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _add_warehouse_args(command: ArgumentParser, *, required: bool = True) -> None:
    add = command.add_argument
    add("--warehouse", required=required, help="folder that holds the tables")
    add(
        "--environment",
        type=_validate_identifier,
        default="dev",
        help="set of tables, such as prod",
    )
    add(
        "--policy",
        type=_load_policy_file,
        default=DEFAULT_POLICY,
        help="TOML file of thresholds",
    )
    add(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        help="Spark setting as NAME=VALUE",
    )


def _add_name_arg(command: ArgumentParser, choices: Collection[str]) -> None:
    command.add_argument(
        "name", choices=choices, metavar="NAME", help="see `balcao list`"
    )


def _add_source_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--source", help="folder of exports to read instead of the warehouse"
    )


def _add_landing_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--landing", required=True, help="folder in which files arrive"
    )
    command.add_argument(
        "--bytes-per-batch", type=int, help="take a backlog in batches"
    )


def _add_output_args(command: ArgumentParser) -> None:
    add = command.add_argument
    add("--rows", type=int, default=100, help="how many rows to print")
    add(
        "--output",
        help="new folder to write all rows to, instead of printing the first",
    )
    add("--format", choices=("parquet", "csv", "json"), default="parquet")


def _configure_daily(command: ArgumentParser) -> None:
    """Replace bronze, silver and gold, then run the checks."""
    add = command.add_argument
    add("--source", required=True, help="folder that holds the exports")
    add("--states-json", help="JSON file to take the state list from")
    add("--run-id", help="names the run; give the same id again to resume it")
    add("--strict", action="store_true", help="stop on any invalid row")
    add(
        "--check-first",
        action="store_true",
        help="hold back gold tables that fail a check",
    )
    _add_warehouse_args(command)


def _configure_check(command: ArgumentParser) -> None:
    """Run the cross-table checks on the published tables."""
    _add_warehouse_args(command)


def _configure_report(command: ArgumentParser) -> None:
    """Compute a report."""
    _add_name_arg(command, menu.REPORTS)
    _add_warehouse_args(command, required=False)
    _add_source_arg(command)
    _add_output_args(command)
    add = command.add_argument_group("dashboard filters").add_argument
    add("--period", type=date.fromisoformat, nargs=2, metavar=("FIRST", "LAST"))
    for flag in ("--channels", "--segments", "--regions", "--categories", "--classes"):
        add(flag, nargs="+", default=())


def _configure_ask(command: ArgumentParser) -> None:
    """Answer questions written in Portuguese."""
    command.add_argument("questions", nargs="+")
    _add_warehouse_args(command, required=False)
    _add_source_arg(command)
    _add_output_args(command)


def _configure_sql(command: ArgumentParser) -> None:
    """Run SQL on the views <environment>_gold.<table>."""
    command.add_argument("statement")
    _add_warehouse_args(command)
    _add_output_args(command)


def _configure_dictionary(command: ArgumentParser) -> None:
    """Describe every column of the published gold tables."""
    _add_warehouse_args(command)
    _add_output_args(command)


def _configure_job(command: ArgumentParser) -> None:
    """Run one job and show its result."""
    _add_name_arg(command, menu.JOBS)
    _add_warehouse_args(command)
    _add_source_arg(command)
    _add_output_args(command)


def _configure_receive(command: ArgumentParser) -> None:
    """Append newly delivered files to bronze."""
    command.add_argument("export", choices=("vendas_lotes", "produtos_lotes"))
    _add_landing_args(command)
    _add_warehouse_args(command)


def _configure_stream(command: ArgumentParser) -> None:
    """Stream new files from the landing zone into a live table."""
    _add_name_arg(command, menu.STREAMS)
    _add_landing_args(command)
    _add_warehouse_args(command)
    _add_source_arg(command)
    _add_output_args(command)


def _configure_update(command: ArgumentParser) -> None:
    """Update silver and gold from the ingested deliveries or a new base export."""
    command.add_argument("--source", help="folder that holds a new export")
    _add_warehouse_args(command)
    _add_output_args(command)


def _configure_history(command: ArgumentParser) -> None:
    """Compare each run's rule metrics with those of the previous run."""
    _add_warehouse_args(command)
    _add_output_args(command)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="balcao", description="Retail tables and reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Say what each report, job and stream does.")
    subcommands = {
        "daily": _configure_daily,
        "check": _configure_check,
        "report": _configure_report,
        "ask": _configure_ask,
        "sql": _configure_sql,
        "dictionary": _configure_dictionary,
        "job": _configure_job,
        "receive": _configure_receive,
        "stream": _configure_stream,
        "update": _configure_update,
        "history": _configure_history,
    }
    for name, configure in subcommands.items():
        configure(
            subparsers.add_parser(
                name, help=configure.__doc__, description=configure.__doc__
            )
        )
    return parser


def _build_report_filter(options: Namespace) -> Filter | None:
    """Build the report filter from the CLI options, or return None if no filter is set."""
    period = options.period and Period(*options.period)
    dashboards = [
        (menu.SALES_REPORTS, SalesFilter(period, options.channels)),
        (menu.CUSTOMER_REPORTS, CustomerFilter(options.segments, options.regions)),
        (menu.PRICE_REPORTS, PriceFilter(options.categories, options.classes)),
    ]
    report_filter = None
    for reports, selection in dashboards:
        if any(vars(selection).values()):
            if options.name not in reports:
                raise ValueError(
                    f"{options.name} has no filter on {' or '.join(vars(selection))}"
                )
            report_filter = selection
    return report_filter


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse and validate the CLI arguments, exiting before Spark starts if they are invalid."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "source" in options and not (options.source or options.warehouse):
        parser.error("give --warehouse or --source")
    if options.command == "report":
        try:
            options.selection = _build_report_filter(options)
        except ValueError as error:
            parser.error(str(error))
    return options
