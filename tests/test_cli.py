import pytest

from balcao.cli.commands import main
from tests.support.frames import collect_by_key
from tests.support.shop import (
    add_load_metadata,
    quote,
    sale,
    make_valid_period_sales,
    write_export_file,
)


@pytest.fixture
def balcao(spark, warehouse):
    """Return a function that runs the CLI against the test warehouse and returns its exit code."""
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root], spark)


def test_daily_workflow_end_to_end(spark, balcao, exports, tmp_path, capsys):
    prod_args = ("--environment", "prod")
    export_dir = exports(vendas=make_valid_period_sales())
    assert balcao("daily", "--source", export_dir, "--strict", *prod_args) == 0
    assert spark.table("prod_gold.vendas_detalhadas").count() == 2
    assert balcao("check", *prod_args) == 0

    period_args = ("--period", "2026-01-01", "2026-01-31")
    for report, key in (
        ("commercial_kpis", "filtro"),
        ("revenue_by_channel", "E-commerce"),
    ):
        assert (
            balcao(
                "report",
                report,
                *period_args,
                "--output",
                tmp_path / report,
                *prod_args
            )
            == 0
        )
        report_df = spark.read.parquet(str(tmp_path / report))
        assert collect_by_key(report_df, report_df.columns[0], "vendas") == {key: 1}

    capsys.readouterr()
    assert balcao("ask", "Quanto vendemos?", *prod_args) == 0
    assert "R$ 20,00" in capsys.readouterr().out
    assert (
        balcao(
            "sql", "SELECT sum(receita) FROM prod_gold.vendas_detalhadas", *prod_args
        )
        == 0
    )
    assert "20.00" in capsys.readouterr().out
    assert balcao("dictionary", *prod_args) == 0
    assert "It cannot be added across rows." in capsys.readouterr().out
    assert balcao("history", *prod_args) == 0
    assert "preco_plausivel" in capsys.readouterr().out

    (tmp_path / "inbox").mkdir()
    write_export_file(
        tmp_path / "inbox" / "file",
        "vendas_lotes",
        add_load_metadata(0, sale("delivered")),
    )
    assert (
        balcao("receive", "vendas_lotes", "--landing", tmp_path / "inbox", *prod_args)
        == 0
    )
    assert balcao("update", *prod_args) == 0
    assert spark.table("prod_gold.vendas_detalhadas").count() == 3


def test_reports_failed_checks_and_applies_policy_overrides(
    balcao, exports, tmp_path, capsys
):
    assert balcao("daily", "--source", exports()) == 1
    assert "data runs from 2025-12-13 to 2026-01-11" in capsys.readouterr().err
    assert balcao("check") == 1

    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("period = { start = 2025-12-20, end = 2025-12-20 }")
    assert balcao("check", "--policy", policy_path) == 0


def test_strict_mode_reports_violated_rule(balcao, exports, capsys):
    assert (
        balcao(
            "daily", "--strict", "--source", exports(vendas=[sale("v1", channel="app")])
        )
        == 1
    )
    assert "canal_venda_valido" in capsys.readouterr().err


def test_report_on_empty_warehouse_prints_missing_table(balcao, capsys):
    assert balcao("report", "revenue_by_hour") == 1
    assert "gold.vendas_temporais has not been published" in capsys.readouterr().err


def test_ingests_landed_files_into_bronze_and_live_tables(
    balcao, warehouse, exports, tmp_path_factory
):
    sales_dir = tmp_path_factory.mktemp("sales")
    quotes_dir = tmp_path_factory.mktemp("quotes")
    write_export_file(
        sales_dir / "file", "vendas_lotes", add_load_metadata(0, sale("v2"))
    )
    write_export_file(quotes_dir / "file", "preco_competidores", [quote("p1")])

    assert balcao("receive", "vendas_lotes", "--landing", sales_dir) == 0
    assert warehouse["bronze.vendas_lotes"].read().count() == 1
    stream_args = ("stream", "follow_price_position", "--landing", quotes_dir)
    assert balcao(*stream_args, "--source", exports()) == 0
    assert warehouse["live.precos_competitividade"].read().count() == 1


def test_list_command_prints_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The online shop against the stores." in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "daily --warehouse w",
        "report revenue_by_hour",
        "report no_such_report --source s",
        "report revenue_by_hour --source s --regions Sul",
        "report revenue_by_hour --source s --period 2026-01-02 2026-01-01",
        "check --warehouse w --policy missing.toml",
        "check --warehouse w --environment ../prod",
        "check --warehouse w --conf spark.master",
    ],
)
def test_invalid_arguments_exit_before_spark_starts(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
