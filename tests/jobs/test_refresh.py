from balcao import Tables
from balcao.jobs.refresh import TableRefresher, build_refresh_report
from balcao.plans.declarations import GOLD_TABLES
from tests.support.frames import collect_by_key
from tests.support.shop import product, sale


def test_strict_refresh_reports_invalid_rows_for_skipped_tables(
    spark, warehouse, exports
):
    folder = exports(produtos=[product(None)], vendas=[sale("v1", units=0), sale(None)])
    results = TableRefresher(
        warehouse, Tables.from_exports(spark, folder), strict=True
    ).build_all()
    report_df = build_refresh_report(warehouse, results)
    assert collect_by_key(
        report_df, "tabela", "status", "linhas_invalidas", "linhas"
    ) == {
        "silver.produtos": ("FALHOU", 1, None),
        "silver.clientes": ("OK", 0, 1),
        "silver.preco_competidores": ("IGNORADA", 0, None),
        "silver.vendas": ("IGNORADA", 2, None),
        **{table.name: ("IGNORADA", None, None) for table in GOLD_TABLES},
    }
