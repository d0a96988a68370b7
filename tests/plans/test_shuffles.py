"""Test shuffle volume when no table is small enough to broadcast. The sales data is synthetic."""

from collections import Counter
from dataclasses import replace

import pytest

from balcao import Warehouse
from balcao.jobs.refresh import TableRefresher
from balcao.operators import checks
from balcao.plans import declarations, silver
from balcao.plans.tables import Tables
from balcao.sources.exports import SCHEMAS
from tests.support.frames import (
    collect_multiset,
    create_df,
    get_physical_plan,
    count_shuffled_rows,
)

SALES_ROW_COUNT = 3000


def sales(spark):
    """Generate 30 sales for each of 100 products, spread over three days."""
    return spark.range(SALES_ROW_COUNT).selectExpr(
        "concat('v', id) AS id_venda",
        "TIMESTAMP_NTZ '2026-01-01 10:00:00' + make_dt_interval(int(id % 3)) AS data_venda",
        "concat('c', id % 7) AS id_cliente",
        "concat('p', id % 100) AS id_produto",
        "'ecommerce' AS canal_venda",
        "2L AS quantidade",
        "1.5D AS preco_unitario",
    )


def test_flag_sales_shuffles_only_sales_of_suspect_products(spark_at_scale):
    catalogue_df = spark_at_scale.range(1, 100).selectExpr(
        "concat('p', id) AS id_produto",
        """CASE id WHEN 1 THEN TIMESTAMP_NTZ '2026-01-02 10:00:00' WHEN 2 THEN NULL
           ELSE TIMESTAMP_NTZ '2026-01-01 10:00:00' END AS data_criacao""",
    )
    flagged_df = silver.flag_sales(
        silver.sale_lines(sales(spark_at_scale)), catalogue_df
    )
    expected = Counter(
        {(False, False): 30, (True, True): 10, (True, False): SALES_ROW_COUNT - 40}
    )
    assert (
        collect_multiset(flagged_df, "produto_cadastrado", "venda_antes_do_cadastro")
        == expected
    )
    assert sum(count_shuffled_rows(flagged_df)) < SALES_ROW_COUNT / 10


@pytest.fixture(scope="module")
def shop(spark_at_scale):
    """Build sales and dimension tables, omitting customer c0 and product p0 from the dimensions."""
    dimensions = {
        "produtos": [
            (f"p{n}", f"Mesa {n}", "Casa", "Acme", 1.5, None) for n in range(1, 101)
        ],
        "clientes": [
            (f"c{n}", f"Ana {n}", "SP", "Brasil", None) for n in range(1, 1000)
        ],
        "preco_competidores": [
            (f"p{n}", "Feira", 2.0, "2026-01-01") for n in (0, 1, 100)
        ],
        "estados": [
            (1, "SP", "São Paulo", {"id": 1, "sigla": "SE", "nome": "Sudeste"})
        ],
    }
    raw_dfs = {
        name: create_df(spark_at_scale, SCHEMAS[name], rows)
        for name, rows in dimensions.items()
    }
    id_expr = "int(substr(id_venda, 2))"
    raw_dfs["vendas"] = sales(spark_at_scale).selectExpr(
        "* EXCEPT (id_cliente)",
        f"concat('c', IF({id_expr} > 2499, 1, {id_expr} % 997)) id_cliente",
    )
    return Tables(raw_dfs.get)


@pytest.fixture(scope="module")
def refreshed(spark_at_scale, shop, tmp_path_factory):
    warehouse = Warehouse(
        spark_at_scale, str(tmp_path_factory.mktemp("refreshed")), views=False
    )
    TableRefresher(warehouse, shop).build_all()
    return warehouse


def build_table_plan(table, shop, warehouse):
    return table.plan(
        shop.built_on({dep: warehouse[dep].read() for dep in table.needs})
    )


def test_distinct_buyers_are_counted_without_shuffling_sales(shop, refreshed):
    hourly_df = build_table_plan(declarations.SALES_BY_TIME_CHANNEL, shop, refreshed)
    assert collect_multiset(hourly_df) == collect_multiset(shop.time_channel)
    assert sum(count_shuffled_rows(hourly_df)) < SALES_ROW_COUNT / 10


def test_stored_sales_join_customers_without_sort_merge_join(shop, refreshed):
    columns = declarations.SALES_WIDE.schema.names
    wide_df = build_table_plan(declarations.SALES_WIDE, shop, refreshed)
    assert collect_multiset(wide_df, *columns) == collect_multiset(
        shop.sales_wide, *columns
    )
    assert "SortMergeJoin [id_cliente" not in get_physical_plan(wide_df)


def test_product_join_does_not_shuffle_sales(shop, refreshed):
    table = declarations.SALES_WIDE
    expected = collect_multiset(shop.sales_wide, *table.schema.names)
    assert collect_multiset(refreshed[table.name].read()) == expected
    for wide_df in build_table_plan(table, shop, refreshed), table.plan(shop):
        assert collect_multiset(wide_df, *table.schema.names) == expected
        assert sum(count_shuffled_rows(wide_df)) < SALES_ROW_COUNT / 10


@pytest.mark.parametrize("surplus", [[], ["v1", "v1", "v2", None, None]])
def test_uniqueness_check_shuffles_only_candidate_duplicates(spark_at_scale, surplus):
    extra_ids_df = create_df(
        spark_at_scale, "id_venda string", [(value,) for value in [None, *surplus]]
    )
    ids_df = sales(spark_at_scale).select("id_venda").union(extra_ids_df)
    results_df = checks.run_checks(
        {1: checks.expect_unique("sales", ["id_venda"])}, {"sales": ids_df}
    )
    assert collect_multiset(results_df, "problemas") == {(len(surplus),): 1}
    assert sum(count_shuffled_rows(results_df)) < SALES_ROW_COUNT / 10


@pytest.mark.parametrize("earlier", [[declarations.PRODUCT_SALES], []])
def test_price_position_reuses_product_totals_only_from_same_refresh(
    shop, refreshed, earlier
):
    input_files = []

    def plan_and_record_inputs(tables):
        input_files.extend(tables.price_position.inputFiles())
        return tables.price_position

    price_table = replace(declarations.PRICE_POSITION, plan=plan_and_record_inputs)
    TableRefresher(refreshed, shop).build_all([*earlier, price_table])
    totals = collect_multiset(
        refreshed[price_table.name].read(), "id_produto", "itens_vendidos", "receita"
    )
    assert totals == {("p1", 60, 90): 1, ("p100", 0, 0): 1}
    assert any("/gold/vendas_produtos/" in file for file in input_files) == bool(
        earlier
    )
    assert any("/silver/vendas/" in file for file in input_files) != bool(earlier)
