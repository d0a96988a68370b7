"""Compare streaming and batch results on edge-case data after mid-batch failures."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, hour, to_date

from balcao import Tables, Warehouse
from balcao.streaming.customer_segments import follow_customer_segments
from balcao.streaming.hourly_revenue import (
    HOURLY_REVENUE,
    STREAMED_SALES,
    follow_hourly_revenue,
)
from balcao.streaming.price_position import LIVE_QUOTES, follow_price_position
from tests.support.awkward_shop import generate_edge_case_exports
from tests.support.frames import collect_multiset, collect_by_key
from tests.support.shop import parse_timestamp, customer, add_load_metadata, sale


def test_hourly_revenue_counts_only_highest_ranked_version_of_each_sale(
    spark_at_scale, tmp_path, awkward_exports, landing, land, killed_after_writing
):
    warehouse = Warehouse(spark_at_scale, str(tmp_path))
    tables = Tables.from_exports(spark_at_scale, awkward_exports)
    rows = generate_edge_case_exports()["vendas"]
    land("vendas", rows[0::3])
    follow_hourly_revenue(warehouse, landing, tables)
    land("vendas", rows[1::3])
    land("vendas", rows[2::3])
    for table_name in (STREAMED_SALES, HOURLY_REVENUE):
        with killed_after_writing(table_name):
            follow_hourly_revenue(warehouse, landing, tables)
    live_df = follow_hourly_revenue(warehouse, landing, tables)

    grouped_sales = tables.sales_with_product.groupBy(
        "data", "hora", "canal_venda", "categoria"
    )
    expected_df = grouped_sales.agg(count("*"), F.sum("quantidade"), F.sum("receita"))
    date_hour_columns = (to_date("inicio_hora"), hour("inicio_hora"))
    assert collect_multiset(
        live_df, *date_hour_columns, *live_df.columns[1:]
    ) == collect_multiset(expected_df)


def test_price_positions_use_latest_quotes_regardless_of_arrival_order(
    spark, warehouse, awkward_exports, landing, land, killed_after_writing
):
    tables = Tables.from_exports(spark, awkward_exports)
    rows = generate_edge_case_exports()["preco_competidores"]
    for offset in range(3):
        land("preco_competidores", rows[offset::3])
    with killed_after_writing(LIVE_QUOTES):
        follow_price_position(warehouse, landing, tables)
    live_df = follow_price_position(warehouse, landing, tables)

    actual_df = live_df.drop("ultima_coleta")
    assert collect_multiset(actual_df) == collect_multiset(
        tables.price_position, *actual_df.columns
    )
    latest_quote_times_df = tables.quotes.groupBy("id_produto").agg(
        F.max("data_coleta")
    )
    assert collect_multiset(live_df, "id_produto", "ultima_coleta") <= collect_multiset(
        latest_quote_times_df
    )


def test_sale_correction_reassigns_revenue_and_updates_customer_segments(
    spark, warehouse, exports, landing, land, killed_after_writing
):
    big_sale_kwargs = {"time": "2025-12-24 10:00", "price": 22000.0}
    export_dir = exports(
        clientes=[customer("c1"), customer("c2"), customer("idle")],
        vendas=[sale("small", "2025-12-13 10:00"), sale("big", **big_sale_kwargs)],
    )
    tables = Tables.from_exports(spark, export_dir)
    follow_customer_segments(warehouse, landing, tables)
    land(
        "vendas_lotes",
        add_load_metadata(
            1, sale("big", customer="c2", **big_sale_kwargs), sale("small", units=0)
        ),
    )
    with killed_after_writing("live.vendas"):
        follow_customer_segments(warehouse, landing, tables)
    land(
        "vendas_lotes",
        add_load_metadata(
            0, sale("big", customer="idle"), sale("v3", customer="unknown")
        ),
    )

    live_df = follow_customer_segments(warehouse, landing, tables)
    assert collect_by_key(live_df, *live_df.columns) == {
        "c1": (1, 10, parse_timestamp("2025-12-13 10:00"), "VIP", "REGULAR", "DESCEU"),
        "c2": (
            1,
            22000,
            parse_timestamp("2025-12-24 10:00"),
            "REGULAR",
            "VIP",
            "SUBIU",
        ),
        "idle": (0, 0, None, "REGULAR", "REGULAR", "IGUAL"),
    }
