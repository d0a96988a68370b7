from decimal import Decimal

from balcao import Tables
from tests.support.frames import collect_by_key
from tests.support.shop import customer, product, quote, sale


def test_segment_thresholds_are_inclusive_and_non_buyers_are_ranked(spark, exports):
    customer_revenue = {
        "a": 22000.0,
        "b": 21999.99,
        "c": 17000.0,
        "d": 16999.99,
        "unknown": 50000.0,
    }
    export_dir = exports(
        clientes=[customer(key) for key in "abcdfe"],
        vendas=[
            sale(key, customer=key, price=price)
            for key, price in customer_revenue.items()
        ],
    )
    segments_df = Tables.from_exports(spark, export_dir).customer_segments
    assert collect_by_key(
        segments_df, "id_cliente", "ranking_receita", "segmento_cliente", "ticket_medio"
    ) == {
        "a": (1, "VIP", 22000),
        "b": (2, "TOP_TIER", Decimal("21999.99")),
        "c": (3, "TOP_TIER", 17000),
        "d": (4, "REGULAR", Decimal("16999.99")),
        "e": (5, "REGULAR", None),
        "f": (6, "REGULAR", None),
    }


def test_product_ranking_labels_unregistered_products_and_breaks_ties_by_id(
    spark, exports
):
    product_revenue = {
        "p2": 10.0,
        "p1": 10.0,
        "uncategorised": 5.0,
        "unregistered": 30.0,
    }
    export_dir = exports(
        produtos=[
            *map(product, ("p1", "p2", "unsold")),
            product("uncategorised", category=None),
        ],
        vendas=[
            sale(key, product=key, price=price)
            for key, price in product_revenue.items()
        ],
    )
    products_df = Tables.from_exports(spark, export_dir).product_sales
    columns = (
        "produto_cadastrado",
        "categoria",
        "ranking_receita",
        "ranking_na_categoria",
    )
    assert collect_by_key(products_df, "id_produto", *columns) == {
        "unregistered": (False, "Não cadastrado", 1, 1),
        "p1": (True, "Lazer", 2, 1),
        "p2": (True, "Lazer", 3, 2),
        "uncategorised": (True, "Não cadastrado", 4, 2),
    }


def test_price_classification_checks_min_and_max_before_mean(spark, exports):
    our_prices = (7.99, 8.0, 9.0, 10.0, 10.01)
    export_dir = exports(
        produtos=[product(str(price), price=price) for price in our_prices],
        preco_competidores=[
            quote(str(price), *offer)
            for price in our_prices
            for offer in (("Feira", 8.0), (None, 10.0))
        ],
    )
    positions_df = Tables.from_exports(spark, export_dir).price_position
    columns = (
        "classificacao_preco",
        "diferenca_pct_vs_media",
        "total_concorrentes",
        "receita",
    )
    assert collect_by_key(positions_df, "id_produto", *columns) == {
        "7.99": ("MAIS_BARATO_QUE_TODOS", Decimal("-11.22"), 1, 0),
        "8.0": ("ABAIXO_DA_MEDIA", Decimal("-11.11"), 1, 0),
        "9.0": ("NA_MEDIA", 0, 1, 0),
        "10.0": ("ACIMA_DA_MEDIA", Decimal("11.11"), 1, 0),
        "10.01": ("MAIS_CARO_QUE_TODOS", Decimal("11.22"), 1, 0),
    }


def test_scoreboard_reports_no_affected_rows_or_revenue_for_clean_data(spark, exports):
    export_dir = exports(
        preco_competidores=[quote("p1", competitor) for competitor in "ABCD"]
    )
    scoreboard_df = Tables.from_exports(spark, export_dir).scoreboard
    metrics_by_rule = collect_by_key(
        scoreboard_df, "regra", "linhas_afetadas", "receita_afetada"
    )
    assert list(metrics_by_rule.values()) == 7 * [(0, None)]
