from collections import Counter
from datetime import date
from decimal import Decimal
from math import nan

from balcao import Policy, Tables
from tests.support.frames import collect_multiset, collect_by_key, get_physical_plan
from tests.support.shop import parse_timestamp, customer, product, quote, sale


def test_flags_product_names_that_mention_another_brand(spark, exports):
    cases = [
        ("Tênis Zeta Veloz", "Ômega", True),
        ("Tênis ZETA Veloz", "zeta", False),
        ("Capa Zeta para ÔMEGA", "Zeta", True),
        ("Capa Omega", "Zeta", False),
        ("Camisa de algodão", "Zeta", False),
        ("TV lg 50", "LG", False),
        ("Meia Zeta", None, False),
        ("Meia Zeta", " ", True),
        (None, "Zeta", False),
        ("Bola Extinta", "Zeta", False),
    ]
    rows = [
        product(str(n), name, brand=brand) for n, (name, brand, _) in enumerate(cases)
    ]
    export_dir = exports(
        produtos=[*rows, product("rejected", brand="Extinta", price=nan)]
    )
    products_df = Tables.from_exports(spark, export_dir).products
    expected = {str(n): flagged for n, (_, _, flagged) in enumerate(cases)}
    assert (
        collect_by_key(products_df, "id_produto", "marca_divergente_do_nome")
        == expected
    )


def test_price_tier_lower_bounds_are_exclusive(spark, exports):
    tiers = {500.004: "BASICO", 500.005: "MEDIO", 1000.0: "MEDIO", 1000.01: "PREMIUM"}
    export_dir = exports(produtos=[product(str(price), price=price) for price in tiers])
    actual = collect_by_key(
        Tables.from_exports(spark, export_dir).catalogue, "id_produto", "faixa_preco"
    )
    assert actual == {str(price): tier for price, tier in tiers.items()}


def test_customer_deduplication_keeps_latest_valid_record(spark, exports):
    rows = [
        customer("c1", "velha", state="PM", joined="2024-01-01"),
        customer("c1", "Sra. NOVA DA SERRA", state=" va "),
        customer("c1", "perdida", state="XX", joined="2026-01-01"),
        customer("c2", state=None),
    ]
    customers_df = Tables.from_exports(spark, exports(clientes=rows)).customers
    actual = collect_by_key(
        customers_df, "id_cliente", "nome_cliente", "estado", "nome_estado", "regiao"
    )
    assert actual == {"c1": ("Nova da Serra", "VA", "Vale Alto", "Norte")}


def test_quote_deduplication_keeps_latest_and_breaks_ties_by_highest_price(
    spark, exports
):
    rows = [
        quote("p1", "Feira", 90.0, "2026-01-05 23:00:00-03:00"),
        quote("p1", "Feira", 95.0, "2026-01-06 01:00:00"),
        quote("p1", "Feira", 99.0, "amanhã"),
        quote("p1", None, 70.0, None),
        quote("p1", None, 80.0, "2026-02-30"),
    ]
    quotes_df = Tables.from_exports(spark, exports(preco_competidores=rows)).quotes
    actual = collect_by_key(
        quotes_df, "nome_concorrente", "preco_concorrente", "data_coleta"
    )
    assert actual == {
        "Feira": (90, parse_timestamp("2026-01-06 02:00")),
        None: (80, None),
    }


def test_price_exactly_at_suspect_ratio_is_not_flagged(spark, exports):
    # In double precision, 0.6 * 10.05 evaluates to slightly more than 6.03.
    rows = [
        quote("p1", "below", 6.02),
        quote("p1", "at", 6.03),
        quote("unknown", "orphan", 0.01),
    ]
    export_dir = exports(produtos=[product("p1", price=10.05)], preco_competidores=rows)

    def collect_suspect_flags(policy):
        quotes_df = Tables.from_exports(spark, export_dir, policy).competitor_prices
        return collect_by_key(quotes_df, "nome_concorrente", "preco_suspeito")

    assert collect_suspect_flags(Policy()) == {
        "below": True,
        "at": False,
        "orphan": False,
    }
    assert collect_suspect_flags(Policy(suspect_ratio=Decimal("0.7")))["at"]


def test_suspect_sales_are_flagged_and_retain_revenue(spark, exports):
    export_dir = exports(
        produtos=[
            product("p1", created="2025-12-20 10:30:00"),
            product("p2", created=None),
        ],
        vendas=[
            sale("just before", "2025-12-20 10:29:59"),
            sale("same instant", "2025-12-20 10:30:00"),
            sale("undated product", product="p2"),
            sale("unregistered", product="P1"),
        ],
    )
    sales_df = Tables.from_exports(spark, export_dir).sales
    assert collect_by_key(
        sales_df, "id_venda", "produto_cadastrado", "venda_antes_do_cadastro", "receita"
    ) == {
        "just before": (True, True, 10),
        "same instant": (True, False, 10),
        "undated product": (True, False, 10),
        "unregistered": (False, False, 10),
    }


def test_revenue_uses_rounded_price_and_date_parts_use_utc(spark, exports):
    export_dir = exports(
        vendas=[sale("v1", "2025-12-13 23:59:59", units=300, price=1.005)]
    )
    sales_df = Tables.from_exports(spark, export_dir).sale_lines
    actual = collect_multiset(
        sales_df, "receita", "data", "hora", "dia_semana_num", "dia_semana"
    )
    assert actual == Counter([(Decimal("303.00"), date(2025, 12, 13), 23, 7, "Sábado")])


def test_sales_plan_pushes_down_filters_and_shuffles_once(spark, exports):
    plan = get_physical_plan(Tables.from_exports(spark, exports()).sale_lines)
    assert "PushedFilters: [IsNotNull" in plan and plan.count("Exchange") == 1
