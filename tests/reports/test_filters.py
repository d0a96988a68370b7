from datetime import date
from decimal import Decimal

from balcao import Period
from balcao.reports import commercial, customers, pricing
from balcao.reports.filters import CustomerFilter, PriceFilter, SalesFilter
from tests.support.frames import collect_multiset, collect_by_key
from tests.support.shop import customer, product, quote, sale

CHRISTMAS = Period(date(2025, 12, 24), date(2025, 12, 25))


def test_sales_filters_apply_before_aggregation_and_ranking(spark, exports):
    export_dir = exports(
        produtos=[product("p1", category="Lazer"), product("p2", category="Casa")],
        vendas=[
            sale(
                "too early", "2025-12-23 23:59:59", channel="loja_fisica", price=900.0
            ),
            sale("online", "2025-12-24 12:00:00", price=900.0),
            sale("first", "2025-12-24 00:00:00", channel="loja_fisica", price=1.0),
            sale(
                "last",
                "2025-12-25 23:59:59",
                product="p2",
                channel="loja_fisica",
                price=2.0,
            ),
        ],
    )
    store_filter = SalesFilter(CHRISTMAS, ["Loja física"])
    categories_df = commercial.revenue_by_category(spark, export_dir, store_filter)
    assert collect_by_key(categories_df, "posicao", "categoria", "receita") == {
        1: ("Casa", 2),
        2: ("Lazer", 1),
    }
    top_products_df = commercial.top_products_filtered(
        spark, export_dir, {"stores": store_filter}, count=1
    )
    assert collect_by_key(top_products_df, "id_produto", "receita") == {"p2": 2}
    hourly_df = commercial.revenue_by_hour(spark, export_dir, store_filter)
    assert collect_by_key(hourly_df, "hora", "posicao") == {23: 1, 0: 2}


def test_kpis_include_filters_that_match_no_rows(spark, exports):
    sales_kpis_df = commercial.commercial_kpis(
        spark, exports(), {"none": SalesFilter(CHRISTMAS)}
    )
    assert list(collect_multiset(sales_kpis_df)) == [
        ("none", None, 0, None, None, None)
    ]
    customer_kpis_df = customers.customer_kpis(
        spark, exports(), {"none": CustomerFilter(["VIP"])}
    )
    assert list(collect_multiset(customer_kpis_df)) == [("none", 0, 0, 0, None, None)]


def test_customer_filter_requires_both_segment_and_region_to_match(spark, exports):
    export_dir = exports(
        clientes=[
            customer("c1", state="PM"),
            customer("c2", state="PM"),
            customer("c3"),
        ],
        vendas=[sale(key, customer=key, price=30000.0) for key in ("c1", "c3")],
    )
    regions_df = customers.revenue_by_region(
        spark, export_dir, CustomerFilter(["VIP"], ["Sul"])
    )
    assert collect_by_key(regions_df, "regiao", "clientes") == {"Sul": 1}


def test_price_filter_accepts_class_labels_or_codes(spark, exports):
    export_dir = exports(
        produtos=[
            product("p1"),
            product("p2"),
            product("p3"),
            product("p4", category="Casa"),
        ],
        preco_competidores=[
            quote("p1", price=90.0),
            quote("p2", price=110.0),
            quote("p3"),
        ],
    )
    price_filter = PriceFilter(["Lazer"], ["Mais caro que todos", "NA_MEDIA"])
    price_gaps = collect_by_key(
        pricing.pricing_dataset(spark, export_dir, price_filter),
        "id_produto",
        "dif_vs_media",
    )
    assert price_gaps == {"p1": Decimal("0.1111"), "p3": 0}


def test_weekday_average_includes_days_without_sales_only_when_requested(
    spark, exports
):
    export_dir = exports(vendas=[sale("v1", "2025-12-20 10:00", price=50.0)])

    def collect_weekday_stats(**options):
        report_df = commercial.revenue_by_weekday(spark, export_dir, **options)
        return collect_by_key(report_df, "dia_semana", "dias", "receita_media_dia")

    assert collect_weekday_stats() == {"Sábado": (1, 50)}
    with_idle_days = collect_weekday_stats(count_idle_days=True)
    assert (with_idle_days["Sábado"], with_idle_days["Terça"]) == ((5, 10), (4, 0))
