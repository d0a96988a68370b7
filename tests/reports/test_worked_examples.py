"""Report tests on small datasets with hand-calculated expected results."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from balcao.models.prices import price_anomaly_scores, price_elasticity
from balcao.quality.restatements import revenue_restatement_bridge
from balcao.reports import crossings, price_history, pricing
from tests.support.frames import collect_multiset, collect_by_key
from tests.support.shop import (
    parse_timestamp,
    customer,
    add_load_metadata,
    get_load_time,
    product,
    quote,
    sale,
)


@pytest.fixture
def shop(exports):
    return exports(
        clientes=[customer("c1"), customer("c2", state="VA")],
        produtos=[product("p1"), product("p2", category="Casa"), product("p3")],
        preco_competidores=[
            quote("p1", "A", 50.0),
            quote("p1", "B", 110.0),
            quote("p3", "A", 9.0),
        ],
        vendas=[
            sale("v1", units=2, price=100.0),
            sale("v2", product="p2", channel="loja_fisica", price=30.0),
            sale("v3", customer="c2", price=70.0),
            sale("v4", customer="unknown", product="p2", price=5.0),
        ],
    )


def test_subtotals_count_distinct_buyers_and_group_null_regions_separately(spark, shop):
    rows = collect_multiset(crossings.sales_subtotals(spark, shop))
    assert {row for row in rows if row[0] in (3, 5, 7)} == {
        (3, "ecommerce", None, None, 3, 4, 275, 3),
        (3, "loja_fisica", None, None, 1, 1, 30, 1),
        (5, None, "Sudeste", None, 2, 3, 230, 1),
        (5, None, "Norte", None, 1, 1, 70, 1),
        (5, None, None, None, 1, 1, 5, 1),
        (7, None, None, None, 4, 5, 305, 3),
    }


def test_price_exposure_sums_only_amount_paid_above_market_mean(spark, shop):
    assert set(collect_multiset(crossings.segment_price_exposure(spark, shop))) == {
        ("REGULAR", "ACIMA_DA_MEDIA", True, 2, 270, 2, 1, 40),
        ("REGULAR", "SEM_COMPARACAO", False, 1, 30, 1, 1, 0),
        (None, "SEM_COMPARACAO", False, 1, 5, 1, 1, 0),
    }


def test_best_sellers_exclude_nulls_per_dimension(spark, shop):
    rows = collect_multiset(crossings.best_sellers_by_dimension(spark, shop))
    assert {row for row in rows if row[0] in ("regiao", "categoria")} == {
        ("regiao", 1, "Sudeste", 230, 2, 115, 1),
        ("regiao", 2, "Norte", 70, 1, 70, 1),
        ("categoria", 1, "Lazer", 270, 2, 135, 2),
        ("categoria", 2, "Casa", 35, 2, Decimal("17.50"), 2),
    }


def test_price_class_changes_or_becomes_null_without_suspect_quotes(spark, shop):
    assert set(collect_multiset(pricing.price_class_without_suspects(spark, shop))) == {
        (
            "p1",
            "ACIMA_DA_MEDIA",
            1,
            110,
            Decimal("-9.09"),
            "MAIS_BARATO_QUE_TODOS",
            True,
        ),
        ("p3", "MAIS_CARO_QUE_TODOS", 0, None, None, None, True),
    }


def test_elasticity_is_minus_two_when_price_halves_and_units_quadruple(spark, exports):
    export_dir = exports(
        vendas=[sale("v1", units=3, price=100.0), sale("v2", units=12, price=50.0)]
    )
    (row,) = price_elasticity(spark, export_dir).collect()
    assert row[1:] == pytest.approx((2, -2, math.log(3)))


def test_anomaly_scores_use_lower_median(spark, exports):
    prices = {"A": 90.0, "B": 100.0, "C": 120.0, "D": 200.0}
    export_dir = exports(
        preco_competidores=[quote("p1", *offer) for offer in prices.items()]
    )
    scores = collect_by_key(
        price_anomaly_scores(spark, export_dir), "nome_concorrente", "escore", "anomalo"
    )
    assert [scores[name][0] for name in prices] == pytest.approx(
        [-0.6745, 0, 1.349, 6.745]
    )
    assert [name for name in prices if scores[name][1]] == ["D"]


@pytest.fixture
def quoted_over_time(exports):
    price_series = {
        "A": {1: 90.0, 2: 50.0, 3: 40.0, 5: 95.0, 6: 30.0},
        "B": {3: 55.0, 6: 100.0},
    }
    quotes = [
        quote("p1", competitor, price, f"2026-01-0{day}")
        for competitor, prices in price_series.items()
        for day, price in prices.items()
    ]
    ignored_quotes = [
        quote("p1", "A", 10.0, "2026-01-05"),
        quote("p1", None),
        quote("p1", "C", 1.0, "?"),
    ]
    sale_times = {
        "before": "2025-12-31",
        "tied": "2026-01-03",
        "later": "2026-01-05 12:00",
    }
    sales = [sale(sale_id, time, price=80.0) for sale_id, time in sale_times.items()]
    return exports(preco_competidores=quotes + ignored_quotes, vendas=sales)


def test_market_price_uses_quotes_as_of_sale_time(spark, quoted_over_time):
    market_df = price_history.market_price_at_sale_time(spark, quoted_over_time)
    assert collect_by_key(market_df, "id_venda", *market_df.columns[4:]) == {
        "before": (0, None, None, None, None, None, False),
        "tied": (
            2,
            Decimal("47.50"),
            40,
            55,
            Decimal("68.42"),
            "MAIS_CARO_QUE_TODOS",
            True,
        ),
        "later": (2, 75, 55, 95, Decimal("6.67"), "ACIMA_DA_MEDIA", True),
    }


def test_suspect_price_episode_ends_only_on_plausible_quote(spark, quoted_over_time):
    timestamps = {day: parse_timestamp(f"2026-01-0{day}") for day in range(1, 7)}
    assert set(
        collect_multiset(price_history.suspect_price_episodes(spark, quoted_over_time))
    ) == {
        ("p1", "A", timestamps[2], timestamps[3], 2, 40, 90, timestamps[5], 1),
        ("p1", "A", timestamps[6], timestamps[6], 1, 30, 95, None, 0),
        ("p1", "B", timestamps[3], timestamps[3], 1, 55, None, timestamps[6], 1),
    }


def test_restatement_bridge_splits_date_and_amount_changes_and_ignores_duplicates(
    spark, exports
):
    restated_sales = [sale("v1", "2025-12-21 10:00", price=25.0), sale("v3", price=7.0)]
    load_rows = add_load_metadata(0, *restated_sales) + add_load_metadata(
        1, *restated_sales, sale("v2", units=0)
    )
    export_dir = exports(vendas=[sale("v1"), sale("v2")], vendas_lotes=load_rows)
    assert collect_multiset(revenue_restatement_bridge(spark, export_dir)) == Counter(
        [
            (get_load_time(0), date(2025, 12, 20), 2, 20, 7, -10, 0, 17),
            (get_load_time(0), date(2025, 12, 21), 1, 0, 0, 10, 15, 25),
        ]
    )
