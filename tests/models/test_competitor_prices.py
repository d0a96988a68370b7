import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest

from balcao import Tables
from balcao.models.competitor_index import competitor_price_index
from balcao.models.prices import competitor_ratio_quantiles
from tests.support.frames import collect_multiset, collect_by_key
from tests.support.shop import quote


def mean_by_key(pairs):
    grouped = defaultdict(list)
    for key, value in pairs:
        grouped[key].append(value)
    return {key: fmean(values) for key, values in grouped.items()}


def compute_reference_price_index(quotes, iterations):
    log_prices = [
        (product_id, competitor, math.log(price))
        for product_id, competitor, price in quotes
    ]
    competitor_effects = defaultdict(float)
    for _ in range(iterations):
        product_effects = mean_by_key(
            (product_id, y - competitor_effects[competitor])
            for product_id, competitor, y in log_prices
        )
        competitor_effects = mean_by_key(
            (competitor, y - product_effects[product_id])
            for product_id, competitor, y in log_prices
        )
    return {
        competitor: math.exp(effect)
        for competitor, effect in competitor_effects.items()
    }


@pytest.mark.parametrize(
    ("session", "iterations"), [("spark", 10), ("spark_at_scale", 2)]
)
def test_price_index_matches_reference_implementation(
    request, awkward_exports, session, iterations
):
    spark = request.getfixturevalue(session)
    valid_quotes_df = Tables.from_exports(
        spark, awkward_exports
    ).competitor_prices.filter("NOT preco_suspeito AND nome_concorrente IS NOT NULL")
    quotes = collect_multiset(
        valid_quotes_df, "id_produto", "nome_concorrente", "preco_concorrente"
    )
    index_df = competitor_price_index(spark, awkward_exports, iterations)
    assert collect_by_key(index_df, "nome_concorrente", "produtos", "indice") == {
        competitor: (
            sum(competitor == quoted_by for _, quoted_by, _ in quotes),
            pytest.approx(expected, rel=1e-12),
        )
        for competitor, expected in compute_reference_price_index(
            quotes, iterations
        ).items()
    }


def test_price_index_is_empty_when_competitor_names_are_null(spark, exports):
    source_dir = exports(preco_competidores=[quote("p1", None)])
    assert competitor_price_index(spark, source_dir, iterations=2).isEmpty()


def test_ratio_quantiles_are_within_rank_tolerance(spark, awkward_exports):
    quotes_df = Tables.from_exports(spark, awkward_exports).priced_quotes
    quotes_by_competitor = defaultdict(list)
    for row in quotes_df.dropna(subset=["nome_concorrente", "preco_atual"]).collect():
        quotes_by_competitor[row.nome_concorrente].append(row)

    quantiles = competitor_ratio_quantiles(spark, awkward_exports).collect()
    assert len(quantiles) == 7 * len(quotes_by_competitor)
    for competitor, percentile, price_count, suspect_count, ratio in quantiles:
        rows = quotes_by_competitor[competitor]
        assert (price_count, suspect_count) == (
            len(rows),
            sum(row.preco_suspeito for row in rows),
        )
        ratios = sorted(
            float(row.preco_concorrente) / float(row.preco_atual) for row in rows
        )
        rank = price_count * percentile / 100
        assert ratio in ratios
        assert bisect_left(ratios, ratio) <= rank <= bisect_right(ratios, ratio) + 1
