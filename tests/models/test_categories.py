from statistics import fmean

import pytest

from balcao.models.categories import category_suggestion
from tests.support.frames import collect_by_key
from tests.support.shop import product

LABELED_PRODUCTS = [
    product("b1", "Bola Azul", "Lazer"),
    product("b2", "bola verde", "Lazer"),
    product("b3", "BOLA", "Lazer"),
    product("p1", "Pote Azul", "Casa"),
    product("p2", "Pote 😀", "Casa"),
]


def get_category_suggestions(spark, exports, *products):
    suggestions_df = category_suggestion(spark, exports(produtos=products))
    return collect_by_key(
        suggestions_df, "id_produto", "categoria_sugerida", "confianca"
    )


def test_suggests_missing_categories_even_for_null_product_names(spark, exports):
    uncategorised = [product("x", "Pote", None), product("y", None, None)]
    suggestions = get_category_suggestions(
        spark, exports, *LABELED_PRODUCTS, *uncategorised
    )
    assert (suggestions["x"][0], suggestions["y"][0]) == ("Casa", "Lazer")
    assert all(0 < confidence < 1 for _, confidence in suggestions.values())


def test_own_category_does_not_leak_into_suggestion(spark, exports):
    suggestions = {
        get_category_suggestions(
            spark,
            exports,
            *LABELED_PRODUCTS,
            product("x", "Pote Azul Raro", own_category)
        )["x"]
        for own_category in ("Lazer", "Casa", "Única", None)
    }
    assert [category for category, _ in suggestions] == ["Casa"]


def test_suggestion_is_null_when_no_other_product_has_a_category(spark, exports):
    suggestions = get_category_suggestions(
        spark, exports, product("only", "Bola"), product("other", "Bola", None)
    )
    assert suggestions["only"] == (None, None) and suggestions["other"][0] == "Lazer"


def test_holdout_accuracy_meets_threshold(spark, warehouse, samples):
    suggestions_df = category_suggestion(spark, str(samples / "sf0.01"), warehouse)
    labeled_rows = suggestions_df.dropna(subset="categoria").collect()
    accuracy = fmean(row.categoria_sugerida == row.categoria for row in labeled_rows)
    assert accuracy >= 0.7
    assert warehouse["metrics.categorias"].read().first() == (
        len(labeled_rows),
        pytest.approx(accuracy),
    )
