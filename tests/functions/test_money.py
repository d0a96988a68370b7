import random
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan, nextafter

from pyspark.sql.functions import coalesce, lit

from balcao.functions import money
from balcao.operators.expectations import any_rule_fails
from balcao.plans.rules import PRODUCT_RULES
from tests.support.frames import evaluate, create_df

CENT = Decimal("0.01")


def test_to_price_rounds_half_up_from_shortest_decimal_repr(spark):
    rng = random.Random(0)
    midpoints = [
        (10 * rng.randrange(10 ** rng.randint(1, 9)) + 5) / 1000 for _ in range(2000)
    ]
    raw = [
        value
        for mid in midpoints
        for value in (nextafter(mid, 0), mid, nextafter(mid, inf))
    ]
    expected = [Decimal(repr(value)).quantize(CENT, ROUND_HALF_UP) for value in raw]
    assert evaluate(spark, money.to_price("raw"), "raw double", zip(raw)) == expected


def test_to_price_returns_null_for_invalid_values(spark):
    raw = [None, nan, inf, -inf, 99999999.995, 1e300]
    assert evaluate(spark, money.to_price("raw"), "raw double", zip(raw)) == len(
        raw
    ) * [None]


def test_price_rule_matches_to_price_at_rounding_boundaries(spark):
    bounds = [0.005, 99999999.995]
    raw = [
        value
        for bound in bounds
        for value in (nextafter(bound, 0), bound, nextafter(bound, inf))
    ]
    rows = [("p", value) for value in raw]
    schema = "id_produto string, preco_atual double"
    is_valid_price = coalesce(money.to_price("preco_atual") > 0, lit(False))
    accepted = evaluate(spark, ~any_rule_fails(PRODUCT_RULES), schema, rows)
    assert accepted == [False, True, True, True, False, False]
    assert accepted == evaluate(spark, is_valid_price, schema, rows)


def test_amount_per_count_is_exact_at_any_magnitude(spark):
    rows = [
        (Decimal("0.05"), 2),
        (Decimal("10.00"), 3),
        (Decimal("9999999999999999.99"), 2),
        (Decimal("4999999999.99"), 10**12),
        (Decimal("5.00"), 0),
    ]
    actual = evaluate(
        spark, money.per("value", "n"), "value decimal(18,2), n bigint", rows
    )
    assert actual == [Decimal("0.03"), Decimal("3.33"), Decimal(5 * 10**15), 0, None]


def test_mean_price_rounds_half_up_and_ignores_nulls(spark):
    prices_df = create_df(
        spark, "price decimal(10,2)", zip([Decimal("1.00"), Decimal("1.01"), None])
    )
    assert prices_df.agg(money.mean_price("price")).first()[0] == Decimal("1.01")


def test_percent_gap_rounds_half_away_from_zero(spark):
    pairs = [
        ("200.01", "200"),
        ("199.99", "200"),
        ("10", "8.50"),
        ("99999999.99", "0.01"),
    ]
    rows = [tuple(map(Decimal, pair)) for pair in pairs]
    gaps = evaluate(
        spark, money.percent_gap("a", "b"), "a decimal(10,2), b decimal(10,2)", rows
    )
    assert gaps == [CENT, -CENT, Decimal("17.65"), 999999999800]


def test_format_brl_uses_brazilian_currency_format(spark):
    rows = zip([Decimal("1234567.50"), None])
    formatted = evaluate(spark, money.format_brl("value"), "value decimal(18,2)", rows)
    assert formatted == ["R$ 1.234.567,50", None]
