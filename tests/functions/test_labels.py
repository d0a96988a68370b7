from decimal import Decimal

import pytest

from balcao.functions.labels import matches_selection, position_in, relabel, assign_tier
from tests.support.frames import evaluate

CODES = [("a",), ("b",), (None,)]


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [
        (True, ["low", "mid", "top", "top", "low"]),
        (False, ["low", "low", "mid", "top", "low"]),
    ],
)
def test_assign_tier_supports_inclusive_and_exclusive_thresholds(
    spark, inclusive, expected
):
    label = assign_tier(
        "value", {"mid": Decimal(10), "top": Decimal(20)}, "low", inclusive=inclusive
    )
    assert evaluate(spark, label, "value int", zip([9, 10, 20, 21, None])) == expected


def test_relabel_preserves_unmapped_codes(spark):
    assert evaluate(spark, relabel("code", {"a": "A"}), "code string", CODES) == [
        "A",
        "b",
        None,
    ]


def test_position_in_is_one_based(spark):
    assert evaluate(spark, position_in("code", ["b", "a"]), "code string", CODES) == [
        2,
        1,
        None,
    ]


def test_empty_selection_matches_all_rows(spark):
    assert evaluate(spark, matches_selection("code", []), "code string", CODES) == [
        True,
        True,
        True,
    ]
    assert evaluate(spark, matches_selection("code", ["b"]), "code string", CODES) == [
        False,
        True,
        None,
    ]
