from datetime import date
from decimal import Decimal

import pytest

from balcao import Period, Policy, SegmentLimits


def test_policy_file_overrides_only_specified_settings():
    policy = Policy.from_toml("""
        suspect_ratio = 0.55
        period = { start = 2026-02-01, end = 2026-02-28 }
        segments = { vip = 900, top_tier = 400.50 }
        """)
    assert policy == Policy(
        suspect_ratio=Decimal("0.55"),
        period=Period(date(2026, 2, 1), date(2026, 2, 28)),
        segments=SegmentLimits(Decimal(900), Decimal("400.50")),
    )


@pytest.mark.parametrize(
    "text",
    [
        "suspect_share = 0.5",
        "segments = { vip = 1, top_tier = 2 }",
        "period = { start = 2026-02-02, end = 2026-02-01 }",
        "period = {",
    ],
)
def test_rejects_invalid_policy(text):
    with pytest.raises(ValueError):
        Policy.from_toml(text)


def test_previous_period_has_same_length_and_ends_day_before_start():
    week = Period(date(2026, 1, 5), date(2026, 1, 11))
    assert week.previous == Period(date(2025, 12, 29), date(2026, 1, 4))
