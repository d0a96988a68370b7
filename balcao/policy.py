"""Business thresholds shared by the tables, checks and reports."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def previous(self) -> Period:
        """The period of the same length that ends the day before this one starts."""
        return Period(self.start - timedelta(self.days), self.start - timedelta(1))


@dataclass(frozen=True)
class SegmentLimits:
    """Minimum revenue for the VIP and TOP_TIER customer segments."""

    vip: Decimal
    top_tier: Decimal

    def __post_init__(self) -> None:
        if self.vip < self.top_tier:
            raise ValueError("the VIP limit cannot lie below the TOP_TIER limit")


@dataclass(frozen=True)
class Policy:
    """Configurable business thresholds.

    Attributes:
        period: The documented date range of the sales export.
        premium_above: List prices above this are PREMIUM.
        medium_above: List prices above this, up to `premium_above`, are MEDIO.
        segments: Revenue thresholds of the customer segments.
        suspect_ratio: A competitor price below this fraction of ours is suspect.
        expected_competitors: A product quoted by fewer competitors has low coverage.
        unregistered_tolerance: Alert threshold for the share of sales of unregistered products.
        brand_mismatch_tolerance: Alert threshold for the share of products whose name mentions
            another brand.
    """

    period: Period = Period(date(2025, 12, 13), date(2026, 1, 11))
    premium_above: Decimal = Decimal(1000)
    medium_above: Decimal = Decimal(500)
    segments: SegmentLimits = SegmentLimits(vip=Decimal(22000), top_tier=Decimal(17000))
    suspect_ratio: Decimal = Decimal("0.6")
    expected_competitors: int = 4
    unregistered_tolerance: Decimal = Decimal("0.01")
    brand_mismatch_tolerance: Decimal = Decimal("0.10")

    @classmethod
    def from_toml(cls, text: str) -> Policy:
        """Parse a policy from a TOML document, using defaults for omitted attributes.

        Raises:
            ValueError: The document is malformed or contains an unknown attribute.
        """
        settings = tomllib.loads(text, parse_float=Decimal)
        try:
            for name, section_cls in (("period", Period), ("segments", SegmentLimits)):
                if name in settings:
                    settings[name] = section_cls(**settings[name])
            return cls(**settings)
        except TypeError as error:
            raise ValueError(f"not a policy: {error}") from error


DEFAULT_POLICY = Policy()
