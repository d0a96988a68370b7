"""Expressions for tiers, display labels, sort order and multi-select filters."""

from collections.abc import Collection, Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, when

from balcao.functions.columns import ColumnOrName, column


def first_matching_label(
    cases: Iterable[tuple[Column, str]], default: Column | str
) -> Column:
    """Build a CASE WHEN expression that returns the first matching label, or `default`."""
    case_expr = lit(default)
    for condition, label in reversed(list(cases)):
        case_expr = when(condition, label).otherwise(case_expr)
    return case_expr


def assign_tier(
    value: ColumnOrName,
    thresholds: Mapping[str, Decimal],
    default: str,
    *,
    inclusive: bool
) -> Column:
    """Return the label of the highest threshold that `value` exceeds (or equals, if `inclusive`)."""
    value = column(value)
    sorted_tiers = sorted(thresholds.items(), key=lambda item: item[1], reverse=True)
    return first_matching_label(
        (
            (value >= bound if inclusive else value > bound, label)
            for label, bound in sorted_tiers
        ),
        default,
    )


def relabel(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its display label, leaving unmapped codes unchanged."""
    code = column(code)
    return first_matching_label(
        ((code == key, label) for key, label in labels.items()), code
    )


def position_in(value: ColumnOrName, ordered_values: Iterable[str]) -> Column:
    """Return the 1-based index of `value` in `ordered_values`, or 0 if it is not found."""
    return array_position(lit(list(ordered_values)), column(value)).cast("int")


def matches_selection(value: ColumnOrName, selected_values: Collection[str]) -> Column:
    """Build a multi-select filter predicate. An empty selection matches all rows."""
    return column(value).isin(*selected_values) if selected_values else lit(True)
