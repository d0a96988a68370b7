"""Monetary expressions. Prices and sums are exact decimals, rounded half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    translate,
    try_divide,
)

from balcao.functions.columns import ColumnOrName, column

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(18,2)"


def to_price(value: ColumnOrName) -> Column:
    """Cast a number to `PRICE_TYPE`, returning null for NaN, infinity or overflow.

    Spark rounds a double using its string representation, so 1.005 becomes 1.01 even though it is
    stored as 1.00499...
    """
    return column(value).try_cast(PRICE_TYPE)


def amount(value: ColumnOrName) -> Column:
    """Cast `value` to `AMOUNT_TYPE`, which has enough precision for sums."""
    return column(value).cast(AMOUNT_TYPE)


def or_zero(value: ColumnOrName) -> Column:
    """Replace a null count or amount with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum amounts to two decimal places, treating nulls as 0. Return null for empty input."""
    return amount(F.sum(or_zero(value)))


def per(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an amount by `count`, rounding to two decimal places. Return null if `count` is 0."""
    return amount(try_divide(amount(value), count))


def mean_price(price: ColumnOrName) -> Column:
    """Average the non-null prices to two decimal places. `avg` would use doubles internally."""
    return to_price(per(F.sum(price), F.count(price)))


def fraction(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the unrounded ratio of `part` to `whole`, or null if `whole` is 0."""
    return try_divide(column(part).cast("double"), whole)


def percent(part: ColumnOrName, whole: ColumnOrName, decimals: int) -> Column:
    """Return `part` as a percentage (0 to 100) of `whole`, or null if `whole` is 0."""
    percentage = try_divide(100 * amount(part), amount(whole))
    return percentage.cast(f"decimal({decimals + 3},{decimals})")


def percent_gap(price: ColumnOrName, base_price: ColumnOrName) -> Column:
    """Return the percentage difference of `price` from `base_price`; 10 means 10% higher."""
    base_price = column(base_price)
    return amount(try_divide(100 * (column(price) - base_price), base_price))


def format_brazilian_number(value: ColumnOrName, decimals: int) -> Column:
    """Format a number with Brazilian separators, e.g. 1.234,50."""
    return translate(format_number(value, decimals), ",.", ".,")


def format_brl(value: ColumnOrName) -> Column:
    """Format an amount as Brazilian reais, e.g. R$ 1.234,50."""
    return concat(lit("R$ "), format_brazilian_number(value, 2))
