"""Business measures that are defined once and evaluated on any table with a compatible grain."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from balcao.functions.columns import ColumnOrName, column


class GrainError(ValueError):
    """Raised when a measure cannot be computed correctly at a given grain."""


@dataclass(frozen=True)
class Measure:
    """A formula over base quantities, such as revenue or sales, that are defined per grain.

    Attributes:
        quantities: The formula's input quantities, in argument order.
        formula: Combines the quantities. By default, returns a single quantity unchanged.
        folds: The stored column that the measure sums or averages directly, if any.
    """

    quantities: Sequence[str]
    formula: Callable[..., Column] = column
    folds: str | None = None

    @classmethod
    def sum_of(cls, col_name: str) -> Measure:
        """Create an ad hoc measure that sums a stored column."""
        return cls((), lambda: F.sum(col_name), folds=col_name)

    @classmethod
    def mean_of(cls, col_name: str) -> Measure:
        """Create an ad hoc measure for the unweighted mean of a stored column."""
        return cls((), lambda: avg(col_name), folds=col_name)


@dataclass(frozen=True)
class Grain:
    """A table's level of detail, which determines the measures it supports.

    Attributes:
        row: What one row represents, used in error messages.
        quantities: The SQL aggregate expression for each supported quantity.
        non_additive: Columns that already hold a ratio or a distinct count.
    """

    row: str
    quantities: Mapping[str, str]
    non_additive: Collection[str] = ()

    def objection(self, measure: Measure) -> str | None:
        """Return the reason this grain does not support the measure, or None if it does."""
        if measure.folds in self.non_additive:
            return f"{measure.folds} cannot be summed or averaged across rows"
        if missing := [
            name for name in measure.quantities if name not in self.quantities
        ]:
            return f"one row per {self.row} does not tell {' or '.join(missing)}"
        return None

    def express(self, measure: Measure) -> Column:
        """Build the aggregate expression for the measure at this grain.

        Raises:
            GrainError: If this grain does not support the measure.
        """
        if reason := self.objection(measure):
            raise GrainError(reason)
        return measure.formula(
            *(expr(self.quantities[name]) for name in measure.quantities)
        )

    def evaluate(
        self, rows: DataFrame, /, *group_by: ColumnOrName, **measures: Measure
    ) -> DataFrame:
        """Compute one column per measure for each group, or a single row if `group_by` is empty."""
        aggregates = [
            self.express(measure).alias(name) for name, measure in measures.items()
        ]
        return rows.groupBy(*group_by).agg(*aggregates)
