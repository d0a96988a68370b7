"""Named row-level validation rules, each with an action to take on violation.

A condition that evaluates to null counts as a violation.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bool_or,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    raise_error,
    when,
)

from balcao.functions.columns import explode_records


class ViolationAction(Enum):
    """How to handle a rule violation: only count it, drop the row, or fail the job."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should meet."""

    name: str
    condition: str
    action: ViolationAction = ViolationAction.FAIL

    @property
    def broken(self) -> Column:
        return any_rule_fails([self])


def _conjunction(rules: Iterable[Rule]) -> str:
    return " AND ".join(f"({rule.condition})" for rule in rules) or "TRUE"


def all_rules_pass(rules: Iterable[Rule]) -> Column:
    """Return true for rows that pass every rule, and false or null otherwise."""
    return expr(_conjunction(rules))


def any_rule_fails(rules: Iterable[Rule]) -> Column:
    """Return whether a row violates any rule. The result is never null."""
    return expr(f"({_conjunction(rules)}) IS NOT TRUE")


def failed_rule_names(rules: Iterable[Rule], *, by_any_row: bool = False) -> Column:
    """Return the names of the violated rules as a sorted, comma-separated string.

    With `by_any_row`, return an aggregate listing the rules violated by any row in the group.
    """
    names = [
        when(bool_or(rule.broken) if by_any_row else rule.broken, rule.name)
        for rule in sorted(rules, key=lambda rule: rule.name)
    ]
    return concat_ws(",", *names)


def filter_valid(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return rows.filter(all_rules_pass(rules))


def filter_invalid(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate any rule, with the violated rule names in `regras`."""
    return rows.filter(any_rule_fails(rules)).withColumn(
        "regras", failed_rule_names(rules)
    )


@dataclass(frozen=True)
class ViolationCounts:
    """Counts of rows evaluated, rows violating any rule, and violations per rule."""

    tested: int
    offending: int
    failures: dict[Rule, int]


def _violation_aggregates(rules: Sequence[Rule]) -> list[Column]:
    return [
        count("*").alias("tested"),
        count_if(any_rule_fails(rules)).alias("offending"),
        *(
            count_if(rule.broken).alias(f"rule_{index}")
            for index, rule in enumerate(rules)
        ),
    ]


class ViolationObserver:
    """Counts rule violations during a write, avoiding a separate pass over the data.

    Write `rows` in full, then call `tally`. Do not join or shuffle them before the write: Spark
    guarantees exactly-once counting across task retries only in the final stage.
    """

    def __init__(self, rows: DataFrame, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *_violation_aggregates(rules))

    def tally(self) -> ViolationCounts:
        """Return the violation counts, blocking until an action on `rows` completes."""
        counts = self._observation.get
        failures = {
            rule: counts[f"rule_{index}"] for index, rule in enumerate(self._rules)
        }
        return ViolationCounts(counts["tested"], counts["offending"], failures)


def apply_expectations(
    rows: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, ViolationObserver]:
    """Apply each rule's action and return the filtered rows with a violation observer.

    FAIL rules are enforced in the filter because Spark would prune an unused column without
    evaluating it.
    """
    observer = ViolationObserver(rows, rules)
    keep_condition = all_rules_pass(
        rule for rule in rules if rule.action is ViolationAction.DROP
    )
    if fail_rules := [rule for rule in rules if rule.action is ViolationAction.FAIL]:
        error_expr = raise_error(
            concat(lit("row breaks "), failed_rule_names(fail_rules))
        )
        keep_condition = when(all_rules_pass(fail_rules), keep_condition).otherwise(
            error_expr
        )
    return observer.rows.filter(keep_condition), observer


def count_rule_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations in one pass, returning `regra`, `acao`, `avaliadas` and `falhas` per rule."""
    records = [
        {
            "regra": lit(rule.name),
            "acao": lit(rule.action.value),
            "avaliadas": "tested",
            "falhas": f"rule_{index}",
        }
        for index, rule in enumerate(rules)
    ]
    return rows.agg(*_violation_aggregates(rules)).select(explode_records(records))
