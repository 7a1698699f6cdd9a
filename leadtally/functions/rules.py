"""Ordered decision tables that define score bands, labels and price lists as data. The first matching rule wins.

Each table compiles to a single ``CASE`` expression, so classifying a row needs no join and overlapping rules can never
assign it two prices.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadtally.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Between:
    """Matches values from ``low`` to ``high``, inclusive. Either bound may be omitted."""

    low: Any = None
    high: Any = None

    def __post_init__(self) -> None:
        if self.low is None and self.high is None:
            raise ValueError("a range needs at least one end")
        if self.low is not None and self.high is not None and self.low > self.high:
            raise ValueError(f"the range {self.low} to {self.high} is empty")


@dataclass(frozen=True)
class Above:
    """Matches values strictly greater than ``bound``."""

    bound: Any


@dataclass(frozen=True)
class StartsWith:
    """Matches strings that start with this exact prefix."""

    text: str


@dataclass(frozen=True)
class Contains:
    """Matches strings that contain this exact substring."""

    text: str


@dataclass(frozen=True)
class Rule:
    """One row of a decision table: ``outcome`` applies when every named input satisfies its predicate."""

    outcome: Any
    tests: Mapping[str, Any]

    def condition(self, **inputs: ColumnOrName) -> Column:
        """Build the rule's match condition. An omitted input defaults to the column of the same name."""
        return reduce(
            and_,
            (
                matches_condition(inputs.get(name, name), pred)
                for name, pred in self.tests.items()
            ),
        )


def rule(outcome: Any, /, **predicates: Any) -> Rule:
    """Create a rule, e.g. ``rule("VT60", score=Between(550, 585))``. See :func:`matches_condition` for predicates."""
    return Rule(outcome, predicates)


def matches_condition(value: ColumnOrName, predicate: Any) -> Column:
    """Evaluate a predicate: a range, a string match, a tuple of allowed values, ``None`` for null, or a literal."""
    value = as_column(value)
    match predicate:
        case None:
            return value.isNull()
        case Between(low, None):
            return value >= low
        case Between(None, high):
            return value <= high
        case Between(low, high):
            return value.between(low, high)
        case Above(bound):
            return value > bound
        case StartsWith(text):
            return value.startswith(text)
        case Contains(text):
            return value.contains(text)
        case tuple():
            return value.isin(*predicate)
        case _:
            return value == predicate


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the outcome of the first matching ``(condition, outcome)`` pair, or ``default`` if none match."""
    case_expr = None
    for condition, outcome in cases:
        case_expr = (
            F.when(condition, outcome)
            if case_expr is None
            else case_expr.when(condition, outcome)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def evaluate_rules(
    rules: Iterable[Rule], default: Any = None, /, **inputs: ColumnOrName
) -> Column:
    """Return the outcome of the first rule that matches the inputs, or ``default`` if none match."""
    columns = {name: as_column(value) for name, value in inputs.items()}
    return first_match(((r.condition(**columns), r.outcome) for r in rules), default)


def decode(
    code: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a code in a small mapping, returning ``default`` for unknown and null codes."""
    return evaluate_rules(
        (rule(value, code=key) for key, value in mapping.items()), default, code=code
    )


def apply_overrides(
    column: str, rules: Iterable[Rule], /, **inputs: ColumnOrName
) -> Column:
    """Return the outcome of the first matching rule, falling back to the value of ``column``."""
    return evaluate_rules(rules, F.col(column), **inputs)
