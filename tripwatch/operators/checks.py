"""Data quality checks. A *rule* passes or fails; an *analyzer* only records a statistic."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from tripwatch.functions.literals import double_literal, quoted
from tripwatch.sources.feeds import FHV, FHVH, GREEN, YELLOW, Feed

RULE = "rule"
ANALYZER = "analyzer"

ROW_COUNT = "row_count"
COLUMN_COUNT = "column_count"
DISTINCT_COUNT = "distinct_count"
COMPLETENESS = "completeness"
RANGE_COMPLIANCE = "range_compliance"

COMPARATORS = (">", ">=", "<", "<=", "=", "!=")
# Maps each ``inclusive`` option to the comparators for the lower and upper bound.
BOUND_COMPARATORS = {
    "both": (">=", "<="),
    "left": (">=", "<"),
    "right": (">", "<="),
    "neither": (">", "<"),
}


@dataclass(frozen=True)
class Threshold:
    """A condition on a count, such as ``> 100``."""

    comparator: str
    limit: int

    def __post_init__(self) -> None:
        if self.comparator not in COMPARATORS:
            raise ValueError(
                f"the comparator must be one of {COMPARATORS}: {self.comparator!r}"
            )
        if not isinstance(self.limit, int):
            raise ValueError(
                f"a count is compared with an integer, not with {self.limit!r}"
            )

    def __str__(self) -> str:
        return f"{self.comparator} {self.limit}"


@dataclass(frozen=True)
class Range:
    """A numeric interval. Null and NaN are always out of range."""

    low: float
    high: float
    inclusive: str = "both"

    def __post_init__(self) -> None:
        if self.inclusive not in BOUND_COMPARATORS:
            raise ValueError(
                f"inclusive must be one of {tuple(BOUND_COMPARATORS)}: {self.inclusive!r}"
            )
        if math.isnan(self.low) or math.isnan(self.high):
            raise ValueError("the bounds of a range must be numbers")

    def contains(self, value: str) -> str:
        low_op, high_op = BOUND_COMPARATORS[self.inclusive]
        low = double_literal(self.low)
        high = double_literal(self.high)
        return f"coalesce({value} {low_op} {low} AND {value} {high_op} {high}, false)"


@dataclass(frozen=True)
class Check:
    """A rule or analyzer. ``error`` is set if its definition could not be parsed."""

    kind: str
    metric: str | None
    column: str | None = None
    threshold: Threshold | None = None
    bounds: Range | None = None
    name: str | None = None
    description: str | None = None
    error: str | None = None

    @property
    def judges_rows(self) -> bool:
        """Whether this is a row-level check, whose value is the fraction of compliant rows."""
        return self.metric in (COMPLETENESS, RANGE_COMPLIANCE)

    def row_condition(self) -> str:
        """Return a SQL predicate that is true for compliant rows and false (never null) otherwise."""
        if not self.judges_rows:
            raise ValueError(f"{self.metric} says nothing about single rows")
        value = quoted(self.column)
        return self.bounds.contains(value) if self.bounds else f"({value} IS NOT NULL)"


# Either the same checks for every feed, or a function that returns the checks for a given feed.
Ruleset = Sequence[Check] | Callable[[Feed], Sequence[Check]]


def resolve_checks(ruleset: Ruleset, feed: Feed) -> Sequence[Check]:
    return ruleset(feed) if callable(ruleset) else ruleset


def rule_column_values(
    column: str,
    low: float,
    high: float,
    inclusive: str = "both",
    name: str | None = None,
) -> Check:
    """Require every value of a numeric column to be within a range."""
    return Check(
        RULE, RANGE_COMPLIANCE, column, bounds=Range(low, high, inclusive), name=name
    )


def rule_row_count(comparator: str, limit: int, name: str | None = None) -> Check:
    """Require the row count to meet a threshold."""
    return Check(RULE, ROW_COUNT, threshold=Threshold(comparator, limit), name=name)


def rule_column_count(comparator: str, limit: int, name: str | None = None) -> Check:
    """Require the column count, including derived columns, to meet a threshold."""
    return Check(RULE, COLUMN_COUNT, threshold=Threshold(comparator, limit), name=name)


def rule_is_complete(column: str, name: str | None = None) -> Check:
    """Require a column to have no nulls. NaN and blank strings count as present."""
    return Check(RULE, COMPLETENESS, column, name=name)


def analyze_distinct_count(column: str, name: str | None = None) -> Check:
    """Record the exact number of distinct non-null values of a column."""
    return Check(ANALYZER, DISTINCT_COUNT, column, name=name)


def analyze_row_count(
    advisory: Threshold | None = None, name: str | None = None
) -> Check:
    """Record the row count. An unmet ``advisory`` threshold is reported but is not a failure."""
    return Check(ANALYZER, ROW_COUNT, threshold=advisory, name=name)


# Default checks for a daily run when no ruleset is provided.
FARE_RULE = rule_column_values("fare_amount", 0, 400_000)
VOLUME_RULE = rule_row_count(">", 100)
COLUMN_COUNT_RULE = rule_column_count(">", 5)
VENDOR_RULE = rule_is_complete("VendorID")
ZONE_ANALYZER = analyze_distinct_count("PULocationID")
VOLUME_ANALYZER = analyze_row_count(Threshold(">", 1000))
DEFAULT_ANALYZERS = (ZONE_ANALYZER, VOLUME_ANALYZER)
DEFAULT_CHECKS = (
    FARE_RULE,
    VOLUME_RULE,
    COLUMN_COUNT_RULE,
    VENDOR_RULE,
    *DEFAULT_ANALYZERS,
)

# Typical fare range, used for audits.
STRICT_FARE_RULE = rule_column_values("fare_amount", 1, 100)

# The default rules, mapped to each feed's schema.
BASE_RULE = rule_is_complete("dispatching_base_num")
BASE_FARE_RULE = rule_column_values("base_passenger_fare", 0, 400_000)
RULES_BY_FEED = {
    YELLOW: (FARE_RULE, VOLUME_RULE, COLUMN_COUNT_RULE, VENDOR_RULE),
    GREEN: (FARE_RULE, VOLUME_RULE, COLUMN_COUNT_RULE, VENDOR_RULE),
    FHVH: (BASE_FARE_RULE, VOLUME_RULE, COLUMN_COUNT_RULE, BASE_RULE),
    FHV: (VOLUME_RULE, COLUMN_COUNT_RULE, BASE_RULE),
}


def adapted_checks(feed: Feed) -> Sequence[Check]:
    """Return the default checks adapted to the feed's schema, avoiding missing-column errors."""
    return (*RULES_BY_FEED[feed], *DEFAULT_ANALYZERS)
