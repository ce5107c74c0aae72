"""Propose range rules from historical trips and backtest them on later ones."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tripwatch.functions.frames import select_finite_measures, named_exprs
from tripwatch.functions.literals import struct_array_literal, quoted
from tripwatch.functions.numbers import approx_quantiles, is_finite
from tripwatch.operators.checks import Check, rule_column_values
from tripwatch.operators.cleaning import with_trip_times
from tripwatch.sources.feeds import detect_dataset

_PROPOSAL_SCHEMA = "column_name STRING, train_values BIGINT, low DOUBLE, high DOUBLE"


@dataclass(frozen=True)
class Proposal:
    """A proposed range rule and its training sample size."""

    rule: Check
    train_values: int


def propose_ranges(raw: DataFrame, before: date, tail: float = 0.003) -> list[Proposal]:
    """Propose a range per double column, excluding a ``tail`` fraction of finite values per side.

    Only trips picked up earlier than ``before`` are used. Both bounds are observed values, computed
    with quantile sketches in a single scan.
    """
    is_training = f"{detect_dataset(raw).pickup} < TIMESTAMP_NTZ '{before}'"
    train_df = select_finite_measures(with_trip_times(raw).filter(is_training))
    summary_exprs = [
        f"(count({name}) AS size, {approx_quantiles(name, (tail, 1 - tail))} AS bounds)"
        for name in map(quoted, train_df.columns)
    ]
    [column_stats] = train_df.selectExpr(*summary_exprs).collect()
    proposals = []
    for name, (count, bounds) in zip(train_df.columns, column_stats):
        if count:
            rule = rule_column_values(name, *bounds, name=f"{name}_usual")
            description = f"Learned from {count} values before {before}"
            proposals.append(Proposal(replace(rule, description=description), count))
    return proposals


def evaluate_ranges(
    raw: DataFrame, proposals: list[Proposal], start: date
) -> DataFrame:
    """Compute each proposal's exact compliance rate over finite values on or after ``start``."""
    feed = detect_dataset(raw)
    count_exprs, proposal_rows = [], []
    for proposal in proposals:
        rule = proposal.rule
        count_exprs.append(
            f"(count_if({is_finite(quoted(rule.column))}) AS test_values, "
            f"count_if({rule.row_condition()}) AS complying)"
        )
        proposal_rows.append(
            {
                "column_name": rule.column,
                "train_values": proposal.train_values,
                "low": rule.bounds.low,
                "high": rule.bounds.high,
            }
        )
    test_counts = f"array({', '.join(count_exprs)})::ARRAY<STRUCT<test_values LONG, complying LONG>>"
    return (
        with_trip_times(raw)
        .filter(f"{feed.pickup} >= TIMESTAMP_NTZ '{start}'")
        .agg(
            *named_exprs(tested=test_counts),
            struct_array_literal(proposal_rows, _PROPOSAL_SCHEMA).alias("proposed"),
        )
        .selectExpr("inline(arrays_zip(proposed, tested))")
        .selectExpr(
            f"'{feed.name}' AS dataset",
            "proposed.column_name",
            "proposed.train_values",
            "tested.test_values",
            "proposed.low",
            "proposed.high",
            "try_divide(tested.complying, tested.test_values) AS test_compliance",
        )
    )
