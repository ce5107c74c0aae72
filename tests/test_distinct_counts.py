"""Tests for rulesets with distinct counts on multiple columns."""

from __future__ import annotations

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.test_plans import count_nodes, get_query_plan
from tripwatch.operators.checks import Check, analyze_distinct_count
from tripwatch.operators.evaluation import evaluate_ruleset

NAN = float("nan")


def make_distinct_count_checks(*columns: str) -> list[Check]:
    return list(map(analyze_distinct_count, columns))


def test_columns_with_overlapping_values_are_counted_independently(spark):
    rows = [("x", 1, 1, NAN), ("x", 1, 2, NAN), ("x", None, 2, -0.0), ("x", 1, 3, 0.0)]
    df = spark.createDataFrame(
        [*rows, (None,) * 4], "key string, a int, b int, c double"
    )
    checks = make_distinct_count_checks("a", "b", "c", "key", "absent", "B")
    results_df = evaluate_ruleset(df, checks, ["key"])
    actual = collect_sorted_rows(results_df, "key", "row_count", "check_no", "tally")
    expected = [
        ("x", 4, *indexed_count) for indexed_count in enumerate([1, 3, 2, 1, 0, 3])
    ]
    assert_rows_equal(
        actual, expected + [(None, 1, check_no, 0) for check_no in range(6)]
    )
    assert (
        collect_sorted_rows(evaluate_ruleset(df.limit(0), checks), "tally")
        == [(0,)] * 6
    )


def test_additional_distinct_counts_add_no_shuffles(spark):
    df = spark.range(9).selectExpr(*(f"id % {n} AS c{n}" for n in range(2, 8)))

    def count_shuffles(columns: list[str]) -> int:
        results_df = evaluate_ruleset(df, make_distinct_count_checks(*columns))
        return count_nodes(get_query_plan(results_df), "Exchange")

    assert count_shuffles(df.columns) == count_shuffles(df.columns[:2])
