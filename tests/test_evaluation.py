"""Tests for rule and analyzer evaluation."""

from __future__ import annotations

from datetime import date
from math import inf, nan

import pytest

from tests.comparison import assert_dataframes_equal, collect_sorted_rows
from tests.samples import create_df, make_trip_on_day, make_trip
from tripwatch.operators import checks
from tripwatch.operators.checks import DEFAULT_CHECKS, Threshold
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.diagnostics import find_failing_rows, find_failure_streaks
from tripwatch.operators.evaluation import evaluate_by_day, evaluate_ruleset
from tripwatch.sources.feeds import FHV


def create_numeric_df(spark, *values):
    return create_df(spark, [{"x": value} for value in values], "x DOUBLE")


def get_check_outcomes(df, *ruleset):
    results = collect_sorted_rows(
        evaluate_ruleset(df, ruleset), "check_no", "value", "outcome"
    )
    return [result[1:] for result in results]


def test_range_rule_respects_inclusive_mode_and_fails_null_and_nan(spark):
    df = create_numeric_df(spark, 0.0, 0.0, 5.0, 10.0, 11.0, None, nan, inf)
    modes = ("both", "left", "right", "neither")
    rules = [checks.rule_column_values("x", 0, 10, inclusive) for inclusive in modes]
    rules.append(checks.rule_column_values("x", -inf, inf))
    assert get_check_outcomes(df, *rules) == [
        (count / 8, "Failed") for count in (4, 3, 2, 1, 6)
    ]


def test_comparison_operators_at_threshold_boundaries(spark):
    expected = {
        ">": "PFF",
        ">=": "PPF",
        "<": "FFP",
        "<=": "FPP",
        "=": "FPF",
        "!=": "PFP",
    }
    rules = [
        checks.rule_row_count(op, threshold)
        for op in expected
        for threshold in (99, 100, 101)
    ]
    outcomes = "".join(
        outcome[0] for _, outcome in get_check_outcomes(spark.range(100), *rules)
    )
    assert outcomes == "".join(expected.values())


def test_row_count_rule_supports_thresholds_outside_bigint_range(spark):
    rules = [checks.rule_row_count("<", 10**30), checks.rule_row_count("<", -(10**30))]
    assert get_check_outcomes(spark.range(0), *rules) == [
        (0.0, "Passed"),
        (0.0, "Failed"),
    ]


def test_nan_is_non_null_and_distinct_count_normalizes_nan_and_signed_zero(spark):
    df = create_numeric_df(spark, nan, nan, 0.0, -0.0, None)
    ruleset = checks.rule_is_complete("X"), checks.analyze_distinct_count("x")
    assert get_check_outcomes(df, *ruleset) == [(0.8, "Failed"), (2.0, None)]


def test_empty_input_fails_only_row_count_rule(spark):
    assert get_check_outcomes(clean_trips(create_df(spark, [])), *DEFAULT_CHECKS) == [
        (None, "Passed"),
        (0.0, "Failed"),
        (23.0, "Passed"),
        (None, "Passed"),
        (0.0, None),
        (0.0, None),
    ]


def test_check_error_reports_reason_without_blocking_other_checks(spark):
    ruleset = [
        checks.FARE_RULE,
        checks.rule_column_values("SR_Flag", 0, 1),
        checks.ZONE_ANALYZER,
    ]
    results = evaluate_ruleset(create_df(spark, [make_trip(FHV)], FHV.schema), ruleset)
    assert collect_sorted_rows(
        results, "check_no", "column_name", "value", "outcome", "reason"
    ) == [
        (0, "fare_amount", None, "Error", "there is no column fare_amount"),
        (1, "SR_Flag", None, "Error", "column SR_Flag is not numeric"),
        (2, "PULocationID", 1.0, None, None),
    ]


def test_advisory_threshold_violation_is_reported_without_failing(spark):
    results = evaluate_ruleset(
        spark.range(3), [checks.analyze_row_count(Threshold(">", 5))]
    )
    [result] = collect_sorted_rows(results, "value", "outcome", "reason")
    assert result == (3.0, None, "row_count is 3, not > 5")


def test_special_characters_in_column_names_are_escaped(spark):
    column_name = "it's a `fare`.x"
    df = create_numeric_df(spark, 1.0).toDF(column_name)
    assert get_check_outcomes(df, checks.rule_column_values(column_name, 0, 1)) == [
        (1.0, "Passed")
    ]


def test_empty_ruleset_returns_no_results(spark):
    assert get_check_outcomes(spark.range(3)) == []


@pytest.mark.parametrize(
    "define",
    [
        lambda: checks.rule_row_count("~", 1),
        lambda: checks.rule_row_count(">", 1.5),
        lambda: checks.rule_column_values("x", 0, 1, inclusive="some"),
        lambda: checks.rule_column_values("x", nan, 1),
    ],
)
def test_invalid_check_definitions_are_rejected(define):
    with pytest.raises(ValueError):
        define()


def test_evaluate_by_day_matches_separate_daily_runs(spark):
    rows = [
        make_trip_on_day(1),
        make_trip_on_day(1, VendorID=None, PULocationID=7),
        make_trip_on_day(3, fare_amount=450000.0),
    ]
    raw_df = create_df(spark, rows).repartition(3)
    results = evaluate_by_day(
        [clean_trips(raw_df)], DEFAULT_CHECKS, include_empty_days=True
    )
    assert results.count() == 3 * len(DEFAULT_CHECKS)
    for day in (date(2024, 5, 1), date(2024, 5, 2), date(2024, 5, 3)):
        expected = evaluate_ruleset(clean_trips(raw_df, day), DEFAULT_CHECKS)
        assert_dataframes_equal(
            results.filter(f"run_date = '{day}'").drop("dataset", "run_date"), expected
        )


def test_empty_day_ends_row_level_rule_failure_streak(spark):
    trips = clean_trips(
        create_df(spark, [make_trip_on_day(day, VendorID=None) for day in (1, 2, 2, 4)])
    )
    results = evaluate_by_day([trips], [checks.VENDOR_RULE], include_empty_days=True)
    streaks = collect_sorted_rows(
        find_failure_streaks(results), "day(first_date)", "days", "trips", "ongoing"
    )
    assert streaks == [(1, 2, 3, False), (4, 1, 1, True)]


def test_find_failing_rows_requires_row_level_rules(spark):
    df = create_numeric_df(spark, 1.0, None, 9.0)
    failing_df = find_failing_rows(
        df, {"too_far": checks.rule_column_values("x", 0, 5)}
    )
    assert collect_sorted_rows(failing_df) == [(9.0, True), (None, True)]
    with pytest.raises(ValueError):
        find_failing_rows(df, {"too_few": checks.VOLUME_RULE})
