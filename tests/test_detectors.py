"""Tests for detectors on synthetic series, with Python references for the sequential detectors."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean, mean, stdev

import pytest

from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tests.samples import make_log_entry, create_df, make_log_series
from tripwatch.operators import detectors, sequential
from tripwatch.operators.history import (
    METRIC_LOG_SCHEMA,
    SERIES_KEYS,
    get_metric_points,
)
from tripwatch.queries import metrics
from tripwatch.queries.shared_sql import POINTS_CTE

STABLE_SERIES = [100.0, 101.0, 99.0, 100.0, 102.0, 98.0, 100.0] * 2


def create_metric_points(spark, entries):
    return get_metric_points(create_df(spark, entries, METRIC_LOG_SCHEMA))


def get_flagged_indices(spark, detector, values):
    """Return the indices of the values that ``detector`` flags as anomalies."""
    anomalies_df = detector(
        create_metric_points(spark, make_log_series(values))
    ).filter("is_anomaly")
    return [
        index
        for (index,) in collect_sorted_rows(
            anomalies_df, "datediff(run_date, '2024-05-01')"
        )
    ]


def test_nan_correction_removes_metric_point(spark):
    entries = [
        make_log_entry(1, 0, 5.0),
        make_log_entry(2, 0, float("nan")),
        make_log_entry(3, 1, 6.0),
        make_log_entry(4, None, 7.0),
    ]
    assert collect_sorted_rows(create_metric_points(spark, entries), "value") == [
        (6.0,)
    ]


@pytest.mark.parametrize(
    "detector",
    [
        detectors.anomaly_zscore,
        detectors.anomaly_median_deviation,
        sequential.anomaly_excluding_flagged,
    ],
)
def test_requires_seven_baseline_points_and_flags_constant_series_only_on_change(
    spark, detector
):
    level = 1e12 + 0.1
    assert get_flagged_indices(spark, detector, [level] * 6 + [0.0]) == []
    assert get_flagged_indices(spark, detector, [level] * 20 + [level + 1]) == [20]


def test_relative_change_flags_over_50_percent_or_any_change_from_zero(spark):
    values = [100.0, 150.0, 74.0, 0.0, 0.0, 1e-12]
    assert get_flagged_indices(spark, detectors.anomaly_relative_change, values) == [
        2,
        3,
        5,
    ]


def test_same_weekday_flags_only_deviations_from_weekly_seasonality(spark):
    week = [100.0] * 6 + [20.0]
    assert get_flagged_indices(
        spark, detectors.anomaly_same_weekday, week * 4 + [100.0] * 7
    ) == [34]


def test_spike_masks_next_spike_for_zscore_but_not_median_deviation(spark):
    values = [*STABLE_SERIES, 900.0, 100.0, 300.0]
    assert get_flagged_indices(spark, detectors.anomaly_zscore, values) == [14]
    assert get_flagged_indices(spark, detectors.anomaly_median_deviation, values) == [
        14,
        16,
    ]


def test_sustained_anomaly_stays_flagged_until_baseline_resets(spark):
    values = STABLE_SERIES + [0.0] * 20
    assert get_flagged_indices(spark, detectors.anomaly_zscore, values) == [14, 15]
    assert get_flagged_indices(
        spark, sequential.anomaly_excluding_flagged, values
    ) == list(range(14, 22))


def test_detects_level_shifts_and_ignores_spikes(spark):
    shift_entries = make_log_series([1e9] * 10 + [1e9 + 5] * 10 + [1e9 + 1] * 7)
    spike_entries = make_log_series(
        [*STABLE_SERIES, 900.0, *STABLE_SERIES], context="spike"
    )
    shifts_df = sequential.detect_level_shifts(
        create_metric_points(spark, shift_entries + spike_entries)
    )
    actual = collect_sorted_rows(
        shifts_df, "context", "day(shift_date)", "mean_before - 1e9", "mean_after - 1e9"
    )
    assert actual == [("fleet", 11, 0.0, 5.0), ("fleet", 21, 5.0, 1.0)]


def test_level_shift_ties_resolve_to_earliest_split(spark):
    shifts_df = sequential.detect_level_shifts(
        create_metric_points(spark, make_log_series([0.0] * 7 + [5.0] + [10.0] * 7))
    )
    assert collect_sorted_rows(shifts_df, "day(shift_date)") == [(8,)]


def load_series(data_dir):
    series_by_key = defaultdict(list)
    for row in run_sql(
        f"{POINTS_CTE} FROM points ORDER BY run_date", data_dir
    ).to_pylist():
        series_by_key[tuple(row[name] for name in SERIES_KEYS)].append(
            (row["run_date"], row["value"])
        )
    return series_by_key


def test_anomaly_excluding_flagged_matches_python_reference(spark, data_dir):
    expected = []
    for key, history in load_series(data_dir).items():
        prior_values = []
        for day, value in history:
            baseline = [prior for prior in prior_values[-14:] if prior is not None]
            baseline_mean = mean(baseline) if len(baseline) >= 7 else None
            is_anomaly = (
                baseline_mean is not None
                and abs(value - baseline_mean) > 3 * stdev(baseline) + 1e-9
            )
            prior_values.append(None if is_anomaly else value)
            expected.append(
                (*key, day, value, len(baseline), baseline_mean, is_anomaly)
            )
    assert_rows_equal(
        collect_sorted_rows(metrics.anomaly_excluding_flagged(spark, data_dir)),
        expected,
    )


def split_at_level_shifts(values):
    def sum_squared_errors(segment):
        segment_mean = fmean(segment)
        return sum((value - segment_mean) ** 2 for value in segment)

    costs = {
        split: sum_squared_errors(values[:split]) + sum_squared_errors(values[split:])
        for split in range(7, len(values) - 6)
    }
    if not costs or len(set(values)) == 1:
        return [values]
    tie_threshold = min(costs.values()) + 1e-9 * sum_squared_errors(values)
    best_split = min(split for split in costs if costs[split] <= tie_threshold)
    if costs[best_split] >= 0.7 * sum_squared_errors(values):
        return [values]
    return split_at_level_shifts(values[:best_split]) + split_at_level_shifts(
        values[best_split:]
    )


def test_level_shifts_match_brute_force(spark, data_dir):
    expected = []
    for key, history in load_series(data_dir).items():
        segments = split_at_level_shifts([value for _, value in history])
        shift_index = 0
        for before, after in zip(segments, segments[1:]):
            shift_index += len(before)
            expected.append(
                (*key, history[shift_index][0], fmean(before), fmean(after))
            )
    assert_rows_equal(
        collect_sorted_rows(metrics.metric_level_shifts(spark, data_dir)), expected
    )
