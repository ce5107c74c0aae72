"""Tests for quantiles, drift, clipping and gaps, using NumPy references and boundary cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.comparison import (
    assert_dataframes_equal,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.samples import MAY_1, create_df, make_trip_on_day, make_trip
from tripwatch.operators.drift import compute_fare_drift
from tripwatch.operators.gaps import find_base_gaps, find_pickup_gaps
from tripwatch.operators.outliers import clip_fares
from tripwatch.operators.quantiles import exact_quantiles, with_buckets
from tripwatch.operators.trips import common_columns
from tripwatch.sources.feeds import FHV


def create_common_columns_df(spark, rows, *schema):
    return common_columns(create_df(spark, rows, *schema))


def test_quantiles_match_numpy_across_buckets_ties_and_signs(spark):
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(0, 1000, 2001),
        rng.normal(50, 0.01, 500),
        rng.integers(0, 3, 10).astype(float),
        np.array([-0.0, 0.0, 1e300]),
        np.array([7.0]),
    ]
    rows = [{"key": key, "x": x} for key, values in enumerate(groups) for x in values]
    probabilities = {"least": 0, "q1": 0.25, "p90": 0.9, "most": 1}
    quantiles_df = exact_quantiles(
        create_df(spark, rows, "key INT, x DOUBLE"), ["key"], "x", probabilities
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())))
        for key, values in enumerate(groups)
    ]
    assert_rows_equal(collect_sorted_rows(quantiles_df), expected)


def test_narrow_value_ranges_split_into_ordered_buckets_within_size_limit(spark):
    values = [*np.linspace(70, 70.25, 2000), *np.linspace(-70, -70 + 1e-6, 2000), -69.9]
    values_df = create_df(
        spark, [{"key": 1, "value": value} for value in values], "key INT, value DOUBLE"
    )
    bucketed_rows = sorted(
        collect_sorted_rows(
            with_buckets(values_df, ["key"], max_values=50), "value", "_bucket"
        )
    )
    buckets = [bucket for _, bucket in bucketed_rows]
    assert (
        buckets == sorted(buckets)
        and np.unique(buckets, return_counts=True)[1].max() <= 50
    )


@pytest.mark.parametrize(
    ("earlier", "later", "distance"),
    [
        ([1, 2], [1, 2], 0.0),
        ([1, 2], [3, 4], 1.0),
        ([3, 4], [1, 2], 1.0),
        ([1, 2, 3, 9], [5], 0.75),
        ([], [5], None),
    ],
)
def test_fare_drift_uses_kolmogorov_smirnov_distance(spark, earlier, later, distance):
    fares_by_day = {0: earlier, 1: later}
    rows = [
        make_trip_on_day(day, fare_amount=float(fare))
        for day in fares_by_day
        for fare in fares_by_day[day]
    ]
    drift_df = compute_fare_drift(create_common_columns_df(spark, rows), MAY_1)
    assert collect_sorted_rows(drift_df, "distance", "is_drift") == [
        (distance, bool(distance))
    ]


@pytest.mark.parametrize("max_passes", [2, 20])
def test_distributed_clipping_matches_single_task_clipping(spark, max_passes):
    fares = {
        1: [
            *np.random.default_rng(0).normal(20, 2, 200).round(1),
            90.0,
            4000.0,
            500000.0,
        ],
        2: [12.3] * 50 + [13.0, 900.0, 500000.0],
        3: [5.0, 6.0, 7.0],
        4: [8.0],
    }
    rows = [
        make_trip(PULocationID=zone, fare_amount=fare)
        for zone in fares
        for fare in fares[zone]
    ]
    trips_df = create_common_columns_df(spark, rows)
    single_task_df = clip_fares(trips_df, max_passes=max_passes)
    assert_dataframes_equal(
        clip_fares(trips_df, max_passes=max_passes, max_fares_per_task=2),
        single_task_df,
    )
    zone_stats = collect_sorted_rows(
        single_task_df.filter("pickup_zone = 2"), "kept_trips", "rounds"
    )
    assert zone_stats == [(50, 3) if max_passes == 20 else (51, 2)]


@pytest.mark.parametrize(
    "start", [datetime(2024, 3, 10, 0, 30), datetime(1969, 12, 31, 22, 0, 0, 1)]
)
def test_pickup_gap_must_exceed_one_wall_clock_hour(spark, start):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    pickups = [start, start + hour, start + 2 * hour + microsecond, start + 3 * hour]
    gaps_df = find_pickup_gaps(
        create_common_columns_df(spark, [make_trip(at=pickup) for pickup in pickups])
    )
    assert collect_sorted_rows(gaps_df, "gap_start", "gap_end") == [
        (pickups[1], pickups[2])
    ]


def test_base_matching_ignores_only_padding_and_ascii_case(spark):
    base_days = [
        (" b1 ", 1),
        ("B1", 4),
        ("b1", 8),
        ("B1", 8),
        ("é", 1),
        ("É", 9),
        (" ", 1),
        (" ", 9),
    ]
    rows = [
        make_trip_on_day(day, FHV, dispatching_base_num=base) for base, day in base_days
    ]
    gaps_df = find_base_gaps(create_common_columns_df(spark, rows, FHV.schema))
    assert collect_sorted_rows(gaps_df) == [
        ("B1", date(2024, 5, 4), date(2024, 5, 8), 3, 4 / 3)
    ]
