"""Check that sketch and sample estimates are within their error bounds of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import sqrt

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows, run_sql
from tests.samples import create_df, make_trip_on_day
from tripwatch.functions.numbers import approx_quantiles
from tripwatch.operators.sampling import sample_days
from tripwatch.operators.sketches import (
    MONITORED_MEASURES,
    estimate_distinct_routes,
    frequent_values,
    build_route_sketches,
)
from tripwatch.queries import estimates
from tripwatch.queries.profiles import RAW_MEASURES_SQL
from tripwatch.queries.shared_sql import TRIPS_CTE


def test_route_estimates_are_within_five_percent(spark, data_dir):
    trip_counts, routes = Counter(), defaultdict(set)
    for row in run_sql(
        f"{TRIPS_CTE} FROM trips WHERE pickup_at NOT NULL", data_dir
    ).to_pylist():
        key, route = (row["dataset"], row["pickup_date"]), (
            row["pickup_zone"],
            row["dropoff_zone"],
        )
        trip_counts[key] += 1
        if all(route):
            routes[key].add(route)

    actual = collect_sorted_rows(estimates.approx_distinct_history(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, count) for key, count in trip_counts.items()
    )
    for dataset, day, _, *route_estimates in actual:
        for estimate, window_days in zip(route_estimates, (1, 7, np.inf)):
            window_dates = {
                date for _, date in trip_counts if 0 <= (day - date).days < window_days
            }
            exact = len(set().union(*(routes[dataset, date] for date in window_dates)))
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_route_estimates_ignore_duplicates_and_row_order(spark):
    trips = spark.range(150_000, numPartitions=1).selectExpr(
        "'yellow' AS dataset",
        "TIMESTAMP_NTZ '2024-05-01' + id % 3 * INTERVAL 1 DAY AS pickup_at",
        "date(pickup_at) AS pickup_date",
        "int(id / 1000) + 1 AS pickup_zone",
        "int(id % 1000) + 1 AS dropoff_zone",
    )
    baseline = collect_sorted_rows(
        estimate_distinct_routes(build_route_sketches(trips))
    )
    duplicated = collect_sorted_rows(
        estimate_distinct_routes(
            build_route_sketches(trips.union(trips).repartition(7))
        )
    )
    assert duplicated == [
        (dataset, day, 2 * count, *routes) for dataset, day, count, *routes in baseline
    ]
    assert [row[-1] for row in baseline] == pytest.approx(
        [50_000, 100_000, 150_000], rel=0.03
    )


def test_daily_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    list_exprs = ", ".join(
        f"list({name} ORDER BY {name}) AS {name}" for name in MONITORED_MEASURES
    )
    sql = f"{TRIPS_CTE} SELECT dataset, pickup_date, {list_exprs} FROM metered GROUP BY ALL"
    daily_values = {
        (row["dataset"], row["pickup_date"]): row
        for row in run_sql(sql, data_dir).to_pylist()
    }

    actual = collect_sorted_rows(estimates.approx_daily_quantiles(spark, data_dir))
    assert len(actual) == len({row[:3] for row in actual}) == 3 * len(daily_values)
    for dataset, day, column, trip_count, *quantiles in actual:
        values = daily_values[dataset, day][column]
        assert trip_count == len(values) and quantiles == sorted(quantiles)
        for quantile, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            ranks = np.flatnonzero(np.array(values) == quantile) + 1
            assert (
                np.abs(ranks - probability * trip_count).min() <= 0.005 * trip_count + 1
            )


def test_quantile_sketches_are_accurate_on_large_input(spark):
    row_count = 2_000_000
    probabilities = (0.003, 0.5, 0.997)
    df = spark.range(row_count, numPartitions=16)
    quantiles = df.selectExpr(approx_quantiles("double(id)", probabilities)).first()[0]
    assert np.abs(np.array(quantiles) / row_count - probabilities).max() < 0.001


def test_all_frequent_values_are_reported_within_count_tolerance(spark, data_dir):
    sql = f"""SELECT dataset, column_name, finite, count(*) AS copies,
            (sum(count(*)) OVER (PARTITION BY dataset, column_name))::BIGINT AS total
        FROM ({RAW_MEASURES_SQL}) WHERE finite NOT NULL GROUP BY dataset, column_name, finite"""
    rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    exact = {row[:3]: row[3:] for row in rows}

    actual = collect_sorted_rows(estimates.approx_frequent_values(spark, data_dir))
    reported_keys = {row[:3] for row in actual}
    assert len(reported_keys) == len(actual)
    assert reported_keys >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for *key, estimate, finite_rows in actual:
        count, total = exact[tuple(key)]
        assert finite_rows == total and count >= 0.005 * total
        assert abs(estimate - count) <= 0.005 * total


def test_frequent_value_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    fare_expr = """CASE WHEN id % 200 = 0 THEN 0D WHEN id % 200 = 1 THEN -0D
        WHEN id % 250 = 2 THEN -1 ELSE id END AS fare_amount"""
    raw_df = spark.range(500_000, numPartitions=16).selectExpr(
        "NULL AS tpep_pickup_datetime", fare_expr
    )
    [(value, estimate)] = collect_sorted_rows(
        frequent_values(raw_df), "value", "estimated_rows"
    )
    assert value == 0 and abs(estimate - 5000) <= 500


def test_sampled_compliance_is_within_sampling_error(spark, data_dir):
    sql = f"""{TRIPS_CTE} SELECT pickup_date, count(*), avg((fare BETWEEN 1 AND 100)::INT)
        FROM trips WHERE dataset = 'yellow' GROUP BY ALL ORDER BY ALL"""
    exact = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]

    actual = collect_sorted_rows(estimates.sampled_rule_compliance(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (day, trip_count, min(trip_count, 300)) for day, trip_count, _ in exact
    ]
    for (_, trip_count, sample_size, estimate), (_, _, rate) in zip(actual, exact):
        tolerance = (
            5 * sqrt(rate * (1 - rate) / sample_size) + 3 / sample_size
            if sample_size < trip_count
            else 1e-12
        )
        assert abs(estimate - rate) <= tolerance


def test_duplicate_rows_are_sampled_individually_without_replacement(spark):
    unique_trips = [
        make_trip_on_day(1, VendorID=vendor_id) for vendor_id in range(1, 3001)
    ]
    trips = create_df(
        spark,
        [make_trip_on_day(1, VendorID=0)] * 3000
        + unique_trips
        + [make_trip_on_day(2)] * 2,
    )
    sample_counts = Counter(
        collect_sorted_rows(sample_days(trips, size=400), "day(run_date)", "VendorID")
    )
    assert sample_counts.pop((2, 1)) == 2 and sample_counts.total() == 400
    assert 150 < sample_counts.pop((1, 0)) < 250
    assert set(sample_counts.values()) == {1}
    assert 1200 < np.mean([vendor_id for _, vendor_id in sample_counts]) < 1800
