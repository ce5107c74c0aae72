"""Evaluate fitted models on held-out data."""

from __future__ import annotations

import random
from datetime import timedelta
from math import inf, nan

import numpy as np
import pytest

from tests.comparison import (
    assert_rows_equal,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import MAY_1, MORNING, create_df, make_log_series, make_trip
from tripwatch.models import fares, rarity, zones
from tripwatch.models.forecast import forecast_bounds
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.history import (
    METRIC_LOG_SCHEMA,
    SERIES_KEYS,
    get_metric_points,
)
from tripwatch.queries import estimates
from tripwatch.queries.profiles import RAW_MEASURES_SQL
from tripwatch.queries.shared_sql import SERIES_SQL, POINTS_CTE, TRIPS_CTE

FORECAST_POINTS_SQL = f"""{POINTS_CTE}
SELECT *, median(value) FILTER (run_date < '2024-05-01') OVER series AS training_median
FROM points WINDOW series AS (PARTITION BY {SERIES_SQL})
QUALIFY count(*) FILTER (run_date < '2024-05-01') OVER series >= 28 AND run_date >= '2024-05-01'"""


def run_forecast(spark, train_values, test_values):
    metric_log = create_df(
        spark,
        make_log_series([*train_values, *test_values], first_day=-len(train_values)),
        METRIC_LOG_SCHEMA,
    )
    forecasts = forecast_bounds(get_metric_points(metric_log), MAY_1)
    return [
        row[1:]
        for row in collect_sorted_rows(
            forecasts, "run_date", "lower", "expected", "upper"
        )
    ]


def test_holdout_points_with_enough_history_get_ordered_finite_bounds(spark, data_dir):
    forecasts = estimates.forecast_metric_bounds(spark, data_dir).toArrow()
    points = run_sql(FORECAST_POINTS_SQL, data_dir).drop_columns("training_median")
    assert_tables_equal(forecasts.select(points.column_names), points)
    for row in forecasts.to_pylist():
        assert -inf < row["lower"] <= row["expected"] <= row["upper"] < inf
        assert row["is_anomaly"] != (
            row["lower"] - 1e-9 <= row["value"] <= row["upper"] + 1e-9
        )


def test_forecasts_beat_median_baseline_with_narrow_bounds_and_few_anomalies(
    spark, sample_dir
):
    forecasts = (
        estimates.forecast_metric_bounds(spark, sample_dir).toArrow().to_pandas()
    )
    assert forecasts.is_anomaly.mean() < 0.15
    medians = run_sql(FORECAST_POINTS_SQL, sample_dir).to_pandas()
    counts = forecasts.merge(medians, on=[*SERIES_KEYS, "run_date", "value"])
    counts = counts[(counts.metric == "row_count") & (counts.value > 0)]

    def median_relative_error(prediction):
        return ((counts.value - prediction).abs() / counts.value).median()

    assert median_relative_error(counts.expected) < 0.6 * median_relative_error(
        counts.training_median
    )
    assert ((counts.upper - counts.lower) / counts.value).median() < 0.5


@pytest.mark.parametrize("constant", [0.0, 0.1, -23.0])
def test_constant_series_produces_constant_forecast(spark, constant):
    assert run_forecast(spark, [constant] * 28, [99.0]) == [(constant,) * 3]


def test_forecast_tracks_seasonality_and_level_shift_without_data_leakage(spark):
    weekly_pattern = [100.0, 100.0, 100.0, 100.0, 100.0, 50.0, 150.0]
    train_values = weekly_pattern * 6 + [2 * value for value in weekly_pattern] * 2
    train_values[10] = 9000.0
    bounds = run_forecast(spark, train_values, [1.0] * 7)
    assert [predicted for _, predicted, _ in bounds] == pytest.approx(
        [2 * value for value in weekly_pattern]
    )
    assert run_forecast(spark, train_values, [1e6] * 7) == bounds
    assert run_forecast(spark, train_values[:27], [1.0]) == []


def test_recommended_ranges_trim_tails_and_report_exact_holdout_compliance(
    spark, data_dir
):
    sql = f"""SELECT dataset, column_name,
            list(finite) FILTER (pickup_at < '2024-05-01') AS train,
            coalesce(list(finite) FILTER (pickup_at >= '2024-05-01'), []) AS test
        FROM ({RAW_MEASURES_SQL}) WHERE finite NOT NULL GROUP BY ALL HAVING train NOT NULL"""
    rows = run_sql(sql, data_dir).to_pylist()
    splits_by_column = {(row["dataset"], row["column_name"]): row for row in rows}

    actual = collect_sorted_rows(estimates.recommend_range_rules(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(splits_by_column)
    for dataset, column, train_count, test_count, low, high, compliance in actual:
        train, test = (
            np.array(splits_by_column[dataset, column][split])
            for split in ("train", "test")
        )
        assert (train_count, test_count) == (len(train), len(test))
        assert (
            low in train
            and np.mean(train < low) <= 0.005
            and np.mean(train <= low) >= 0.001
        )
        assert (
            high in train
            and np.mean(train > high) <= 0.005
            and np.mean(train >= high) >= 0.001
        )
        assert compliance == pytest.approx(np.mean((low <= test) & (test <= high)))


def test_every_holdout_trip_gets_finite_non_negative_expected_fare(spark, data_dir):
    sql = f"""{TRIPS_CTE} SELECT pickup_at, dropoff_at, pickup_zone, dropoff_zone,
        fare AS fare_amount FROM trips WHERE dataset = 'yellow' AND pickup_at >= '2024-05-01'"""
    predictions = estimates.fare_model_outliers(spark, data_dir).toArrow()
    test_trips = run_sql(sql, data_dir)
    assert_tables_equal(predictions.select(test_trips.column_names), test_trips)
    for row in predictions.to_pylist():
        error = abs(row["fare_amount"] - row["expected_fare"])
        assert 0 <= row["expected_fare"] < inf
        assert row["is_outlier"] == (error > 10 and error > row["expected_fare"] / 2)


def test_fare_model_more_than_halves_median_baseline_error(spark, sample_dir):
    sql = f"{TRIPS_CTE} SELECT median(fare_amount) FROM yellow WHERE month < 5 OR year < 2024"
    median_fare = run_sql(sql, sample_dir)[0][0].as_py()
    predictions = estimates.fare_model_outliers(spark, sample_dir).toArrow().to_pandas()
    error = (predictions.fare_amount - predictions.expected_fare).abs().median()
    assert error < 0.4 * (predictions.fare_amount - median_fare).abs().median()


def make_metered_trip(rng: random.Random, **overrides) -> dict:
    """Build a random trip at about 12 mph with a fare of 3 plus 2.5 per mile and a 20% tip."""
    miles = rng.uniform(1, 10)
    fare = 3 + 2.5 * miles
    pickup_at = MORNING + timedelta(hours=rng.randrange(10))
    defaults = {
        "trip_distance": miles,
        "fare_amount": fare,
        "tip_amount": fare / 5,
        "total_amount": 1.2 * fare + 2,
        "PULocationID": rng.randrange(1, 6),
    }
    return make_trip(
        **{"at": pickup_at, "seconds": 300 * miles * rng.uniform(0.9, 1.1)}
        | defaults
        | overrides
    )


def test_fare_model_is_robust_to_fare_and_distance_outliers(spark):
    rng = random.Random(0)
    variants = [{}] * 12 + [{"RatecodeID": 2, "fare_amount": 70.0}] * 2
    variants += [{"fare_amount": 4e5}, {"fare_amount": -9.0}, {"trip_distance": inf}]
    train_trips = [make_metered_trip(rng, **overrides) for overrides in variants * 30]
    rates = fares.fit_fares(clean_trips(create_df(spark, train_trips)))
    test_trips = [
        make_trip(VendorID=i, seconds=1200, trip_distance=miles, RatecodeID=rate_code)
        for i, (miles, rate_code) in enumerate(
            [(4.0, 1), (4.0, 2), (4.0, 5), (-1.0, 1)]
        )
    ]
    predictions = fares.flag_fares(clean_trips(create_df(spark, test_trips)), rates)
    predicted_fares = [
        fare
        for _, fare in collect_sorted_rows(predictions, "VendorID", "expected_fare")
    ]
    assert predicted_fares == pytest.approx([13, 70, 13, 13], abs=0.7)


def test_fare_model_extrapolates_to_long_trips(spark):
    rng = random.Random(0)
    train_trips = [make_metered_trip(rng) for _ in range(200)] + [
        make_trip(trip_distance=1e308)
    ] * 2
    rates = fares.fit_fares(clean_trips(create_df(spark, train_trips)))
    distances = [60.0, 61.0, 150.0, 151.0, 900.0]
    test_trips = [
        make_trip(seconds=300 * miles, trip_distance=miles) for miles in distances
    ]
    predictions = fares.flag_fares(
        clean_trips(create_df(spark, [*test_trips, train_trips[-1]])), rates
    )
    *predicted_fares, extreme_fare = (
        fare
        for _, fare in collect_sorted_rows(
            predictions, "trip_distance", "expected_fare"
        )
    )
    assert predicted_fares == pytest.approx(
        [3 + 2.5 * miles for miles in distances], rel=0.01
    )
    assert 1e300 < extreme_fare < inf


def test_fare_prediction_requires_at_least_one_training_trip(spark):
    trips = clean_trips(create_df(spark, [make_trip(fare_amount=50.0)]))
    for train_df, expected in ((trips, 50.0), (trips.limit(0), None)):
        predictions = fares.flag_fares(trips, fares.fit_fares(train_df))
        assert collect_sorted_rows(predictions, "expected_fare", "is_outlier") == [
            (expected, False)
        ]


def assert_clusters_converged(profiles, clusters, distances):
    profiles, clusters = np.array(profiles), np.array(clusters)
    assert set(clusters) == set(range(min(4, len(np.unique(profiles, axis=0)))))
    centroids = [
        profiles[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)
    ]
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(clusters)), clusters], atol=1e-12
    )
    assert np.allclose(distances, centroid_distances.min(axis=1), atol=1e-12)


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    hourly_share_exprs = ", ".join(
        f"avg((hour(pickup_at) = {hour})::INT)" for hour in range(24)
    )
    sql = f"""{TRIPS_CTE}
        SELECT pickup_zone, isodow(pickup_at) > 5 AS weekend, count(*) AS n, [{hourly_share_exprs}] AS profile
        FROM raw_trips WHERE pickup_at NOT NULL AND pickup_zone NOT NULL
        GROUP BY ALL HAVING n >= 24 ORDER BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    actual = collect_sorted_rows(estimates.zone_profile_clusters(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    if actual:
        assert_clusters_converged(
            [row[3] for row in expected], *zip(*(row[3:] for row in actual))
        )


@pytest.mark.parametrize("distinct_profiles", [1, 3, 40])
def test_no_cluster_is_empty_given_enough_distinct_profiles(spark, distinct_profiles):
    points = (
        np.random.default_rng(0).dirichlet(np.ones(3), distinct_profiles).tolist() * 2
    )
    profiles = spark.createDataFrame(
        [(point,) for point in points], "profile ARRAY<DOUBLE>"
    )
    clustered_df = zones.cluster_profiles(profiles)
    assert_clusters_converged(
        *zip(*collect_sorted_rows(clustered_df, "profile", "cluster", "distance"))
    )


def test_clustering_warns_when_not_converged(spark):
    points = np.random.default_rng(0).dirichlet(np.ones(3), 500).tolist()
    profiles = spark.createDataFrame(
        [(point,) for point in points], "profile ARRAY<DOUBLE>"
    )
    with pytest.warns(RuntimeWarning, match="did not settle"):
        zones.cluster_profiles(profiles, max_steps=1)


def test_every_priced_trip_gets_finite_anomaly_score(spark, data_dir):
    sql = f"{TRIPS_CTE} SELECT * EXCLUDE (vendor_id, base) FROM raw_trips WHERE dataset != 'fhv'"
    actual = estimates.learned_trip_anomaly_scores(spark, data_dir).toArrow()
    trips = run_sql(sql, data_dir)
    assert_tables_equal(actual.select(trips.column_names), trips)
    assert all(0 <= score < inf for score in actual["score"].to_pylist())


def test_extreme_values_are_flagged_even_when_frequent_and_normal_trips_are_not(
    spark, sample_dir
):
    is_extreme = (
        "fare > 1000 OR fare < -5 OR miles > 500 OR minutes > 1440 OR minutes < -5"
    )
    is_normal = """miles BETWEEN 1 AND 10 AND fare BETWEEN 3 * miles AND 5 + 5 * miles
        AND minutes BETWEEN 3 * miles AND 8 * miles AND tip BETWEEN 0 AND fare / 3
        AND other_charges BETWEEN 1 AND 8"""
    is_refund, has_negative_duration = (
        f"dataset = 'yellow' AND {measure} < -5" for measure in ("fare", "minutes")
    )
    predicates = (is_extreme, is_refund, has_negative_duration, is_normal)
    flag_rate_exprs = [
        f"avg(int(is_anomaly)) FILTER (WHERE {predicate})" for predicate in predicates
    ]
    scored_df = estimates.learned_trip_anomaly_scores(spark, sample_dir)
    [(*detection_rates, false_positive_rate)] = collect_sorted_rows(
        scored_df, *flag_rate_exprs
    )
    assert min(detection_rates) > 0.95 and false_positive_rate < 0.001


@pytest.mark.parametrize("seen_in_training", [True, False])
def test_injected_anomalies_score_highest_with_correct_main_cause(
    spark, seen_in_training
):
    rng = random.Random(0)
    short_trip = {
        "trip_distance": 1.2,
        "seconds": 360,
        "fare_amount": 6.0,
        "tip_amount": 1.2,
    }
    # Except for the zone and hour, each value is common on its own; only the combination is rare.
    overrides_by_cause = {
        "fare": short_trip
        | {"fare_amount": 25.0, "tip_amount": 5.0, "total_amount": 32.0},
        "duration": short_trip | {"seconds": 2800, "total_amount": 9.2},
        "tip": short_trip | {"tip_amount": 5.0, "total_amount": 13.0},
        "dropoff_zone": {"DOLocationID": 200},
        "time_of_day": {"at": MORNING.replace(hour=3)},
    }
    anomalies = [
        make_metered_trip(rng, VendorID=-i, **overrides)
        for i, overrides in enumerate(overrides_by_cause.values())
    ]
    normal_trips = [make_metered_trip(rng) for _ in range(6000)]

    def build_features(rows):
        return rarity.trip_features(clean_trips(create_df(spark, rows)))

    model = rarity.fit_rarity_model(
        build_features(normal_trips[300:] + anomalies * seen_in_training)
    )
    scored_df = rarity.score_trips(
        build_features(normal_trips[:300] + anomalies), model
    )
    top_scored_df = scored_df.orderBy("score", ascending=False).limit(len(anomalies))
    assert_rows_equal(
        collect_sorted_rows(top_scored_df, "-vendor_id", "main_cause"),
        list(enumerate(overrides_by_cause)),
    )
