"""Anomaly detection on trip data: volume changes, reporting gaps, drift and fare outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwatch.operators import drift, gaps, outliers, volumes
from tripwatch.operators.trips import common_columns
from tripwatch.queries import inputs
from tripwatch.queries.shared_sql import TRIPS_CTE, trailing_statistics_sql
from tripwatch.sources.feeds import FEEDS, FHV, METERED_FEEDS, YELLOW


def cross_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify daily volume anomalies across all four feeds as citywide or feed-specific."""
    return volumes.detect_cross_feed_changes(inputs.read_common_trips(spark, data_dir))


CROSS_FEED_ANOMALIES_SQL = f"""{TRIPS_CTE},
    days AS (SELECT dataset, pickup_date, count(*) AS n FROM trips GROUP BY ALL),
    pairs AS (
        SELECT past.dataset, past.pickup_date + 7 AS run_date, coalesce(today.n, 0) AS trips,
            past.n AS week_before, if(today.n > past.n, 'up', 'down') AS direction
        FROM days past LEFT JOIN days today
            ON today.dataset = past.dataset AND today.pickup_date = past.pickup_date + 7)
SELECT *, (count(*) OVER together)::INT AS feeds_moved,
    if(count(*) OVER together >= 3, 'citywide', 'feed') AS scope
FROM pairs
WHERE 2 * abs(trips - week_before) > week_before AND run_date <= (SELECT max(pickup_date) FROM days)
WINDOW together AS (PARTITION BY run_date, direction)"""


def zone_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yellow pickup zones whose daily trip count deviates from their trailing baseline."""
    return volumes.detect_zone_anomalies(
        inputs.read_common_trips(spark, data_dir, [YELLOW])
    )


_ZONE_COUNTS_SQL = """
    SELECT pickup_zone, pickup_date AS run_date, count(*) AS n
    FROM trips WHERE dataset = 'yellow' GROUP BY ALL"""

ZONE_VOLUME_ANOMALIES_SQL = f"""{TRIPS_CTE},
    counts AS ({_ZONE_COUNTS_SQL}),
    grid AS (
        SELECT pickup_zone, unnest((SELECT list(DISTINCT run_date) FROM counts)) AS run_date
        FROM (SELECT DISTINCT pickup_zone FROM counts)),
    filled AS (
        SELECT *, coalesce(n, 0) AS value FROM grid LEFT JOIN counts USING (pickup_zone, run_date))
SELECT pickup_zone, run_date, value AS trips, expected, score
FROM ({trailing_statistics_sql("filled", "pickup_zone")}) WHERE is_anomaly"""


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial outages by comparing hourly feed volumes with the same hour in prior weeks."""
    return volumes.detect_hourly_anomalies(inputs.read_common_trips(spark, data_dir))


HOURLY_VOLUME_ANOMALIES_SQL = f"""{TRIPS_CTE},
    hours AS (
        SELECT slots.*, count(pickup_at) AS trips
        FROM (SELECT *, unnest(range(24))::INT AS pickup_hour FROM active_days) slots
        LEFT JOIN trips ON trips.dataset = slots.dataset AND pickup_date = run_date
            AND hour(pickup_at) = pickup_hour
        GROUP BY ALL)
SELECT *, coalesce(
    abs(trips - expected) > expected / 2 AND abs(trips - expected) > 3 * sqrt(expected + 1),
    false) AS is_anomaly
FROM (
    SELECT today.*, if(count(past.trips) >= 2, median(past.trips), NULL) AS expected
    FROM hours today LEFT JOIN hours past
        ON past.dataset = today.dataset AND past.pickup_hour = today.pickup_hour
        AND today.run_date - past.run_date IN (7, 14, 21, 28)
    GROUP BY ALL)"""


def explain_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five zones by absolute change for each daily yellow volume spike or drop."""
    return volumes.explain_volume_changes(
        inputs.read_common_trips(spark, data_dir, [YELLOW])
    )


EXPLAIN_VOLUME_ANOMALIES_SQL = f"""{TRIPS_CTE},
    counts AS ({_ZONE_COUNTS_SQL}),
    zones AS (
        SELECT run_date, pickup_zone, coalesce(past.n, 0) AS previous_trips,
            coalesce(today.n, 0) AS trips
        FROM counts today FULL JOIN (SELECT * REPLACE (run_date + 1 AS run_date) FROM counts) past
            USING (run_date, pickup_zone)),
    unusual AS (
        SELECT run_date, sum(trips - previous_trips) AS change FROM zones
        WHERE run_date <= (SELECT max(run_date) FROM counts) GROUP BY run_date
        HAVING sum(previous_trips) > 0 AND 2 * abs(change) > sum(previous_trips))
SELECT run_date,
    (row_number() OVER (
        PARTITION BY run_date ORDER BY abs(trips - previous_trips) DESC, pickup_zone))::INT
        AS zone_rank,
    pickup_zone, previous_trips, trips, (trips - previous_trips) / change AS contribution
FROM zones JOIN unusual USING (run_date) WHERE trips != previous_trips QUALIFY zone_rank <= 5"""


def feed_silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between consecutive pickups in each raw feed."""
    return gaps.find_pickup_gaps(
        inputs.apply_to_feeds(spark, data_dir, FEEDS, common_columns)
    )


FEED_SILENT_GAPS_SQL = f"""{TRIPS_CTE}
SELECT *, date_diff('microsecond', gap_start, gap_end) / 60e6 AS minutes
FROM (
    SELECT dataset, pickup_at AS gap_start,
        lead(pickup_at) OVER (PARTITION BY dataset ORDER BY pickup_at) AS gap_end
    FROM raw_trips)
WHERE date_diff('microsecond', gap_start, gap_end) > 3600000000"""


def base_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small for-hire bases that stopped reporting for at least three days and then resumed."""
    return gaps.find_base_gaps(inputs.read_common_trips(spark, data_dir, [FHV]))


BASE_REPORTING_GAPS_SQL = """
WITH days AS (
    SELECT translate(trim(dispatching_base_num, ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base,
        pickup_datetime::DATE AS last_seen, count(*) AS n
    FROM fhv_trips WHERE base != '' AND pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT base, last_seen, lead(last_seen) OVER (PARTITION BY base ORDER BY last_seen) AS next_seen,
    (next_seen - last_seen - 1)::INT AS silent_days, avg(n) OVER (PARTITION BY base) AS usual_trips
FROM days QUALIFY silent_days >= 3"""


def fare_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the metered fare distribution relative to the training period."""
    trips = inputs.read_common_trips(spark, data_dir, METERED_FEEDS)
    return drift.compute_fare_drift(trips, inputs.TRAINING_END)


FARE_DISTRIBUTION_DRIFT_SQL = f"""{TRIPS_CTE},
    later AS (
        SELECT dataset, pickup_date AS run_date, fare_amount, count(*) AS own, 0 AS earlier
        FROM metered WHERE pickup_date >= '2024-05-01' GROUP BY ALL),
    past AS (
        SELECT dataset, fare_amount, 0 AS own, count(*) AS earlier
        FROM metered WHERE pickup_date < '2024-05-01' GROUP BY ALL),
    curves AS (
        SELECT dataset, run_date, (sum(own) OVER whole)::BIGINT AS trips,
            (sum(earlier) OVER whole)::BIGINT AS reference_trips,
            sum(own) OVER (whole ORDER BY fare_amount) AS own_so_far,
            sum(earlier) OVER (whole ORDER BY fare_amount) AS earlier_so_far
        FROM (
            SELECT * FROM later UNION ALL BY NAME
            SELECT * FROM past JOIN (SELECT DISTINCT dataset, run_date FROM later) USING (dataset))
        WINDOW whole AS (PARTITION BY dataset, run_date))
SELECT dataset, run_date, trips, reference_trips,
    max(abs(own_so_far / trips - earlier_so_far / nullif(reference_trips, 0))) AS distance,
    coalesce(distance > 0.1 + 1e-9, false) AS is_drift
FROM curves GROUP BY dataset, run_date, trips, reference_trips"""


def zone_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in each feed's pickup zone distribution relative to the previous week."""
    return drift.compute_zone_drift(inputs.read_common_trips(spark, data_dir))


ZONE_MIX_DRIFT_SQL = f"""{TRIPS_CTE},
    zones AS (
        SELECT active_days.*, coalesce(pickup_zone, 0) AS zone_id,
            count(*) FILTER (pickup_date = run_date) AS today,
            count(*) FILTER (pickup_date < run_date) AS earlier
        FROM active_days JOIN trips ON trips.dataset = active_days.dataset
            AND pickup_date BETWEEN run_date - 7 AND run_date
        GROUP BY ALL),
    totals AS (
        SELECT dataset, run_date, sum(today)::BIGINT AS trips,
            sum(earlier)::BIGINT AS baseline_trips
        FROM zones GROUP BY ALL)
SELECT totals.*, sum(abs(today / trips - earlier / nullif(baseline_trips, 0))) / 2 AS distance,
    count(*) FILTER (today = 0) AS lost_zones, count(*) FILTER (earlier = 0) AS new_zones
FROM totals JOIN zones USING (dataset, run_date) GROUP BY ALL"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yellow fare outliers using each route's interquartile range (IQR)."""
    return outliers.find_route_outliers(
        inputs.read_common_trips(spark, data_dir, [YELLOW])
    )


ROUTE_FARE_OUTLIERS_SQL = f"""{TRIPS_CTE},
    routes AS (
        SELECT dataset, pickup_zone, dropoff_zone, count(*) AS route_trips,
            quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3
        FROM trips WHERE dataset = 'yellow' AND pickup_zone != 0 AND dropoff_zone != 0
        GROUP BY ALL HAVING count(*) >= 8)
SELECT pickup_zone, dropoff_zone, pickup_at, dropoff_at, fare AS fare_amount, route_trips,
    q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper
FROM trips JOIN routes USING (dataset, pickup_zone, dropoff_zone)
WHERE lower - fare > 0.001 OR fare - upper > 0.001"""


def clipped_fare_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare bounds for each yellow pickup zone using iterative sigma clipping."""
    return outliers.clip_fares(inputs.read_common_trips(spark, data_dir, [YELLOW]))


CLIPPED_FARE_BOUNDS_SQL = f"""{TRIPS_CTE},
    remaining AS (
        SELECT pickup_zone, fare, 0 AS pass FROM trips WHERE dataset = 'yellow'
        UNION ALL
        SELECT pickup_zone, fare, pass + 1 FROM remaining WHERE pass < 20
        WINDOW same_zone AS (PARTITION BY pickup_zone)
        QUALIFY abs(fare - avg(fare) OVER same_zone)
            <= 3 * coalesce(stddev_samp(fare) OVER same_zone, 0) + 1e-9),
    passes AS (
        SELECT pickup_zone, pass, count(*) AS n, avg(fare) AS mean, min(fare) AS low,
            max(fare) AS high
        FROM remaining GROUP BY ALL)
SELECT pickup_zone, max(n) AS trips, min(n) AS kept_trips, (count(DISTINCT n) - 1)::INT AS rounds,
    arg_max(mean, pass) AS mean_fare, max(low) AS min_fare, min(high) AS max_fare
FROM passes GROUP BY ALL"""
