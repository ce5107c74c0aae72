"""Data profiling and cross-column consistency queries for the trip feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripwatch.functions.frames import union_all
from tripwatch.operators import consistency, profiles
from tripwatch.queries import inputs
from tripwatch.queries.shared_sql import AMOUNT_COLUMNS, TRIPS_CTE
from tripwatch.session import run_in_parallel
from tripwatch.sources.feeds import FEEDS, FHVH, METERED_FEEDS, PRICED_FEEDS


def detect_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each trip table's feed type from its columns and report its size and time range."""
    return _apply_to_trip_tables(spark, data_dir, profiles.describe_feed)


DETECT_FEED_TYPES_SQL = f"""{TRIPS_CTE},
    pickups AS (
        SELECT dataset || '_trips' AS source, pickup_at FROM raw_trips
        UNION ALL SELECT 'yellow_late_trips', tpep_pickup_datetime FROM raw_late)
SELECT layouts.*, count(source) AS row_count, count(source) - count(pickup_at) AS undated_rows,
    min(pickup_at) AS first_pickup, max(pickup_at) AS last_pickup
FROM (VALUES
    ('yellow_trips', 'yellow', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 19),
    ('green_trips', 'green', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 20),
    ('fhvh_trips', 'fhvh', 'pickup_datetime', 'dropoff_datetime', 24),
    ('fhv_trips', 'fhv', 'pickup_datetime', 'dropOff_datetime', 7),
    ('yellow_late_trips', 'yellow', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 20)
) layouts (source_table, dataset, pickup_column, dropoff_column, column_count)
LEFT JOIN pickups ON source = source_table
GROUP BY ALL"""


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip table with its declared schema and report values that would not load."""
    return _apply_to_trip_tables(spark, data_dir, profiles.compare_layout)


def column_completeness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate daily completeness for every column of every raw feed."""
    return inputs.apply_to_feeds(spark, data_dir, FEEDS, profiles.column_completeness)


COLUMN_COMPLETENESS_BY_DAY_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS dataset, run_date, column_name, count(*) AS row_count,
        count(*) FILTER (is_null) AS null_rows, avg((NOT is_null)::INT) AS completeness,
        if(bool_or(is_null), 'Failed', 'Passed') AS outcome
    FROM (SELECT {feed.pickup}::DATE AS run_date, COLUMNS(*) IS NULL FROM {feed.name}_trips)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (run_date))))
    GROUP BY ALL""" for feed in FEEDS)


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for raw amount and measure columns to help choose thresholds."""
    return inputs.apply_to_feeds(
        spark, data_dir, PRICED_FEEDS, profiles.profile_numbers
    )


_MEASURES = {
    "yellow": [*AMOUNT_COLUMNS, "Airport_fee"],
    "green": [*AMOUNT_COLUMNS, "ehail_fee"],
    "fhvh": """trip_miles base_passenger_fare tolls bcf sales_tax congestion_surcharge airport_fee
        tips driver_pay""".split(),
}
_MEASURE_NAMES_SQL = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, unnest({columns}) AS column_name"
    for dataset, columns in _MEASURES.items()
)

# Unpivot the raw amount and measure columns to one row per value.
RAW_MEASURES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS dataset, {feed.pickup} AS pickup_at, column_name, value,
        if(isfinite(value), value + 0, NULL) AS finite
    FROM {feed.name}_trips
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_MEASURES[feed.name])}))"""
    for feed in PRICED_FEEDS
)

NUMERIC_COLUMN_PROFILE_SQL = f"""
SELECT dataset, column_name, count(is_row) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (NOT isfinite(value)) AS nonfinite_rows, count(finite) AS finite_rows,
    count(*) FILTER (finite < 0) AS negative_rows, count(DISTINCT finite) AS distinct_values,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
    stddev_samp(finite) AS stddev_value
FROM ({_MEASURE_NAMES_SQL})
LEFT JOIN (SELECT *, true AS is_row FROM ({RAW_MEASURES_SQL})) USING (dataset, column_name)
GROUP BY ALL"""


def repeated_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates per feed and day to distinguish redelivered data from real growth."""
    return inputs.apply_to_feeds(spark, data_dir, FEEDS, profiles.count_repeated_rows)


REPEATED_ROWS_BY_DAY_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS dataset, {feed.pickup}::DATE AS pickup_date,
        sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows, max(copies) AS max_copies,
        sum(copies - 1) / sum(copies) AS surplus_share
    FROM (SELECT *, count(*) AS copies FROM {feed.name}_trips GROUP BY ALL)
    GROUP BY ALL""" for feed in FEEDS)


def total_amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile clean metered trip totals with the sum of their charges, per vendor and day."""
    feed_dfs = inputs.read_clean_feeds(spark, data_dir, METERED_FEEDS)
    return union_all(map(consistency.check_totals, feed_dfs))


TOTAL_AMOUNT_CONSISTENCY_SQL = f"""{TRIPS_CTE},
    gaps AS (
        SELECT *, abs(total_amount - (
            fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
            + congestion_surcharge + coalesce(Airport_fee, nullif(ehail_fee, 'NaN'), 0))) AS gap
        FROM metered)
SELECT dataset, pickup_date, VendorID AS vendor_id, count(*) AS trips,
    count(*) FILTER (gap > 0.005 OR NOT isfinite(gap)) AS mismatched_trips,
    coalesce(sum(gap) FILTER (gap > 0.005 AND isfinite(gap)), 0) AS gap_total
FROM gaps GROUP BY ALL"""


def fhvh_timeline_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inconsistent timestamps per licensee and day in the FHVH feed, which loads as is."""
    return consistency.check_timelines(inputs.read_raw(spark, data_dir, FHVH))


FHVH_TIMELINE_CONSISTENCY_SQL = """
SELECT hvfhs_license_num, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
    count(*) FILTER (request_datetime > pickup_datetime) AS request_after_pickup,
    count(*) FILTER (on_scene_datetime > pickup_datetime) AS scene_after_pickup,
    count(*) FILTER (dropoff_datetime <= pickup_datetime) AS dropoff_not_after_pickup,
    count(*) FILTER (abs(date_diff('second', pickup_datetime, dropoff_datetime) - trip_time) > 1)
        AS trip_time_mismatch,
    count(*) FILTER (
        list_count([request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime]) < 4)
        AS missing_times
FROM fhvh_trips GROUP BY ALL"""


def unknown_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rate, payment and flag values in the raw feeds that are not in their code lists."""
    return inputs.apply_to_feeds(
        spark, data_dir, PRICED_FEEDS, consistency.unknown_codes
    )


UNKNOWN_CODE_VALUES_SQL = f"""{TRIPS_CTE},
    codes AS (
        SELECT dataset, pickup_date, COLUMNS('RatecodeID|_type$|_flag$')::VARCHAR FROM raw_metered
        UNION ALL BY NAME
        SELECT 'fhvh' AS dataset, pickup_datetime::DATE AS pickup_date, COLUMNS('_flag$')
        FROM fhvh_trips)
SELECT dataset, column_name, value, count(*) AS row_count, min(pickup_date) AS first_date,
    max(pickup_date) AS last_date
FROM codes UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (dataset, pickup_date))))
WHERE NOT regexp_full_match(value, CASE column_name WHEN 'RatecodeID' THEN '[1-5]|99'
    WHEN 'payment_type' THEN '[1-4]' WHEN 'trip_type' THEN '[12]' ELSE '[YN]' END)
GROUP BY ALL"""


def _apply_to_trip_tables(
    spark: SparkSession, data_dir: str, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def apply_to_table(table: str) -> DataFrame:
        result_df = operator(inputs.read_raw(spark, data_dir, table))
        return result_df.selectExpr(f"'{table}' AS source_table", "*")

    return union_all(run_in_parallel(spark, apply_to_table, inputs.TRIP_TABLES))
