"""Queries for individual cleaning steps, the four cleaned feeds and cleaning audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwatch.functions.frames import union_all
from tripwatch.operators import audits, cleaning
from tripwatch.plans.daily import DEFAULT_DAY
from tripwatch.plans.loads import load_feeds, load_with_quarantine
from tripwatch.queries import inputs
from tripwatch.queries.shared_sql import (
    AMOUNT_COLUMNS,
    FARE_COMPLIES_SQL,
    FILL_CODES_SQL,
    TRIPS_CTE,
    date_parts_sql,
    drop_reason_sql,
    fill_numeric_sql,
)
from tripwatch.sources.feeds import FHV, FHVH, GREEN, METERED_FEEDS, YELLOW
from tripwatch.sources.warehouse import Warehouse


def converted_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the late delivery's time strings to timestamps; unparseable values become null."""
    delivery = inputs.read_raw(spark, data_dir, inputs.LATE_DELIVERY)
    return cleaning.cast_timestamps(delivery, (YELLOW.pickup, YELLOW.dropoff))


CONVERTED_TIMES_SQL = f"{TRIPS_CTE} SELECT * FROM raw_late"


def dated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pickup year, month and day columns to the raw yellow rows."""
    return cleaning.add_date_parts(
        inputs.read_raw(spark, data_dir, YELLOW), YELLOW.pickup
    )


DATED_TRIPS_SQL = (
    f"SELECT *, {date_parts_sql('tpep_pickup_datetime')} FROM yellow_trips"
)


def trips_of_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw yellow rows with a pickup on the default day."""
    return cleaning.filter_day(
        inputs.read_raw(spark, data_dir, YELLOW), YELLOW.pickup, DEFAULT_DAY
    )


TRIPS_OF_ONE_DAY_SQL = (
    "SELECT * FROM yellow_trips WHERE tpep_pickup_datetime::DATE = '2024-05-01'"
)


def filled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing amounts, measures and rate codes in the raw yellow rows with defaults."""
    return cleaning.fill_numeric_defaults(
        inputs.read_raw(spark, data_dir, YELLOW), YELLOW
    )


FILLED_AMOUNTS_SQL = f"""
SELECT * REPLACE ({fill_numeric_sql([*AMOUNT_COLUMNS, "Airport_fee"])}) FROM yellow_trips"""


def filled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing flags, zones and payment types in the raw yellow rows with defaults."""
    return cleaning.fill_code_defaults(inputs.read_raw(spark, data_dir, YELLOW), YELLOW)


FILLED_CODES_SQL = f"SELECT * REPLACE ({FILL_CODES_SQL}) FROM yellow_trips"


def clamped_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp negative fares and totals in the raw yellow rows to zero."""
    return cleaning.clamp_negative(
        inputs.read_raw(spark, data_dir, YELLOW), cleaning.CLAMPED_COLUMNS
    )


CLAMPED_AMOUNTS_SQL = """
SELECT * REPLACE (
    if(fare_amount < 0, 0, fare_amount) AS fare_amount,
    if(total_amount < 0, 0, total_amount) AS total_amount)
FROM yellow_trips"""


def plausible_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw yellow rows whose fare is within the valid range before cleaning."""
    trips = inputs.read_raw(spark, data_dir, YELLOW)
    return cleaning.filter_range(trips, "fare_amount", 0, cleaning.MAX_FARE)


PLAUSIBLE_FARES_SQL = """
SELECT * FROM yellow_trips WHERE isfinite(fare_amount) AND fare_amount BETWEEN 0 AND 500000"""


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trip duration in minutes to the raw yellow rows, keeping zero and negative values."""
    trips = inputs.read_raw(spark, data_dir, YELLOW)
    return cleaning.add_trip_duration(trips, YELLOW.pickup, YELLOW.dropoff)


TRIP_DURATIONS_SQL = """
SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS trip_duration
FROM yellow_trips"""


def positive_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw yellow rows with a positive duration at one-second timestamp precision."""
    return cleaning.filter_positive_duration(trip_durations(spark, data_dir))


POSITIVE_DURATIONS_SQL = f"SELECT * FROM ({TRIP_DURATIONS_SQL}) WHERE trip_duration > 0"


def clean_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow feed with values repaired and invalid rows dropped."""
    return inputs.read_clean(spark, data_dir, YELLOW)


CLEAN_YELLOW_SQL = f"{TRIPS_CTE} SELECT * FROM yellow"


def clean_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green feed with values repaired and invalid rows dropped."""
    return inputs.read_clean(spark, data_dir, GREEN)


CLEAN_GREEN_SQL = f"{TRIPS_CTE} SELECT * FROM green"


def clean_fhvh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the high-volume for-hire feed with partition columns added."""
    return inputs.read_clean(spark, data_dir, FHVH)


CLEAN_FHVH_SQL = f"{TRIPS_CTE} SELECT * FROM fhvh"


def clean_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the small-base for-hire feed with partition columns added."""
    return inputs.read_clean(spark, data_dir, FHV)


CLEAN_FHV_SQL = f"{TRIPS_CTE} SELECT * FROM fhv"


def reconcile_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metered feeds and reconcile daily raw and loaded row counts by drop reason."""
    raw_dfs = inputs.read_raw_feeds(spark, data_dir, METERED_FEEDS)
    tables = load_feeds(
        [cleaning.clean_trips(df) for df in raw_dfs], Warehouse.scratch(spark)
    )
    return union_all(map(audits.reconcile, raw_dfs, tables))


RECONCILE_LOAD_BY_DAY_SQL = f"""{TRIPS_CTE}
SELECT dataset, pickup_date, count(*) AS raw_rows,
    count(*) FILTER (reason = 'fare_too_high') AS fare_too_high,
    count(*) FILTER (reason = 'missing_time') AS missing_time,
    count(*) FILTER (reason = 'bad_duration') AS bad_duration,
    count(*) FILTER (reason IS NULL) AS loaded_rows
FROM raw_metered GROUP BY ALL"""


def quarantine_dropped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow feed and return the quarantined raw rows with their drop reasons."""
    trips = inputs.read_raw(spark, data_dir, YELLOW)
    return load_with_quarantine(trips, Warehouse.scratch(spark), delivery="initial")


QUARANTINE_DROPPED_TRIPS_SQL = f"""
SELECT *, {drop_reason_sql("tpep_pickup_datetime", "tpep_dropoff_datetime")} AS reason
FROM yellow_trips WHERE reason IS NOT NULL"""


def repair_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values filled or clamped to zero during cleaning, per feed, day and column."""
    return inputs.apply_to_feeds(spark, data_dir, METERED_FEEDS, audits.count_repairs)


REPAIR_COUNTS_BY_COLUMN_SQL = f"""{TRIPS_CTE},
    repairable AS (
        SELECT dataset, pickup_date, {", ".join(AMOUNT_COLUMNS)}, Airport_fee, RatecodeID, PULocationID,
            DOLocationID, payment_type, length(store_and_fwd_flag) AS store_and_fwd_flag
        FROM raw_metered WHERE reason IS NULL)
SELECT dataset, pickup_date, column_name, count(*) AS trips,
    count(*) FILTER (value IS NULL OR isnan(value)) AS filled,
    count(*) FILTER (value < 0 AND column_name IN ('fare_amount', 'total_amount')) AS clamped
FROM repairable
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dataset, pickup_date))))
WHERE dataset = 'yellow' OR column_name != 'Airport_fee'
GROUP BY ALL"""


def quality_before_and_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily metrics on raw and cleaned trips to expose issues masked by cleaning."""
    return inputs.apply_to_feeds(
        spark, data_dir, METERED_FEEDS, audits.compare_raw_and_clean
    )


QUALITY_BEFORE_AND_AFTER_CLEANING_SQL = f"""{TRIPS_CTE},
    measured AS (
        SELECT is_clean, dataset, pickup_date AS run_date,
            unnest(['row_count', 'range_compliance', 'completeness', 'distinct_count']) AS metric,
            unnest([count(*), count(*) FILTER ({FARE_COMPLIES_SQL} AND isfinite(fare)) / count(*),
                count(vendor_id) / count(*), count(DISTINCT pickup_zone)]) AS value
        FROM (SELECT false AS is_clean, * FROM raw_trips UNION ALL SELECT true, * FROM trips)
        WHERE dataset IN ('yellow', 'green') AND pickup_at IS NOT NULL
        GROUP BY is_clean, dataset, pickup_date)
SELECT dataset, run_date, metric, max(value) FILTER (NOT is_clean) AS raw_value,
    coalesce(max(value) FILTER (is_clean), if(metric LIKE '%count', 0, NULL)) AS clean_value
FROM measured GROUP BY dataset, run_date, metric"""


def refunds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily refunds, which cleaning clamps to zero, and total the fares they reverse."""
    return inputs.apply_to_feeds(spark, data_dir, METERED_FEEDS, audits.match_refunds)


REFUNDS_BY_DAY_SQL = f"""{TRIPS_CTE},
    balances AS (
        SELECT dataset, pickup_date, abs(fare_amount) AS fare,
            count(*) FILTER (fare_amount < 0) AS negative,
            least(negative, count(*) FILTER (fare_amount > 0)) AS pairs
        FROM raw_metered WHERE reason IS NULL
        GROUP BY dataset, pickup_date, VendorID, pickup_at, dropoff_at, PULocationID, DOLocationID,
            fare)
SELECT dataset, pickup_date, sum(negative)::BIGINT AS refunds,
    sum(pairs)::BIGINT AS matched_refunds,
    coalesce(sum(pairs * fare) FILTER (pairs > 0), 0) AS cancelled_fares
FROM balances WHERE negative > 0 GROUP BY ALL"""
