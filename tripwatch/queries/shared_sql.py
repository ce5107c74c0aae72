"""DuckDB CTEs and SQL fragments shared by the query modules."""

from __future__ import annotations

FARE_COMPLIES_SQL = "fare BETWEEN 0 AND 400000"
AMOUNT_COLUMNS = (
    """passenger_count trip_distance fare_amount extra mta_tax tip_amount tolls_amount
    improvement_surcharge total_amount congestion_surcharge""".split()
)
FILL_CODES_SQL = """coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
    coalesce(PULocationID, 0)::INT AS PULocationID, coalesce(DOLocationID, 0)::INT AS DOLocationID,
    coalesce(payment_type, 1)::INT AS payment_type"""


def fill_numeric_sql(amount_cols: list[str]) -> str:
    fill_exprs = [
        f"coalesce(nullif({name}::DOUBLE, 'NaN'), 0) AS {name}" for name in amount_cols
    ]
    return ", ".join([*fill_exprs, "coalesce(RatecodeID, 1)::INT AS RatecodeID"])


def date_parts_sql(ts_col: str) -> str:
    return f"year({ts_col})::INT AS year, month({ts_col})::INT AS month, day({ts_col})::INT AS day"


def trailing_statistics_sql(source: str, series_keys: str) -> str:
    """Build SQL for trailing z-scores; mean and stddev are null with under 7 baseline points."""
    return f"""
    SELECT *, coalesce(abs(value - expected) > 3 * spread + 1e-9, false) AS is_anomaly,
        (value - expected) / nullif(spread, 0) AS score
    FROM (
        SELECT *, if(count(*) OVER past >= 7, avg(value) OVER past, NULL) AS expected,
            CASE WHEN count(*) OVER past < 7 THEN NULL
                 WHEN min(value) OVER past = max(value) OVER past THEN 0
                 ELSE stddev_samp(value) OVER past END AS spread
        FROM {source}
        WINDOW past AS (
            PARTITION BY {series_keys} ORDER BY run_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))"""


def default_results_sql(runs_sql: str) -> str:
    """Build SQL evaluating the default checks per ``dataset`` and ``run_date`` in ``runs_sql``."""
    return f"""
    SELECT 'default_context' AS context, dataset, run_date, kind, metric, column_name,
        if(metered OR complying IS NULL, amount, NULL)::DOUBLE AS value,
        CASE WHEN kind = 'analyzer' THEN NULL
             WHEN complying IS NOT NULL AND NOT metered THEN 'Error'
             WHEN coalesce(complying = n, amount > above) THEN 'Passed' ELSE 'Failed'
        END AS outcome,
        CASE WHEN complying IS NOT NULL AND NOT metered THEN 'there is no column ' || column_name
             WHEN complying < n THEN (n - complying) || ' of ' || n || ' rows do not comply'
             WHEN amount <= above THEN metric || ' is ' || amount::BIGINT || ', not > ' || above
        END AS reason
    FROM (
        SELECT runs.dataset, run_date, runs.dataset IN ('yellow', 'green') AS metered,
            CASE runs.dataset WHEN 'yellow' THEN 23 WHEN 'green' THEN 24 WHEN 'fhvh' THEN 27
                ELSE 10 END AS width,
            count(trips.dataset) AS n, count(*) FILTER ({FARE_COMPLIES_SQL}) AS fares,
            count(vendor_id) AS vendors, count(DISTINCT pickup_zone) AS zones
        FROM ({runs_sql}) runs (dataset, run_date)
        LEFT JOIN trips
            ON trips.dataset = runs.dataset AND pickup_date IS NOT DISTINCT FROM run_date
        GROUP BY ALL),
    LATERAL (VALUES
        ('rule', 'range_compliance', 'fare_amount', fares / nullif(n, 0), fares, NULL),
        ('rule', 'completeness', 'VendorID', vendors / nullif(n, 0), vendors, NULL),
        ('rule', 'row_count', NULL, n, NULL, 100),
        ('rule', 'column_count', NULL, width, NULL, 5),
        ('analyzer', 'distinct_count', 'PULocationID', zones, NULL, NULL),
        ('analyzer', 'row_count', NULL, n, NULL, 1000)
    ) checks (kind, metric, column_name, amount, complying, above)"""


def _clean_metered_sql(source: str, prefix: str, amount_cols: list[str]) -> str:
    pickup = f"{prefix}_pickup_datetime"
    dropoff = f"{prefix}_dropoff_datetime"
    return f"""
    SELECT * REPLACE (
            greatest(fare_amount, 0) AS fare_amount, greatest(total_amount, 0) AS total_amount),
        date_diff('second', {pickup}, {dropoff}) / 60 AS trip_duration, {date_parts_sql(pickup)}
    FROM (SELECT * REPLACE ({fill_numeric_sql(amount_cols)}, {FILL_CODES_SQL}) FROM {source})
    WHERE fare_amount <= 500000 AND date_diff('second', {pickup}, {dropoff}) > 0"""


def _parse_timestamp_sql(name: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    is_valid = f"regexp_full_match(trim({name}, ' '), '{pattern}') AND trim({name}) NOT LIKE '0000%'"
    return f"if({is_valid}, try_cast(trim({name}) AS TIMESTAMP), NULL) AS {name}"


def _common_trips_sql(yellow: str, green: str, fhvh: str, fhv: str) -> str:
    return f"""
    SELECT dataset, pickup_at::DATE AS pickup_date, * EXCLUDE (dataset) FROM (
        SELECT 'yellow' AS dataset, tpep_pickup_datetime AS pickup_at,
            tpep_dropoff_datetime AS dropoff_at, PULocationID AS pickup_zone,
            DOLocationID AS dropoff_zone, VendorID AS vendor_id, NULL::VARCHAR AS base,
            trip_distance AS miles, fare_amount AS fare FROM {yellow}
        UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID,
            DOLocationID, VendorID, NULL, trip_distance, fare_amount FROM {green}
        UNION ALL SELECT 'fhvh', pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
            NULL, dispatching_base_num, trip_miles, base_passenger_fare FROM {fhvh}
        UNION ALL SELECT 'fhv', pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID,
            NULL, dispatching_base_num, NULL, NULL FROM {fhv})"""


def _metered_trips_sql(yellow: str, green: str) -> str:
    return f"""
    SELECT *, pickup_at::DATE AS pickup_date FROM (
        SELECT 'yellow' AS dataset, * RENAME (
            tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at) FROM {yellow}
        UNION ALL BY NAME SELECT 'green' AS dataset, * RENAME (
            lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at) FROM {green})"""


def drop_reason_sql(pickup: str, dropoff: str) -> str:
    return f"""CASE WHEN nullif(fare_amount, 'NaN') > 500000 THEN 'fare_too_high'
        WHEN {pickup} IS NULL OR {dropoff} IS NULL THEN 'missing_time'
        WHEN date_diff('second', {pickup}, {dropoff}) < 1 THEN 'bad_duration' END"""


# One CTE per clean feed, plus unions of the feeds before and after cleaning.
TRIPS_CTE = f"""WITH RECURSIVE
    yellow AS ({_clean_metered_sql("yellow_trips", "tpep", [*AMOUNT_COLUMNS, "Airport_fee"])}),
    green AS ({_clean_metered_sql("green_trips", "lpep", AMOUNT_COLUMNS)}),
    fhvh AS (SELECT *, {date_parts_sql("pickup_datetime")} FROM fhvh_trips),
    fhv AS (SELECT *, {date_parts_sql("pickup_datetime")} FROM fhv_trips),
    raw_late AS (
        SELECT * REPLACE (
            {_parse_timestamp_sql("tpep_pickup_datetime")}, {_parse_timestamp_sql("tpep_dropoff_datetime")})
        FROM yellow_late_trips),
    late AS (
        SELECT * EXCLUDE (booking_fee, year, month, day) REPLACE (VendorID::INT AS VendorID),
            booking_fee, year, month, day
        FROM ({_clean_metered_sql("raw_late", "tpep", [*AMOUNT_COLUMNS, "Airport_fee"])})),
    trips AS ({_common_trips_sql("yellow", "green", "fhvh", "fhv")}),
    raw_trips AS ({_common_trips_sql("yellow_trips", "green_trips", "fhvh_trips", "fhv_trips")}),
    metered AS ({_metered_trips_sql("yellow", "green")}),
    raw_metered AS (
        SELECT *, {drop_reason_sql("pickup_at", "dropoff_at")} AS reason
        FROM ({_metered_trips_sql("yellow_trips", "green_trips")})),
    active_days AS (
        SELECT DISTINCT dataset, pickup_date AS run_date FROM trips WHERE pickup_at IS NOT NULL),
    calendar AS (
        SELECT dataset,
            unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
        FROM active_days GROUP BY dataset)"""

SERIES_SQL = "context, dataset, metric, column_name"

# Keep the latest log entry per series and date, filter to dated finite values, and add z-scores.
POINTS_CTE = f"""WITH RECURSIVE
    entries AS (
        SELECT {SERIES_SQL}, run_date, value, published_at, entry_id FROM published_metrics
        QUALIFY row_number() OVER (
            PARTITION BY {SERIES_SQL}, run_date ORDER BY published_at DESC, entry_id DESC) = 1),
    points AS (
        SELECT {SERIES_SQL}, run_date, value FROM entries
        WHERE run_date IS NOT NULL AND isfinite(value)),
    scored AS ({trailing_statistics_sql("points", SERIES_SQL)})"""
