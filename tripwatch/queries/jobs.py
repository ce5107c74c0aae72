"""End-to-end batch jobs, each returning its stored output."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripwatch.functions.frames import derive, named_exprs, union_all
from tripwatch.operators.checks import (
    DEFAULT_CHECKS,
    VOLUME_RULE,
    ZONE_ANALYZER,
    Check,
    rule_row_count,
)
from tripwatch.operators.evaluation import FAILED, evaluate_by_day, evaluate_ruleset
from tripwatch.plans.alerts import refresh_run_alerts
from tripwatch.plans.backfill import backfill
from tripwatch.plans.daily import DEFAULT_DAY, run_daily_job
from tripwatch.plans.late import day_totals, merge_delivery, restate_results
from tripwatch.plans.loads import load_trips
from tripwatch.plans.monitor import monitor
from tripwatch.plans.stored_rulesets import feed_rulesets, store_feed_ruleset
from tripwatch.queries import inputs
from tripwatch.queries.shared_sql import (
    TRIPS_CTE,
    default_results_sql,
    trailing_statistics_sql,
)
from tripwatch.session import run_in_parallel
from tripwatch.sources.catalog import scan_table
from tripwatch.sources.feeds import FEEDS, FHV, FHVH, GREEN, YELLOW, Feed
from tripwatch.sources.files import scan_parquet
from tripwatch.sources.results import (
    DEFAULT_CONTEXT,
    LABEL_COLUMNS,
    Run,
    publish_results,
    publish_run,
    read_results,
)
from tripwatch.sources.rulesets import strict_ruleset
from tripwatch.sources.warehouse import Warehouse

_DAY_BEFORE = DEFAULT_DAY - timedelta(days=1)
_OUTAGE_DAY = date(2024, 5, 12)


def daily_job_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the yellow feed for the default day and return its published results."""
    return _run_default_day(spark, data_dir, YELLOW)


DAILY_JOB_YELLOW_SQL = TRIPS_CTE + default_results_sql(
    "SELECT 'yellow', DATE '2024-05-01'"
)


def daily_job_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the green feed for the default day and return its published results."""
    return _run_default_day(spark, data_dir, GREEN)


DAILY_JOB_GREEN_SQL = TRIPS_CTE + default_results_sql(
    "SELECT 'green', DATE '2024-05-01'"
)


def daily_job_fhvh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the high-volume feed, where the fare and vendor rules report errors."""
    return _run_default_day(spark, data_dir, FHVH)


DAILY_JOB_FHVH_SQL = TRIPS_CTE + default_results_sql("SELECT 'fhvh', DATE '2024-05-01'")


def daily_job_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the small-base feed, where the fare and vendor rules report errors."""
    return _run_default_day(spark, data_dir, FHV)


DAILY_JOB_FHV_SQL = TRIPS_CTE + default_results_sql("SELECT 'fhv', DATE '2024-05-01'")


def daily_job_empty_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the green job for a normal day, then an outage day, and return the outage results."""
    path = inputs.input_path(data_dir, GREEN)
    warehouse = Warehouse.scratch(spark)
    run_daily_job(spark, path, warehouse, _OUTAGE_DAY - timedelta(days=1))
    return run_daily_job(spark, path, warehouse, _OUTAGE_DAY).results.drop(
        *LABEL_COLUMNS
    )


DAILY_JOB_EMPTY_DAY_SQL = TRIPS_CTE + default_results_sql(
    "SELECT 'green', DATE '2024-05-12'"
)


def daily_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the table load, restart the job, then rerun to check idempotency.

    Returns row counts and fare totals per date for the snapshot, the table and the results store.
    """

    def simulate_failure(_results: DataFrame) -> None:
        raise InterruptedError("stopped before the table load")

    path = inputs.input_path(data_dir, YELLOW)
    warehouse = Warehouse.scratch(spark)
    run_daily_job(spark, path, warehouse, _DAY_BEFORE)
    with suppress(InterruptedError):
        run_daily_job(spark, path, warehouse, DEFAULT_DAY, before_load=simulate_failure)
    run_daily_job(spark, path, warehouse, DEFAULT_DAY)
    run_daily_job(spark, path, warehouse, DEFAULT_DAY)

    snapshot = scan_parquet(spark, warehouse.snapshot_path(YELLOW))
    table = scan_table(spark, warehouse.table(YELLOW.table_name))
    results = read_results(spark, warehouse.results_path)
    date_and_fare_exprs = ("make_date(year, month, day) AS run_date", "fare_amount")
    store_dfs = [
        snapshot.selectExpr("'snapshot' AS store", *date_and_fare_exprs),
        table.selectExpr("'table' AS store", *date_and_fare_exprs),
        results.selectExpr("'results' AS store", "run_date", "NULL AS fare_amount"),
    ]
    agg_exprs = named_exprs(row_count="count(*)", fare_total="sum(fare_amount)")
    return union_all(store_dfs).groupBy("store", "run_date").agg(*agg_exprs)


DAILY_JOB_RESTART_SQL = f"""{TRIPS_CTE},
    days AS (
        SELECT pickup_date AS run_date, count(*) AS row_count, sum(fare) AS fare_total
        FROM trips WHERE dataset = 'yellow' GROUP BY ALL)
SELECT 'snapshot' AS store, * FROM days WHERE run_date = '2024-05-01'
UNION ALL SELECT 'table', * FROM days WHERE run_date IN ('2024-04-30', '2024-05-01')
UNION ALL SELECT 'results', unnest([DATE '2024-04-30', DATE '2024-05-01']), 6, NULL"""


def full_load_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the yellow feed and return the loaded table."""
    return _run_all_days(spark, data_dir, YELLOW)


FULL_LOAD_YELLOW_SQL = f"{TRIPS_CTE} SELECT * FROM yellow"


def full_load_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the green feed and return the loaded table."""
    return _run_all_days(spark, data_dir, GREEN)


FULL_LOAD_GREEN_SQL = f"{TRIPS_CTE} SELECT * FROM green"


def full_load_fhvh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the high-volume feed and return the loaded table."""
    return _run_all_days(spark, data_dir, FHVH)


FULL_LOAD_FHVH_SQL = f"{TRIPS_CTE} SELECT * FROM fhvh"


def full_load_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the small-base feed and return the loaded table."""
    return _run_all_days(spark, data_dir, FHV)


FULL_LOAD_FHV_SQL = f"{TRIPS_CTE} SELECT * FROM fhv"


def full_load_text_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the late delivery, which has schema drift, and return the loaded table."""
    return _run_all_days(spark, data_dir, inputs.LATE_DELIVERY)


FULL_LOAD_TEXT_TIMES_SQL = f"{TRIPS_CTE} SELECT * FROM late"


def strict_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on all green trips with the strict ruleset and a separate context and table."""
    report = run_daily_job(
        spark,
        inputs.input_path(data_dir, GREEN),
        Warehouse.scratch(spark),
        table_name="green_audit",
        checks=strict_ruleset(),
        context="audit",
    )
    return report.results.drop("entry_no", "description", "reason")


STRICT_AUDIT_RUN_SQL = f"""{TRIPS_CTE}
SELECT 'audit' AS context, 'green' AS dataset, NULL::DATE AS run_date, checks.*
FROM (
    SELECT count(*) AS n, count(*) FILTER (fare_amount BETWEEN 1 AND 100) AS fares,
        count(DISTINCT PULocationID) AS zones FROM green),
LATERAL (VALUES
    ('rule', 'RowCountRule', 'row_count', NULL, n, if(n > 1000, 'Passed', 'Failed')),
    ('rule', 'FareAmountRule', 'range_compliance', 'fare_amount', fares / nullif(n, 0),
        if(fares = n, 'Passed', 'Failed')),
    ('analyzer', NULL, 'distinct_count', 'PULocationID', zones, NULL),
    ('analyzer', NULL, 'row_count', NULL, n, NULL)
) checks (kind, name, metric, column_name, value, outcome)"""


def job_with_feed_rulesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of each feed with its own stored ruleset and return the published results."""
    warehouse = Warehouse.scratch(spark)
    rulesets = inputs.read_raw(spark, data_dir, inputs.RULESETS)
    checks = feed_rulesets(spark, warehouse)

    def run_feed_job(feed: Feed) -> None:
        store_feed_ruleset(rulesets, warehouse, feed)
        run_daily_job(
            spark, inputs.input_path(data_dir, feed), warehouse, checks=checks
        )

    run_in_parallel(spark, run_feed_job, FEEDS)
    results = read_results(spark, warehouse.results_path)
    return results.select(
        "dataset", "kind", *LABEL_COLUMNS, "value", "outcome", "reason"
    )


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all four feeds, publishing one run per feed and date, and return the results."""
    warehouse = Warehouse.scratch(spark)
    backfill(inputs.read_raw_feeds(spark, data_dir), warehouse)
    return read_results(spark, warehouse.results_path).drop(*LABEL_COLUMNS)


BACKFILL_DAILY_RUNS_SQL = TRIPS_CTE + default_results_sql("SELECT * FROM calendar")


def alerts_from_published_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for a backfill, rerun two yellow days and return the refreshed alerts."""
    warehouse = Warehouse.scratch(spark)
    backfill(inputs.read_raw_feeds(spark, data_dir), warehouse)
    refresh_run_alerts(spark, warehouse)
    for day in (date(2024, 4, 20), DEFAULT_DAY):
        run_daily_job(
            spark, inputs.input_path(data_dir, inputs.LATE_DELIVERY), warehouse, day
        )
    return refresh_run_alerts(spark, warehouse, [YELLOW]).drop("column_name")


ALERTS_FROM_PUBLISHED_RUNS_SQL = f"""{TRIPS_CTE},
    reruns AS (
        SELECT run_date, count(tpep_pickup_datetime) AS n, count(DISTINCT PULocationID) AS zones,
            (n <= 100)::INT + (count(VendorID) < n)::INT
                + (count(*) FILTER (fare_amount <= 400000) < n)::INT AS failed_rules
        FROM (VALUES (DATE '2024-04-20'), (DATE '2024-05-01')) days (run_date)
        LEFT JOIN late ON tpep_pickup_datetime::DATE = run_date GROUP BY run_date),
    backfilled AS (
        SELECT *, (count(*) FILTER (outcome = 'Failed') OVER run)::INT AS failed_rules
        FROM ({default_results_sql("SELECT * FROM calendar")})
        WINDOW run AS (PARTITION BY dataset, run_date)),
    points AS (
        SELECT dataset, metric, run_date, value, failed_rules FROM backfilled
        WHERE kind = 'analyzer'
            AND NOT (dataset = 'yellow' AND run_date IN (SELECT run_date FROM reruns))
        UNION ALL SELECT 'yellow', 'row_count', run_date, n, failed_rules FROM reruns
        UNION ALL SELECT 'yellow', 'distinct_count', run_date, zones, failed_rules FROM reruns),
    judged AS (
        SELECT *, lag(value) OVER (PARTITION BY dataset, metric ORDER BY run_date) AS previous
        FROM ({trailing_statistics_sql("points", "dataset, metric")}))
SELECT 'default_context' AS context, dataset, metric, run_date, 'zscore' AS detector, value,
    expected, failed_rules
FROM judged WHERE is_anomaly
UNION ALL
SELECT 'default_context', dataset, metric, run_date, 'relative_change', value, previous,
    failed_rules
FROM judged WHERE abs(value - previous) > previous / 2"""


def monitor_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four feeds, record daily metrics and run z-score and relative change detectors."""
    return monitor(inputs.read_raw_feeds(spark, data_dir), Warehouse.scratch(spark))


MONITOR_FEEDS_SQL = f"""{TRIPS_CTE},
    history AS (
        SELECT *, lag(value) OVER (PARTITION BY dataset, metric ORDER BY run_date) AS previous
        FROM ({default_results_sql("SELECT * FROM calendar")}) WHERE kind = 'analyzer')
SELECT dataset, metric, run_date, value, expected, is_anomaly AS zscore_anomaly,
    coalesce(abs(value - previous) > previous / 2, false) AS change_anomaly
FROM ({trailing_statistics_sql("history", "dataset, metric")})"""


def publish_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish four runs, republish one with different checks and return the stored results."""
    results_path = Warehouse.scratch(spark).results_path

    def publish(feed: Feed, day: date, context: str, *checks: Check) -> None:
        results = evaluate_ruleset(
            inputs.read_clean(spark, data_dir, feed, day), checks
        )
        publish_run(results, results_path, Run(feed.name, day, context))

    runs = [
        (YELLOW, DEFAULT_DAY, DEFAULT_CONTEXT),
        (GREEN, DEFAULT_DAY, DEFAULT_CONTEXT),
        (YELLOW, DEFAULT_DAY, "audit"),
    ]
    run_in_parallel(spark, lambda run: publish(*run, VOLUME_RULE, ZONE_ANALYZER), runs)
    publish(YELLOW, _DAY_BEFORE, DEFAULT_CONTEXT, VOLUME_RULE, ZONE_ANALYZER)
    publish(YELLOW, DEFAULT_DAY, DEFAULT_CONTEXT, rule_row_count(">", 1000))
    return read_results(spark, results_path).drop(*LABEL_COLUMNS)


PUBLISH_QUALITY_RESULTS_SQL = f"""{TRIPS_CTE},
    runs (context, dataset, run_date, above) AS (VALUES
        ('default_context', 'yellow', DATE '2024-04-30', 100),
        ('default_context', 'yellow', DATE '2024-05-01', 1000),
        ('default_context', 'green', DATE '2024-05-01', 100),
        ('audit', 'yellow', DATE '2024-05-01', 100)),
    counted AS (
        SELECT runs.*, count(pickup_at) AS n, count(DISTINCT pickup_zone) AS zones
        FROM runs LEFT JOIN trips ON trips.dataset = runs.dataset AND pickup_date = run_date
        GROUP BY ALL)
SELECT context, dataset, run_date, 'rule' AS kind, 'row_count' AS metric, NULL AS column_name,
    n::DOUBLE AS value, if(n > above, 'Passed', 'Failed') AS outcome,
    if(n > above, NULL, 'row_count is ' || n || ', not > ' || above) AS reason
FROM counted
UNION ALL
SELECT context, dataset, run_date, 'analyzer', 'distinct_count', 'PULocationID', zones, NULL, NULL
FROM counted WHERE above = 100"""


def published_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the default check results for every day with green trips."""
    results_path = Warehouse.scratch(spark).results_path
    publish_results(
        evaluate_by_day([inputs.read_clean(spark, data_dir, GREEN)], DEFAULT_CHECKS),
        results_path,
    )
    return read_results(spark, results_path).drop(*LABEL_COLUMNS)


PUBLISHED_DAILY_RESULTS_SQL = TRIPS_CTE + default_results_sql(
    "SELECT * FROM active_days WHERE dataset = 'green'"
)


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow feed, upsert the late-arriving trips and reconcile daily row counts."""
    warehouse = Warehouse.scratch(spark)
    trips, late_trips = inputs.read_clean_feeds(
        spark, data_dir, (YELLOW, inputs.LATE_DELIVERY)
    )
    load_trips(trips, warehouse)
    changes = merge_delivery(late_trips, warehouse).drop("rows_after", "fare_total")
    partition_totals = day_totals(scan_table(spark, warehouse.table(YELLOW.table_name)))
    daily_totals = derive(partition_totals, pickup_date="make_date(year, month, day)")
    return daily_totals.join(changes, "pickup_date", "left").selectExpr(
        "pickup_date",
        "coalesce(rows_before, rows_after) AS rows_before",
        "coalesce(rows_removed, 0) AS rows_removed",
        "coalesce(rows_added, 0) AS rows_added",
        "rows_after",
        "fare_total",
    )


_SAME_TRIP_SQL = """late.VendorID IS NOT DISTINCT FROM yellow.VendorID
    AND late.tpep_pickup_datetime = yellow.tpep_pickup_datetime
    AND late.tpep_dropoff_datetime = yellow.tpep_dropoff_datetime
    AND late.PULocationID = yellow.PULocationID AND late.DOLocationID = yellow.DOLocationID"""

MERGE_LATE_TRIPS_SQL = f"""{TRIPS_CTE},
    fates AS (
        SELECT tpep_pickup_datetime, fare_amount,
            if(EXISTS (SELECT * FROM late WHERE {_SAME_TRIP_SQL}), 'removed', 'kept') AS fate
        FROM yellow
        UNION ALL
        SELECT tpep_pickup_datetime, fare_amount, 'added' FROM (SELECT DISTINCT * FROM late))
SELECT tpep_pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (fate != 'added') AS rows_before,
    count(*) FILTER (fate = 'removed') AS rows_removed,
    count(*) FILTER (fate = 'added') AS rows_added,
    count(*) FILTER (fate != 'removed') AS rows_after,
    sum(fare_amount) FILTER (fate != 'removed') AS fare_total
FROM fates GROUP BY ALL"""


def restate_metrics_after_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily yellow results, restate days with new late trips; return old and new values."""
    results_path = Warehouse.scratch(spark).results_path
    checks = (VOLUME_RULE, ZONE_ANALYZER)
    trips, late_trips = inputs.read_clean_feeds(
        spark, data_dir, (YELLOW, inputs.LATE_DELIVERY)
    )
    publish_results(evaluate_by_day([trips], checks), results_path)
    changes = restate_results(trips, late_trips, results_path, checks)

    def build_metric_expr(column: str, check: Check) -> str:
        return f"coalesce(bigint(max({column}) FILTER (WHERE metric = '{check.metric}')), 0)"

    agg_exprs = named_exprs(
        old_rows=build_metric_expr("old_value", VOLUME_RULE),
        new_rows=build_metric_expr("value", VOLUME_RULE),
        old_zones=build_metric_expr("old_value", ZONE_ANALYZER),
        new_zones=build_metric_expr("value", ZONE_ANALYZER),
        old_outcome=f"coalesce(max(old_outcome), '{FAILED}')",
        new_outcome="max(outcome)",
    )
    return changes.groupBy("run_date").agg(*agg_exprs)


RESTATE_METRICS_AFTER_LATE_TRIPS_SQL = f"""{TRIPS_CTE},
    together AS (
        SELECT tpep_pickup_datetime, PULocationID, false AS is_new FROM yellow
        UNION ALL SELECT tpep_pickup_datetime, PULocationID, true FROM late
        WHERE NOT EXISTS (SELECT * FROM yellow WHERE {_SAME_TRIP_SQL}))
SELECT tpep_pickup_datetime::DATE AS run_date,
    count(*) FILTER (NOT is_new) AS old_rows, count(*) AS new_rows,
    count(DISTINCT PULocationID) FILTER (NOT is_new) AS old_zones,
    count(DISTINCT PULocationID) AS new_zones,
    if(old_rows > 100, 'Passed', 'Failed') AS old_outcome,
    if(new_rows > 100, 'Passed', 'Failed') AS new_outcome
FROM together GROUP BY run_date HAVING bool_or(is_new)"""


def _run_default_day(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    path = inputs.input_path(data_dir, feed)
    report = run_daily_job(spark, path, Warehouse.scratch(spark), DEFAULT_DAY)
    return report.results.drop(*LABEL_COLUMNS)


def _run_all_days(spark: SparkSession, data_dir: str, source: Feed | str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    report = run_daily_job(spark, inputs.input_path(data_dir, source), warehouse)
    return scan_table(spark, warehouse.table(report.table_name))
