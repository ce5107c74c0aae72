"""Queries that evaluate data quality rules, analyzers and rulesets, and diagnose failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwatch.operators import checks, diagnostics
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.evaluation import evaluate_by_day, evaluate_ruleset
from tripwatch.operators.trips import common_columns
from tripwatch.plans.stored_rulesets import evaluate_json_ruleset, evaluate_rulesets
from tripwatch.queries import inputs
from tripwatch.queries.shared_sql import (
    FARE_COMPLIES_SQL,
    TRIPS_CTE,
    default_results_sql,
)
from tripwatch.sources.feeds import FOR_HIRE_FEEDS, METERED_FEEDS, YELLOW
from tripwatch.sources.rulesets import save_ruleset, strict_ruleset
from tripwatch.sources.warehouse import Warehouse

_REPORTED = ("kind", "name", "metric", "column_name", "value", "outcome", "reason")
_DAILY_RESULTS_SQL = f"""{TRIPS_CTE}
SELECT * EXCLUDE (context) FROM ({default_results_sql("SELECT * FROM active_days")})"""


def fare_rule_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all fares are within the default range, per feed and day."""
    return _check_daily(spark, data_dir, checks.FARE_RULE)


FARE_RULE_BY_DAY_SQL = f"{_DAILY_RESULTS_SQL} WHERE metric = 'range_compliance'"


def volume_rule_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the row count exceeds its threshold, per feed and day."""
    return _check_daily(spark, data_dir, checks.VOLUME_RULE)


VOLUME_RULE_BY_DAY_SQL = (
    f"{_DAILY_RESULTS_SQL} WHERE metric = 'row_count' AND kind = 'rule'"
)


def width_rule_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the column count exceeds its threshold, per feed and day."""
    return _check_daily(spark, data_dir, checks.COLUMN_COUNT_RULE)


WIDTH_RULE_BY_DAY_SQL = f"{_DAILY_RESULTS_SQL} WHERE metric = 'column_count'"


def vendor_rule_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every trip has a non-null vendor ID, per feed and day."""
    return _check_daily(spark, data_dir, checks.VENDOR_RULE)


VENDOR_RULE_BY_DAY_SQL = f"{_DAILY_RESULTS_SQL} WHERE metric = 'completeness'"


def zone_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct pickup zones per feed and day."""
    return _check_daily(spark, data_dir, checks.ZONE_ANALYZER)


ZONE_COUNTS_BY_DAY_SQL = f"{_DAILY_RESULTS_SQL} WHERE metric = 'distinct_count'"


def trip_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per feed and day, adding a reason when the advisory threshold is not met."""
    return _check_daily(spark, data_dir, checks.VOLUME_ANALYZER)


TRIP_COUNTS_BY_DAY_SQL = (
    f"{_DAILY_RESULTS_SQL} WHERE metric = 'row_count' AND kind = 'analyzer'"
)


def default_ruleset_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default rules and analyzers on all clean yellow trips in a single scan."""
    results = evaluate_ruleset(
        inputs.read_clean(spark, data_dir, YELLOW), checks.DEFAULT_CHECKS
    )
    return results.select("kind", "metric", "column_name", "value", "outcome")


DEFAULT_RULESET_OVERALL_SQL = f"""{TRIPS_CTE}
SELECT checks.* FROM (
    SELECT count(*) AS n, count(*) FILTER ({FARE_COMPLIES_SQL}) AS fares, count(vendor_id) AS vendors,
        count(DISTINCT pickup_zone) AS zones FROM trips WHERE dataset = 'yellow'),
LATERAL (VALUES
    ('rule', 'range_compliance', 'fare_amount', fares / nullif(n, 0),
        if(fares = n, 'Passed', 'Failed')),
    ('rule', 'completeness', 'VendorID', vendors / nullif(n, 0),
        if(vendors = n, 'Passed', 'Failed')),
    ('rule', 'row_count', NULL, n, if(n > 100, 'Passed', 'Failed')),
    ('rule', 'column_count', NULL, 23, 'Passed'),
    ('analyzer', 'distinct_count', 'PULocationID', zones, NULL),
    ('analyzer', 'row_count', NULL, n, NULL)
) checks (kind, metric, column_name, value, outcome)"""


def json_ruleset_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the strict ruleset to shared storage and evaluate it on all clean yellow trips."""
    path = save_ruleset(spark, strict_ruleset(), Warehouse.scratch(spark), "strict")
    results = evaluate_json_ruleset(inputs.read_clean(spark, data_dir, YELLOW), path)
    return results.select(*_REPORTED)


_STRICT_TALLIES_SQL = """count(*) AS n, count(*) FILTER (fare_amount BETWEEN 1 AND 100) AS fares,
    count(DISTINCT PULocationID) AS zones,
    if(n > 1000, NULL, 'row_count is ' || n || ', not > 1000') AS shortfall"""
_STRICT_RESULTS_SQL = """LATERAL (VALUES
    ('rule', 'RowCountRule', 'row_count', NULL, n, if(n > 1000, 'Passed', 'Failed'), shortfall),
    ('rule', 'FareAmountRule', 'range_compliance', 'fare_amount', fares / nullif(n, 0),
        if(fares = n, 'Passed', 'Failed'),
        if(fares = n, NULL, (n - fares) || ' of ' || n || ' rows do not comply')),
    ('analyzer', NULL, 'distinct_count', 'PULocationID', zones, NULL, NULL),
    ('analyzer', NULL, 'row_count', NULL, n, NULL, shortfall)
) checks (kind, name, metric, column_name, value, outcome, reason)"""

JSON_RULESET_OVERALL_SQL = f"""{TRIPS_CTE}
SELECT checks.* FROM (SELECT {_STRICT_TALLIES_SQL} FROM yellow), {_STRICT_RESULTS_SQL}"""


def json_ruleset_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the strict JSON ruleset on each day of clean yellow trips."""
    results = evaluate_by_day(
        [inputs.read_clean(spark, data_dir, YELLOW)], strict_ruleset()
    )
    return results.select("run_date", *_REPORTED)


JSON_RULESET_BY_DAY_SQL = f"""{TRIPS_CTE}
SELECT run_date, checks.*
FROM (
    SELECT tpep_pickup_datetime::DATE AS run_date, {_STRICT_TALLIES_SQL}
    FROM yellow GROUP BY run_date),
{_STRICT_RESULTS_SQL}"""


def evaluate_stored_rulesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored ruleset and evaluate it on its clean feed, reporting invalid checks."""
    rulesets = inputs.read_raw(spark, data_dir, inputs.RULESETS)
    return evaluate_rulesets(rulesets, inputs.read_clean_feeds(spark, data_dir))


def fare_range_bounds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inclusive and exclusive fare rule bounds, since cleaning sets some fares to 0."""
    feed_dfs = inputs.read_clean_feeds(spark, data_dir, METERED_FEEDS)
    return diagnostics.compare_bounds(feed_dfs, checks.FARE_RULE)


FARE_RANGE_BOUNDS_BY_DAY_SQL = f"""{TRIPS_CTE}
SELECT dataset, pickup_date AS run_date, inclusive, count(*) AS row_count,
    count(*) FILTER (
        fare_amount > 0 AND fare_amount < 400000
        OR fare_amount = 0 AND inclusive IN ('both', 'left')
        OR fare_amount = 400000 AND inclusive IN ('both', 'right')) AS compliant_rows,
    compliant_rows / row_count AS value,
    if(compliant_rows = row_count, 'Passed', 'Failed') AS outcome
FROM (SELECT *, unnest(['both', 'left', 'right', 'neither']) AS inclusive FROM metered)
GROUP BY dataset, pickup_date, inclusive"""


def for_hire_rules_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate feed-specific rules on both for-hire feeds, per day."""
    results = evaluate_by_day(
        inputs.read_clean_feeds(spark, data_dir, FOR_HIRE_FEEDS),
        lambda feed: [
            rule
            for rule in checks.RULES_BY_FEED[feed]
            if rule != checks.COLUMN_COUNT_RULE
        ],
    )
    dated_results = results.filter("run_date IS NOT NULL")
    return dated_results.select(
        "dataset", "run_date", "metric", "column_name", "value", "outcome"
    )


FOR_HIRE_RULES_BY_DAY_SQL = f"""{TRIPS_CTE}
SELECT dataset, run_date, metric, column_name, value, if(passes, 'Passed', 'Failed') AS outcome
FROM (
    SELECT dataset, pickup_date AS run_date, count(*) AS n, count(base) AS bases,
        count(*) FILTER ({FARE_COMPLIES_SQL} AND isfinite(fare)) AS fares
    FROM trips WHERE dataset IN ('fhvh', 'fhv') AND pickup_at IS NOT NULL GROUP BY ALL),
LATERAL (VALUES
    ('row_count', NULL, n, n > 100),
    ('completeness', 'dispatching_base_num', bases / n, bases = n),
    ('range_compliance', 'base_passenger_fare', fares / n, fares = n)
) checks (metric, column_name, value, passes)
WHERE dataset = 'fhvh' OR metric != 'range_compliance'"""


def quality_by_zone_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default rules on yellow trips per pickup zone and day to locate bad records."""
    return diagnostics.build_zone_scorecard(inputs.read_clean(spark, data_dir, YELLOW))


QUALITY_BY_ZONE_AND_DAY_SQL = f"""{TRIPS_CTE}
SELECT pickup_date AS run_date, pickup_zone, count(*) AS row_count,
    avg(({FARE_COMPLIES_SQL})::INT) AS fare_compliance,
    count(vendor_id) / count(*) AS vendor_completeness,
    (fare_compliance < 1)::INT + (vendor_completeness < 1)::INT + (row_count <= 100)::INT
        AS failed_rules
FROM trips WHERE dataset = 'yellow' GROUP BY pickup_date, pickup_zone"""


def rule_failing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean metered trips that fail at least one rule, with a failure flag per rule."""
    rules = {
        "fails_fare_range": checks.FARE_RULE,
        "fails_strict_fare_range": checks.STRICT_FARE_RULE,
        "fails_vendor": checks.VENDOR_RULE,
    }

    def find_failing_trips(raw_df: DataFrame) -> DataFrame:
        failing_df = diagnostics.find_failing_rows(clean_trips(raw_df), rules)
        return common_columns(failing_df, **{flag: flag for flag in rules})

    return inputs.apply_to_feeds(
        spark, data_dir, METERED_FEEDS, find_failing_trips
    ).selectExpr(
        "dataset",
        "vendor_id",
        "pickup_at",
        "dropoff_at",
        "pickup_zone",
        "dropoff_zone",
        "fare AS fare_amount",
        *rules,
    )


RULE_FAILING_TRIPS_SQL = f"""{TRIPS_CTE}
SELECT dataset, vendor_id, pickup_at, dropoff_at, pickup_zone, dropoff_zone, fare AS fare_amount,
    fare > 400000 AS fails_fare_range, fare < 1 OR fare > 100 AS fails_strict_fare_range,
    vendor_id IS NULL AS fails_vendor
FROM trips WHERE dataset IN ('yellow', 'green') AND (fails_strict_fare_range OR fails_vendor)"""


def rule_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a metered feed failed a default rule."""
    feed_dfs = inputs.read_clean_feeds(spark, data_dir, METERED_FEEDS)
    rules = (checks.FARE_RULE, checks.VENDOR_RULE, checks.VOLUME_RULE)
    return diagnostics.find_failure_streaks(
        evaluate_by_day(feed_dfs, rules, include_empty_days=True)
    )


RULE_FAILURE_STREAKS_SQL = f"""{TRIPS_CTE},
    verdicts AS (
        SELECT *, max(run_date) OVER (PARTITION BY dataset) AS latest_date,
            max(if(metric = 'row_count', value, 0)) OVER (PARTITION BY dataset, run_date) AS n,
            count(*) FILTER (outcome = 'Passed')
                OVER (PARTITION BY dataset, metric ORDER BY run_date) AS passes_so_far
        FROM ({default_results_sql("SELECT * FROM calendar WHERE dataset IN ('yellow', 'green')")})
        WHERE kind = 'rule')
SELECT dataset, metric, min(run_date) AS first_date, max(run_date) AS last_date,
    count(*)::INT AS days, sum(n)::BIGINT AS trips, max(run_date) = max(latest_date) AS ongoing
FROM verdicts WHERE outcome = 'Failed' GROUP BY dataset, metric, passes_so_far"""


def _check_daily(spark: SparkSession, data_dir: str, check: checks.Check) -> DataFrame:
    results = evaluate_by_day(inputs.read_clean_feeds(spark, data_dir), [check])
    dated_results = results.filter("run_date IS NOT NULL")
    return dated_results.select("dataset", "run_date", *_REPORTED).drop("name")
