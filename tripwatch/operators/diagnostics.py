"""Diagnose rule failures: failing rows, affected zones and failure streaks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import add_up, derive, named_exprs
from tripwatch.functions.windows import date_island_id
from tripwatch.operators.checks import (
    FARE_RULE,
    BOUND_COMPARATORS,
    VENDOR_RULE,
    VOLUME_RULE,
    Check,
)
from tripwatch.operators.evaluation import FAILED, evaluate_by_day
from tripwatch.operators.trips import with_feed_and_date

ZONE_DAY_KEYS = ("run_date", "pickup_zone")
ZONE_COUNT_COLUMNS = ("row_count", "complying_fares", "known_vendors")


def find_failing_rows(df: DataFrame, rules: Mapping[str, Check]) -> DataFrame:
    """Return rows that violate at least one rule, with a flag column for each key in ``rules``."""
    flagged_df = derive(
        df, **{flag: f"NOT {rule.row_condition()}" for flag, rule in rules.items()}
    )
    return flagged_df.filter(" OR ".join(rules))


def find_failure_streaks(results: DataFrame) -> DataFrame:
    """Return the streaks of consecutive failure dates for each dataset and rule.

    ``results`` comes from ``evaluate_by_day``. A streak is ``ongoing`` if it includes the dataset's
    latest evaluated date.
    """
    rule_keys = ("dataset", "check_no", "metric")
    failures = results.withColumn(
        "latest_date", F.max("run_date").over(Window.partitionBy("dataset"))
    ).filter(f"outcome = '{FAILED}' AND run_date IS NOT NULL")
    agg_exprs = named_exprs(
        first_date="min(run_date)",
        last_date="max(run_date)",
        days="int(count(*))",
        trips="sum(row_count)",
        ongoing="bool_or(run_date = latest_date)",
    )
    streaks = failures.withColumn("streak", date_island_id(rule_keys)).groupBy(
        *rule_keys, "streak"
    )
    return streaks.agg(*agg_exprs).drop("check_no", "streak")


def compare_bounds(feeds: Iterable[DataFrame], rule: Check) -> DataFrame:
    """Evaluate a range rule per day with all four combinations of inclusive and exclusive bounds."""
    variants = [
        replace(rule, name=inclusive, bounds=replace(rule.bounds, inclusive=inclusive))
        for inclusive in BOUND_COMPARATORS
    ]
    results = evaluate_by_day(feeds, variants).filter("run_date IS NOT NULL")
    return results.selectExpr(
        "dataset",
        "run_date",
        "name AS inclusive",
        "row_count",
        "tally AS compliant_rows",
        "value",
        "outcome",
    )


def build_zone_indicators(trips: DataFrame) -> DataFrame:
    """Map each clean metered trip to its date, pickup zone and 0/1 ``ZONE_COUNT_COLUMNS`` values."""
    return with_feed_and_date(trips).selectExpr(
        "run_date",
        "PULocationID AS pickup_zone",
        "1L AS row_count",
        f"bigint({FARE_RULE.row_condition()}) AS complying_fares",
        f"bigint({VENDOR_RULE.row_condition()}) AS known_vendors",
    )


def build_zone_scorecard(trips: DataFrame) -> DataFrame:
    """Evaluate the fare, vendor and volume rules per pickup date and zone."""
    return _build_scorecard(
        add_up(build_zone_indicators(trips), ZONE_DAY_KEYS, ZONE_COUNT_COLUMNS),
        ZONE_DAY_KEYS,
    )


def build_daily_scorecard(zone_counts: DataFrame) -> DataFrame:
    """Evaluate the scorecard rules per date, given one ``ZONE_COUNT_COLUMNS`` row per date and zone."""
    daily_counts = add_up(
        derive(zone_counts, pickup_zones="1L"),
        ["run_date"],
        (*ZONE_COUNT_COLUMNS, "pickup_zones"),
    )
    return _build_scorecard(daily_counts, ("run_date", "pickup_zones")).selectExpr(
        "run_date",
        "row_count",
        "fare_compliance",
        "vendor_completeness",
        "pickup_zones",
        "failed_rules = 0 AS passed",
    )


def _build_scorecard(
    counts_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    return counts_df.selectExpr(
        *passthrough_columns,
        "row_count",
        "complying_fares / row_count AS fare_compliance",
        "known_vendors / row_count AS vendor_completeness",
        f"""int(complying_fares < row_count) + int(known_vendors < row_count)
            + int(NOT row_count {VOLUME_RULE.threshold}) AS failed_rules""",
    )
