"""Daily job that cleans, snapshots, validates and loads a delivery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripwatch.operators.checks import DEFAULT_CHECKS, Ruleset, resolve_checks
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.evaluation import evaluate_ruleset
from tripwatch.sources.catalog import (
    validate_target_table,
    register_table,
    write_partitioned,
)
from tripwatch.sources.feeds import Feed, detect_dataset
from tripwatch.sources.files import cluster_by_day, scan_parquet, write_snapshot
from tripwatch.sources.results import DEFAULT_CONTEXT, Run, publish_run, read_run
from tripwatch.sources.warehouse import Warehouse

# Default processing date when the caller does not specify one.
DEFAULT_DAY = date(2024, 5, 1)


@dataclass(frozen=True)
class JobReport:
    """The detected feed, target table and published results of a completed run."""

    feed: Feed
    table_name: str
    results: DataFrame


def run_daily_job(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    day: date | None = None,
    *,
    table_name: str | None = None,
    checks: Ruleset = DEFAULT_CHECKS,
    context: str = DEFAULT_CONTEXT,
    before_load: Callable[[DataFrame], None] | None = None,
) -> JobReport:
    """Process the trips at ``path`` picked up on ``day``, or all trips if ``day`` is None.

    The job overwrites the feed's snapshot, the run's published results and the day partition, in
    that order, so an interrupted run can be safely retried. Without ``day``, it only appends rows
    missing from the table, so out-of-period pickups never overwrite another delivery. An unknown
    feed or a target table belonging to another feed is rejected before any write.

    The raw input is read and cleaned once; later steps read from the snapshot. Runs of the same
    feed share that snapshot and must not execute concurrently.

    Failed rules are reported but do not block the load. To block it, pass a ``before_load``
    callback that inspects the published results and raises an exception.
    """
    raw = scan_parquet(spark, path)
    feed = detect_dataset(raw)
    checks = resolve_checks(checks, feed)
    if not checks:
        raise ValueError("a run needs at least one check to publish")
    run = Run(feed.name, day, context)
    table_name = table_name or feed.table_name
    validate_target_table(spark, warehouse, feed, table_name)

    trips = write_snapshot(cluster_by_day(clean_trips(raw, day)), warehouse)
    publish_run(evaluate_ruleset(trips, checks), warehouse.results_path, run)
    results = read_run(spark, warehouse.results_path, run)
    if before_load:
        before_load(results)
    table = register_table(spark, warehouse, feed, table_name)
    write_partitioned(trips, table, day, clustered=True)
    return JobReport(feed, table_name, results)
