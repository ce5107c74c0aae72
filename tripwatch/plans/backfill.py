"""Backfill multiple days in a single pass instead of running the daily job for each."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tripwatch.operators.checks import DEFAULT_CHECKS, Ruleset
from tripwatch.operators.cleaning import clean_trips
from tripwatch.operators.evaluation import evaluate_by_day
from tripwatch.plans.loads import load_feeds
from tripwatch.sources.files import filter_by_day_range
from tripwatch.sources.results import DEFAULT_CONTEXT, publish_results
from tripwatch.sources.warehouse import Warehouse


def backfill(
    raw_feeds: Sequence[DataFrame],
    warehouse: Warehouse,
    date_range: tuple[date, date] | None = None,
    checks: Ruleset = DEFAULT_CHECKS,
    context: str = DEFAULT_CONTEXT,
) -> None:
    """Load raw feeds, then publish a run for every date from each table's first to its last.

    Checks run against the tables after the load, and dates without trips are published as empty
    runs. Without ``date_range``, the load is append-only. With an inclusive ``(start, end)`` range,
    day partitions in the range that have input trips are overwritten, and results are published
    for exactly that range.
    """
    if date_range and date_range[0] > date_range[1]:
        raise ValueError("a span cannot end before it starts")

    def filter_to_range(trips: DataFrame) -> DataFrame:
        return filter_by_day_range(trips, *date_range) if date_range else trips

    cleaned_feeds = [filter_to_range(clean_trips(raw)) for raw in raw_feeds]
    tables = load_feeds(cleaned_feeds, warehouse, replace=date_range is not None)
    results = evaluate_by_day(
        map(filter_to_range, tables), checks, include_empty_days=True, span=date_range
    )
    publish_results(results, warehouse.results_path, context)
