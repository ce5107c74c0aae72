"""Build daily metric time series from trips or from a log of published metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, named_exprs
from tripwatch.functions.numbers import is_finite
from tripwatch.functions.windows import date_ordered_window
from tripwatch.operators.checks import ANALYZER, DEFAULT_ANALYZERS, Check
from tripwatch.operators.evaluation import evaluate_by_day
from tripwatch.sources.results import DEFAULT_CONTEXT

SERIES_KEYS = ("context", "dataset", "metric", "column_name")
HISTORY_COLUMNS = ("context", "dataset", "run_date", "metric", "column_name", "value")
METRIC_LOG_SCHEMA = """entry_id BIGINT, context STRING, dataset STRING, run_date DATE,
    metric STRING, column_name STRING, value DOUBLE, published_at TIMESTAMP_NTZ"""


def build_metric_history(
    feeds: Iterable[DataFrame],
    analyzers: Sequence[Check] = DEFAULT_ANALYZERS,
    context: str = DEFAULT_CONTEXT,
) -> DataFrame:
    """Compute daily metrics over each clean feed's full date range, including empty days."""
    results = evaluate_by_day(feeds, analyzers, include_empty_days=True)
    return extract_metric_history(results.withColumn("context", F.lit(context)))


def compute_daily_metrics(feeds: Iterable[DataFrame]) -> DataFrame:
    """Compute the default ``build_metric_history`` metrics, only for dates that have trips."""
    results = evaluate_by_day(feeds, DEFAULT_ANALYZERS)
    return extract_metric_history(results.withColumn("context", F.lit(DEFAULT_CONTEXT)))


def fill_empty_days(counts_df: DataFrame) -> DataFrame:
    """Zero-fill missing dates between the first and last date of each count series."""
    days_to_next = F.datediff(
        F.lead("run_date").over(date_ordered_window(SERIES_KEYS)), "run_date"
    )
    return (
        counts_df.withColumn("days", days_to_next)
        .selectExpr("*", "explode(sequence(0, coalesce(days, 1) - 1)) AS later")
        .transform(
            derive,
            run_date="date_add(run_date, later)",
            value="IF(later = 0, value, 0)",
        )
        .select(*HISTORY_COLUMNS)
    )


def extract_metric_history(results: DataFrame) -> DataFrame:
    """Extract the metric time series from published results.

    Only analyzers are included; a rule on the same metric would give a series two values per day.
    """
    return results.filter(f"kind = '{ANALYZER}' AND run_date IS NOT NULL").select(
        *HISTORY_COLUMNS
    )


def get_latest_entries(metric_log: DataFrame) -> DataFrame:
    """Return the latest published entry per series and date, breaking ties by highest ``entry_id``.

    Deduplicating with an aggregation reduces heavily republished dates before the shuffle.
    """
    keys = (*SERIES_KEYS, "run_date")
    # Spark uses sort-based aggregation for structs; a leading hash avoids most string key comparisons.
    grouped_entries = metric_log.groupBy(F.xxhash64(*keys), *keys)
    latest_entries = grouped_entries.agg(
        *named_exprs(winner="max(struct(published_at, entry_id, value))")
    )
    return latest_entries.select(
        *keys, "winner.value", "winner.published_at", "winner.entry_id"
    )


def filter_valid_points(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and a finite value, as the anomaly detectors require."""
    valid_df = history.filter(f"run_date IS NOT NULL AND {is_finite('value')}")
    return valid_df.select(*SERIES_KEYS, "run_date", "value")


def get_metric_points(metric_log: DataFrame) -> DataFrame:
    """Return a log's current valid points. A correction to null or NaN removes the earlier value."""
    return filter_valid_points(get_latest_entries(metric_log))
