"""Load raw feeds, update their metric history and flag anomalous days for review."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import union_all
from tripwatch.operators.cleaning import add_date_parts, clean_trips
from tripwatch.operators.detectors import anomaly_relative_change, anomaly_zscore
from tripwatch.operators.history import (
    HISTORY_COLUMNS,
    fill_empty_days,
    compute_daily_metrics,
)
from tripwatch.plans.loads import load_feeds
from tripwatch.session import run_in_parallel
from tripwatch.sources.catalog import save_by_feed, get_table_location
from tripwatch.sources.feeds import detect_dataset
from tripwatch.sources.files import (
    DAY_NUMBER,
    get_file_stats_by_day,
    get_last_modified,
    filter_by_days,
    scan_parquet,
)
from tripwatch.sources.warehouse import Warehouse

HISTORY_TABLE = "metric_history"
FLAGGED_TABLE = "flagged_days"


def record_history(tables: Iterable[DataFrame], warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return the daily metric history for the given feed tables.

    Only day partitions modified since a feed's last history update are read, regardless of which
    job wrote them. History for other feeds is preserved.
    """
    tables = list(tables)
    feeds = [detect_dataset(trips) for trips in tables]
    spark = tables[0].sparkSession
    metrics = union_all(
        run_in_parallel(
            spark, lambda trips: _get_daily_metrics(trips, warehouse), tables
        )
    )
    history = save_by_feed(fill_empty_days(metrics), warehouse, HISTORY_TABLE, feeds)
    return history.filter(F.col("dataset").isin([feed.name for feed in feeds]))


def monitor(raw_feeds: Sequence[DataFrame], warehouse: Warehouse) -> DataFrame:
    """Load raw feeds, record daily metrics and run the z-score and relative change detectors.

    Days flagged by either detector replace those feeds' rows in the ``flagged_days`` table.
    Returns every evaluated day with ``expected`` (the trailing mean), ``zscore_anomaly`` and
    ``change_anomaly``.
    """
    tables = load_feeds([clean_trips(raw) for raw in raw_feeds], warehouse)
    changes = anomaly_relative_change(record_history(tables, warehouse))
    scored = anomaly_zscore(
        changes.selectExpr(*HISTORY_COLUMNS, "is_anomaly AS change_anomaly")
    )
    results = scored.selectExpr(
        "dataset",
        "metric",
        "run_date",
        "value",
        "expected",
        "is_anomaly AS zscore_anomaly",
        "change_anomaly",
    )
    feeds = [detect_dataset(raw) for raw in raw_feeds]
    save_by_feed(
        results.filter("zscore_anomaly OR change_anomaly"),
        warehouse,
        FLAGGED_TABLE,
        feeds,
    )
    return results


def _get_daily_metrics(trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute daily metrics for changed partitions and reuse stored metrics for the rest."""
    spark = trips.sparkSession
    feed = detect_dataset(trips)
    history_path = f"{warehouse.table_path(HISTORY_TABLE)}/dataset={feed.name}"
    watermark = get_last_modified(spark, history_path)
    if watermark is None:
        return compute_daily_metrics([trips])
    file_stats = get_file_stats_by_day(
        spark, get_table_location(spark, warehouse.table(feed.table_name))
    )
    mtime_by_day = dict(file_stats.selectExpr(DAY_NUMBER, "written_at").collect())
    changed_days = {day for day, mtime in mtime_by_day.items() if mtime >= watermark}
    history = scan_parquet(spark, history_path).withColumn("dataset", F.lit(feed.name))
    unchanged = filter_by_days(
        add_date_parts(history, "run_date"), mtime_by_day.keys() - changed_days
    )
    return compute_daily_metrics([filter_by_days(trips, changed_days)]).union(
        unchanged.select(*HISTORY_COLUMNS)
    )
