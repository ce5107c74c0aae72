"""Generate anomaly alerts from published run metrics, without reading trip data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import union_all
from tripwatch.operators.checks import ANALYZER
from tripwatch.operators.detectors import anomaly_relative_change, anomaly_zscore
from tripwatch.operators.evaluation import FAILED
from tripwatch.operators.history import HISTORY_COLUMNS, SERIES_KEYS
from tripwatch.sources.catalog import save_by_feed
from tripwatch.sources.feeds import FEEDS, Feed
from tripwatch.sources.results import RUN_KEYS, read_results
from tripwatch.sources.warehouse import Warehouse

ALERTS_TABLE = "run_alerts"
DETECTORS = {"zscore": anomaly_zscore, "relative_change": anomaly_relative_change}

_ALERT_COLUMNS = (
    *SERIES_KEYS,
    "run_date",
    "detector",
    "value",
    "expected",
    "failed_rules",
)


def refresh_run_alerts(
    spark: SparkSession, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Recompute alerts for ``feeds`` from published analyzer values and return all feeds' alerts.

    The ``run_alerts`` table has one row per anomalous point and ``detector`` that flagged it, with
    the run's ``failed_rules`` count. Republishing a run may update or remove alerts, including
    those for later dates. Dates without a run are excluded from the series.
    """
    results = read_results(spark, warehouse.results_path)
    failed_rules = F.count_if(F.col("outcome") == FAILED).over(
        Window.partitionBy(*RUN_KEYS)
    )
    points = (
        results.filter(F.col("dataset").isin([feed.name for feed in feeds]))
        .withColumn("failed_rules", failed_rules.cast("int"))
        .filter(f"kind = '{ANALYZER}' AND run_date IS NOT NULL AND value IS NOT NULL")
        .select(*HISTORY_COLUMNS, "failed_rules")
        .distinct()
    )
    scored = union_all(
        detect(points).withColumn("detector", F.lit(name))
        for name, detect in DETECTORS.items()
    )
    alerts = scored.filter("is_anomaly").select(*_ALERT_COLUMNS)
    return save_by_feed(alerts, warehouse, ALERTS_TABLE, feeds)
