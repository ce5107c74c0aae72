"""Stream a log of published metrics into history and anomaly alert tables.

Both tables are partitioned by day, and a batch rewrites only the affected partitions.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, join_null_safe, named_exprs, union_all
from tripwatch.operators.detectors import anomaly_zscore
from tripwatch.operators.history import (
    METRIC_LOG_SCHEMA,
    SERIES_KEYS,
    get_latest_entries,
    filter_valid_points,
)
from tripwatch.session import materialize, materialize_table
from tripwatch.sources.files import to_day_number, create_empty_df
from tripwatch.streaming.landing import Landing
from tripwatch.streaming.periods import DAYS, PeriodTable, read_periods

BASELINE_POINTS = 14

_POINT_KEYS = (*SERIES_KEYS, "run_date")
_POINT_SCHEMA = """context STRING, dataset STRING, metric STRING, column_name STRING,
    run_date DATE, value DOUBLE"""
_HISTORY_SCHEMA = f"{_POINT_SCHEMA}, published_at TIMESTAMP_NTZ, entry_id BIGINT"
_ALERT_SCHEMA = f"{_POINT_SCHEMA}, expected DOUBLE, score DOUBLE, standing BOOLEAN"


def track_history(spark: SparkSession, landing: Landing, output_path: str) -> None:
    """Upsert the log into a table holding the latest entry for each series and date."""
    history_table = _build_period_table(
        landing, output_path, "history", _HISTORY_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert(history_table, batch_df, batch_id)

    landing.run(
        landing.rows(spark, METRIC_LOG_SCHEMA).writeStream.foreachBatch(process_batch)
    )


def track_alerts(spark: SparkSession, landing: Landing, output_path: str) -> None:
    """Maintain history as in ``track_history``, and store points flagged by ``anomaly_zscore``.

    A late or corrected entry changes the baseline of subsequent points, so each series in a batch
    is rescored from its earliest changed date. An alert that no longer applies is retained with
    ``standing`` set to false.
    """
    history_table = _build_period_table(
        landing, output_path, "history", _HISTORY_SCHEMA
    )
    alerts_table = _build_period_table(landing, output_path, "alerts", _ALERT_SCHEMA)

    def upsert_alerts(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return join_null_safe(
            existing_df, changes_df, _POINT_KEYS, "left_anti"
        ).unionByName(changes_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert(history_table, batch_df, batch_id)
        alerts_table.merge(
            spark,
            batch_id,
            lambda: _compute_alert_changes(batch_df, history_table, alerts_table),
            upsert_alerts,
        )

    landing.run(
        landing.rows(spark, METRIC_LOG_SCHEMA).writeStream.foreachBatch(process_batch)
    )


def read_history(spark: SparkSession, output_path: str) -> DataFrame:
    return read_periods(spark, f"{output_path}/history", _HISTORY_SCHEMA)


def read_alerts(
    spark: SparkSession, output_path: str, standing: bool = True
) -> DataFrame:
    """Read active alerts, or retracted alerts if ``standing`` is false."""
    alerts_df = read_periods(spark, f"{output_path}/alerts", _ALERT_SCHEMA)
    return alerts_df.filter(F.col("standing") == standing).drop("standing")


def _build_period_table(
    landing: Landing, output_path: str, name: str, schema: str
) -> PeriodTable:
    return PeriodTable(
        f"{output_path}/{name}",
        landing.pending(name),
        schema,
        "run_date",
        DAYS,
        SERIES_KEYS,
    )


def _upsert(history_table: PeriodTable, batch_df: DataFrame, batch_id: int) -> None:
    def merge_latest(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return get_latest_entries(existing_df.unionByName(changes_df))

    history_table.merge(
        batch_df.sparkSession,
        batch_id,
        lambda: get_latest_entries(batch_df),
        merge_latest,
    )


def _compute_alert_changes(
    batch_df: DataFrame, history_table: PeriodTable, alerts_table: PeriodTable
) -> DataFrame:
    """Return the alerts that a batch creates, updates or retracts."""
    spark = batch_df.sparkSession
    affected_series = batch_df.filter("run_date IS NOT NULL").groupBy(*SERIES_KEYS)
    affected_series = materialize_table(
        affected_series.agg(*named_exprs(since="min(run_date)"))
    )
    [earliest_date] = affected_series.agg(F.min("since")).first()
    if earliest_date is None:
        return create_empty_df(spark, _ALERT_SCHEMA)

    first_day = to_day_number(earliest_date)
    scored_df = anomaly_zscore(
        _read_points_with_baseline(history_table, affected_series, first_day),
        BASELINE_POINTS,
    )
    existing_alerts_df = alerts_table.read(
        spark, [day for day in alerts_table.stored_periods(spark) if day >= first_day]
    )
    active_alerts_df = join_null_safe(
        existing_alerts_df.filter("standing"), affected_series, SERIES_KEYS, "inner"
    )
    alert_columns = (*_POINT_KEYS, "value", "expected", "score")
    current_df, previous_df = (
        df.filter("run_date >= since").select(*alert_columns)
        for df in (scored_df.filter("is_anomaly"), active_alerts_df)
    )
    combined_df = derive(current_df, standing="true").union(
        derive(previous_df, standing="false")
    )
    agg_exprs = named_exprs(
        latest="max(struct(standing, value, expected, score))",
        unchanged="count(*) = 2 AND min((value, expected, score)) = max((value, expected, score))",
    )
    return (
        combined_df.groupBy(*_POINT_KEYS)
        .agg(*agg_exprs)
        .filter("NOT unchanged")
        .select(*_POINT_KEYS, "latest.*")
    )


def _read_points_with_baseline(
    history_table: PeriodTable, affected_series: DataFrame, first_day: int
) -> DataFrame:
    """Read each affected series' points from its ``since`` date on, plus the preceding baseline.

    Baseline points can be arbitrarily old. The lookback expands to older partitions only while
    some series have too few baseline points, and only for those series.
    """
    spark = affected_series.sparkSession
    days = [day for day in history_table.stored_periods(spark) if day]
    point_dfs = []
    remaining_series = affected_series
    lookback = 2 * BASELINE_POINTS
    stop = len(days)
    context_filter = F.lit(True)
    while True:
        start = max(bisect_left(days, first_day) - lookback, 0)
        points_df = filter_valid_points(
            history_table.read(spark, days[start:stop]).filter(context_filter)
        )
        point_dfs.append(
            join_null_safe(points_df, remaining_series, SERIES_KEYS, "inner")
        )
        if start == 0:
            return union_all(point_dfs)
        point_dfs[-1] = materialize_table(point_dfs[-1])
        baseline_counts_df = (
            union_all(point_dfs)
            .filter("run_date < since")
            .groupBy(*SERIES_KEYS)
            .count()
        )
        complete_series = baseline_counts_df.filter(F.col("count") >= BASELINE_POINTS)
        remaining_series = materialize(
            join_null_safe(remaining_series, complete_series, SERIES_KEYS, "left_anti")
        )
        remaining_count, min_context, max_context = remaining_series.agg(
            F.count("*"), F.min("context"), F.max("context")
        ).first()
        if not remaining_count:
            return union_all(point_dfs)
        # Files are sorted by series, so this range filter skips Parquet pages for other fleets.
        context_filter = F.col("context").between(min_context, max_context) | F.isnull(
            "context"
        )
        lookback, stop = 8 * lookback, start
