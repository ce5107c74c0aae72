"""Queries for daily metric time series, anomaly detection and missed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwatch.operators import detectors, gaps, history, sequential
from tripwatch.plans.monitor import HISTORY_TABLE
from tripwatch.queries import inputs
from tripwatch.queries.shared_sql import (
    SERIES_SQL,
    POINTS_CTE,
    TRIPS_CTE,
    default_results_sql,
)
from tripwatch.sources.catalog import save_table
from tripwatch.sources.warehouse import Warehouse


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both analyzer metrics per feed and day, filling days without trips with zeros."""
    history_df = history.build_metric_history(inputs.read_clean_feeds(spark, data_dir))
    return save_table(history_df, Warehouse.scratch(spark), HISTORY_TABLE)


METRIC_HISTORY_SQL = f"""{TRIPS_CTE}
SELECT context, dataset, run_date, metric, column_name, value
FROM ({default_results_sql("SELECT * FROM calendar")}) WHERE kind = 'analyzer'"""


def anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag published values more than three standard deviations from their trailing mean."""
    return detectors.anomaly_zscore(inputs.read_published_points(spark, data_dir))


ANOMALY_ZSCORE_SQL = f"""{POINTS_CTE}
SELECT {SERIES_SQL}, run_date, value, expected, expected - 3 * spread AS lower,
    expected + 3 * spread AS upper, score, is_anomaly
FROM scored"""


def anomaly_relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag published values that differ from the previous value by more than 50%."""
    return detectors.anomaly_relative_change(
        inputs.read_published_points(spark, data_dir)
    )


ANOMALY_RELATIVE_CHANGE_SQL = f"""{POINTS_CTE}
SELECT *, expected - abs(expected) / 2 AS lower, expected + abs(expected) / 2 AS upper,
    (value - expected) / nullif(abs(expected), 0) AS score,
    coalesce(abs(value - expected) > abs(expected) / 2, false) AS is_anomaly
FROM (
    SELECT *, lag(value) OVER (PARTITION BY {SERIES_SQL} ORDER BY run_date) AS expected
    FROM points)"""


def anomaly_same_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag published values against a same-weekday baseline to allow for weekly seasonality."""
    return detectors.anomaly_same_weekday(inputs.read_published_points(spark, data_dir))


ANOMALY_SAME_WEEKDAY_SQL = f"""{POINTS_CTE}
SELECT *, coalesce(abs(value - expected) > abs(expected) / 4 + 1e-9, false) AS is_anomaly
FROM (
    SELECT today.*, count(past.value)::INT AS baseline_points,
        if(count(past.value) >= 3, median(past.value), NULL) AS expected
    FROM points today LEFT JOIN points past
        ON past.context = today.context AND past.dataset = today.dataset
        AND past.metric = today.metric AND past.column_name IS NOT DISTINCT FROM today.column_name
        AND today.run_date - past.run_date IN (7, 14, 21, 28)
    GROUP BY ALL)"""


def anomaly_median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers by trailing median absolute deviation, so one spike cannot mask the next."""
    return detectors.anomaly_median_deviation(
        inputs.read_published_points(spark, data_dir)
    )


ANOMALY_MEDIAN_DEVIATION_SQL = f"""{POINTS_CTE}
SELECT * EXCLUDE (baseline),
    list_median([abs(earlier - expected) FOR earlier IN baseline]) AS deviation,
    coalesce(abs(value - expected) > 3 * 1.4826 * deviation + 1e-9, false) AS is_anomaly
FROM (
    SELECT *, list(value) OVER past AS baseline,
        if(count(*) OVER past >= 7, median(value) OVER past, NULL) AS expected
    FROM points
    WINDOW past AS (
        PARTITION BY {SERIES_SQL} ORDER BY run_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))"""


def anomaly_excluding_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies, excluding earlier ones from the baseline so sustained faults stay flagged."""
    return sequential.anomaly_excluding_flagged(
        inputs.read_published_points(spark, data_dir)
    )


def metric_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of sustained level shifts in the published metrics."""
    return sequential.detect_level_shifts(inputs.read_published_points(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's anomalies into episodes of consecutive days, across all metrics."""
    return detectors.group_anomaly_episodes(anomaly_zscore(spark, data_dir))


ANOMALY_EPISODES_SQL = f"""{POINTS_CTE},
    flags AS (
        SELECT *, run_date
            - (dense_rank() OVER (PARTITION BY context, dataset ORDER BY run_date))::INT AS episode
        FROM scored WHERE is_anomaly)
SELECT context, dataset, min(run_date) AS first_date, max(run_date) AS last_date,
    count(*) AS flagged_points, count(DISTINCT [metric, column_name]) AS series_count,
    CASE WHEN bool_and(value > expected) THEN 'up' WHEN bool_and(value < expected) THEN 'down'
        ELSE 'mixed' END AS direction
FROM flags GROUP BY context, dataset, episode"""


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a monitored feed published no metrics, including ongoing gaps."""
    return gaps.find_missed_runs(inputs.read_metric_log(spark, data_dir))


MISSED_RUNS_SQL = """
WITH latest AS (SELECT max(run_date) FROM published_metrics),
    due AS (
        SELECT context, dataset,
            unnest(generate_series(min(run_date), (FROM latest), INTERVAL 1 DAY))::DATE AS run_date
        FROM published_metrics GROUP BY context, dataset),
    missed AS (
        SELECT *, run_date
            - (row_number() OVER (PARTITION BY context, dataset ORDER BY run_date))::INT AS stretch
        FROM (FROM due EXCEPT SELECT context, dataset, run_date FROM published_metrics))
SELECT context, dataset, min(run_date) AS first_missing, max(run_date) AS last_missing,
    count(*)::INT AS days, max(run_date) = (FROM latest) AS ongoing
FROM missed GROUP BY context, dataset, stretch"""
