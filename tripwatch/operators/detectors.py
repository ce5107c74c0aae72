"""Detect anomalies in daily time series by comparing each point with its historical baseline.

A detector takes *points*: rows with the ``series`` columns, a ``run_date`` that is unique within
the series, and a finite ``value``. It returns every row, with ``expected`` and ``is_anomaly``
added. Baselines exclude the current point, and later points never affect its result. Until there
is enough history, ``expected`` is null and ``is_anomaly`` is false.

Monitoring quality metrics over time follows Schelter et al., "Automating Large-Scale Data Quality
Verification", PVLDB 11(12), 2018.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, named_exprs
from tripwatch.functions.literals import double_literal
from tripwatch.functions.numbers import TOLERANCE, sorted_median
from tripwatch.functions.windows import (
    date_island_id,
    date_ordered_window,
    preceding_rows_window,
    same_weekday_window,
    collect_sorted_values,
)
from tripwatch.operators.history import SERIES_KEYS

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def anomaly_zscore(
    points: DataFrame,
    window: int = 14,
    min_history: int = 7,
    k: float = 3.0,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Flag values more than ``k`` sample standard deviations from the trailing mean.

    Also adds ``score`` and the bounds ``lower`` and ``upper``. If the baseline is constant, any
    change is flagged and the score is null.
    """
    baseline_window = preceding_rows_window(series, window)
    stats_df = points.withColumns(
        {
            "_count": F.count("value").over(baseline_window),
            "_mean": F.avg("value").over(baseline_window),
            "_spread": F.stddev_samp("value").over(baseline_window),
            "_sample": F.first("value").over(baseline_window),
        }
    )
    # For a constant baseline, use an actual value so rounding error in the mean is not flagged.
    expected_sql = f"IF(_count >= {min_history}, IF(_spread = 0, _sample, _mean), NULL)"
    scored_df = _score_anomalies(
        derive(stats_df, expected=expected_sql), unit="_spread", limit=k
    )
    return scored_df.drop("_count", "_mean", "_spread", "_sample")


def anomaly_relative_change(
    points: DataFrame, limit: float = 0.5, series: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Flag changes of more than ``limit`` times the previous value. Requires no warm-up period.

    Also adds ``lower``, ``upper`` and ``score``. Recovery from a large drop is flagged too.
    """
    baseline_df = points.withColumn(
        "expected", F.lag("value").over(date_ordered_window(series))
    )
    return _score_anomalies(baseline_df, unit="abs(expected)", limit=limit, tolerance=0)


def anomaly_same_weekday(
    points: DataFrame,
    weeks: int = 4,
    min_history: int = 3,
    limit: float = 0.25,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Flag values whose relative deviation from the recent same-weekday median exceeds ``limit``."""
    baseline_df = add_weekday_baseline(points, weeks, min_history, series)
    return derive(
        baseline_df,
        is_anomaly=_exceeds_margin_sql(f"{double_literal(limit)} * abs(expected)"),
    )


def add_weekday_baseline(
    points: DataFrame, weeks: int, min_history: int, series: Sequence[str]
) -> DataFrame:
    """Add the count (``baseline_points``) and median (``expected``) of prior same-weekday values."""
    return (
        points.withColumn(
            "_baseline",
            collect_sorted_values("value", same_weekday_window(series, weeks)),
        )
        .transform(
            derive,
            baseline_points="size(_baseline)",
            expected=f"IF(size(_baseline) >= {min_history}, {sorted_median('_baseline')}, NULL)",
        )
        .drop("_baseline")
    )


def anomaly_median_deviation(
    points: DataFrame,
    window: int = 14,
    min_history: int = 7,
    k: float = 3.0,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Flag values far from the trailing median, in units of the median absolute ``deviation``.

    Unlike the mean and standard deviation, these robust statistics keep a spike from masking the next.
    """
    median_sql = (
        f"IF(size(_baseline) >= {min_history}, {sorted_median('_baseline')}, NULL)"
    )
    deviations_sql = "sort_array(transform(_baseline, past -> abs(past - expected)))"
    return (
        points.withColumn(
            "_baseline",
            collect_sorted_values("value", preceding_rows_window(series, window)),
        )
        .transform(derive, expected=median_sql)
        .transform(derive, _distances=deviations_sql)
        .transform(derive, deviation=sorted_median("_distances"))
        .transform(
            derive,
            is_anomaly=_exceeds_margin_sql(
                f"{double_literal(k * MAD_TO_SIGMA)} * deviation"
            ),
        )
        .drop("_baseline", "_distances")
    )


def group_anomaly_episodes(scored_df: DataFrame) -> DataFrame:
    """Group anomalies on consecutive dates per context and dataset, so each incident alerts once.

    ``scored_df`` is the output of any detector. Each series is counted at its first anomaly in an
    episode, the one with no previous anomaly in that episode. This allows pre-aggregating by date
    before assigning episodes, regardless of how many series a dataset has.
    """
    feed_keys = ("context", "dataset")
    anomaly_counts = (
        scored_df.filter("is_anomaly")
        .withColumn(
            "previous_flag", F.lag("run_date").over(date_ordered_window(SERIES_KEYS))
        )
        .groupBy(*feed_keys, "run_date", "previous_flag")
        .agg(*named_exprs(flags="count(*)", rises="count_if(value > expected)"))
        .withColumn("episode", date_island_id(feed_keys))
        .withColumn(
            "first_date",
            F.first("run_date").over(date_ordered_window((*feed_keys, "episode"))),
        )
    )
    agg_exprs = named_exprs(
        last_date="max(run_date)",
        flagged_points="sum(flags)",
        series_count="sum(IF(previous_flag >= first_date, 0, flags))",
        direction="CASE sum(rises) WHEN sum(flags) THEN 'up' WHEN 0 THEN 'down' ELSE 'mixed' END",
    )
    return anomaly_counts.groupBy(*feed_keys, "first_date").agg(*agg_exprs)


def _score_anomalies(
    expected: DataFrame, unit: str, limit: float, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add bounds at ``expected +/- limit * unit``, a score scaled by ``unit``, and ``is_anomaly``."""
    margin_sql = f"{double_literal(limit)} * {unit}"
    return derive(
        expected,
        lower=f"expected - {margin_sql}",
        upper=f"expected + {margin_sql}",
        score=f"try_divide(value - expected, {unit})",
        is_anomaly=_exceeds_margin_sql(margin_sql, tolerance),
    )


def _exceeds_margin_sql(margin_sql: str, tolerance: float = TOLERANCE) -> str:
    return f"coalesce(abs(value - expected) > {margin_sql} + {double_literal(tolerance)}, false)"
