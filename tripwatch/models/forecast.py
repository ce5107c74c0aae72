"""Forecast bounds for metric time series from their level and weekly seasonality.

The model is ``level * weekday factor``. Every estimate is a median or quantile, so the bounds are
robust to the spikes and outages they should detect. Fitting uses window functions over each
series, with one shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive
from tripwatch.functions.literals import double_literal
from tripwatch.functions.numbers import TOLERANCE, sorted_median
from tripwatch.functions.windows import (
    date_ordered_window,
    preceding_rows_window,
    collect_sorted_values,
)
from tripwatch.operators.history import SERIES_KEYS

_LEVEL_POINTS = 10
# 80% of normally distributed errors lie within this many standard deviations.
_ERROR_QUANTILE = 0.8
_ERROR_QUANTILE_SIGMAS = 1.2816
# The level drifts, so the error variance doubles after this many days without an observation.
_DOUBLING_DAYS = 28


def forecast_bounds(
    points: DataFrame,
    start: date,
    min_history: int = 28,
    k: float = 3.0,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Evaluate the points on or after ``start`` against a forecast fitted to the earlier points.

    Adds ``expected``, bounds ``k`` standard errors to either side, and ``is_anomaly``. Series with
    fewer than ``min_history`` earlier points are omitted from the output.
    """
    series_window = Window.partitionBy(*series)
    recent_values = collect_sorted_values(
        "known / factor", preceding_rows_window(series, _LEVEL_POINTS)
    )
    fitted = (
        derive(points, known=f"IF(run_date < DATE '{start}', value, NULL)")
        .transform(_add_weekday_factor, series)
        .withColumn("recent", recent_values)
        .transform(derive, trailing_level=sorted_median("recent"))
    )
    estimates = {
        "known_points": "count(known)",
        "last_known": "max(IF(known IS NULL, NULL, run_date))",
        "level": "min_by(trailing_level, IF(known IS NULL, run_date, NULL))",
        "error": f"percentile(abs(known / factor - trailing_level), {_ERROR_QUANTILE})",
    }
    error_growth = f"sqrt(1 + datediff(run_date, last_known) / {_DOUBLING_DAYS})"
    margin = f"{double_literal(k / _ERROR_QUANTILE_SIGMAS)} * error * factor * {error_growth}"
    tolerance = double_literal(TOLERANCE)
    return (
        fitted.withColumns(
            {name: F.expr(expr).over(series_window) for name, expr in estimates.items()}
        )
        .filter(f"known IS NULL AND known_points >= {min_history}")
        .transform(derive, expected="level * factor")
        .transform(derive, lower=f"expected - {margin}", upper=f"expected + {margin}")
        .select(*series, "run_date", "value", "expected", "lower", "upper")
        .transform(
            derive,
            is_anomaly=f"value < lower - {tolerance} OR value > upper + {tolerance}",
        )
    )


def _add_weekday_factor(points: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add each weekday's median ratio to its surrounding week, robust to trends and level shifts."""
    week_values = collect_sorted_values(
        "known", date_ordered_window(series).rowsBetween(-3, 3)
    )
    ratio = F.expr(f"median(try_divide(known, {sorted_median('week')}))")
    return (
        points.withColumn("week", week_values)
        .withColumn(
            "factor", ratio.over(Window.partitionBy(*series, F.weekday("run_date")))
        )
        .transform(derive, factor="IF(factor BETWEEN 0.001 AND 1000, factor, 1)")
    )
