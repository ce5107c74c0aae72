"""Sequential detectors that depend on their own earlier output, so cannot use window functions.

Spark collects each series into an array, with at most one point per calendar day, and passes
batches of series to NumPy through Arrow.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import named_exprs
from tripwatch.functions.kernels import find_level_shifts, flag_against_clean_baseline
from tripwatch.operators.history import SERIES_KEYS


def anomaly_excluding_flagged(
    points: DataFrame,
    window: int = 14,
    min_history: int = 7,
    k: float = 3.0,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Detect anomalies like ``anomaly_zscore``, but exclude flagged points from later baselines.

    This prevents a multi-day incident from masking itself by widening the bounds. Once fewer
    than ``min_history`` unflagged ``baseline_points`` remain, the new level is accepted.
    """
    if min_history < 2:
        raise ValueError("a standard deviation needs a history of at least two points")

    @F.arrow_udf(
        "ARRAY<STRUCT<baseline_points INT, expected DOUBLE, is_anomaly BOOLEAN>>"
    )
    def flag_anomalies_udf(batch: pa.Array) -> pa.Array:
        offsets = np.append(0, batch.value_lengths().to_numpy().cumsum())
        values = batch.flatten().to_numpy()
        counts, means, flags = flag_against_clean_baseline(
            values, offsets, window, min_history, k
        )
        results = pa.StructArray.from_arrays(
            [counts, pa.array(means, mask=counts < min_history), flags],
            names=["baseline_points", "expected", "is_anomaly"],
        )
        return pa.ListArray.from_arrays(offsets, results)

    return (
        _collect_series(points, series)
        .withColumn("verdicts", flag_anomalies_udf("points.value"))
        .selectExpr(*series, "inline(arrays_zip(points, verdicts))")
        .select(*series, "points.*", "verdicts.*")
    )


def detect_level_shifts(
    points: DataFrame,
    min_points: int = 7,
    max_cost_ratio: float = 0.7,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the dates of sustained level shifts in each series, with the means before and after.

    A series is split at the change point that minimizes the within-segment sum of squared errors,
    provided both segments have at least ``min_points`` points and the remaining cost is less than
    ``max_cost_ratio`` times the unsplit cost.
    """

    @F.arrow_udf("ARRAY<STRUCT<position INT, mean_before DOUBLE, mean_after DOUBLE>>")
    def find_shifts_udf(batch: pa.Array) -> pa.Array:
        fields = {
            "position": pa.int32(),
            "mean_before": pa.float64(),
            "mean_after": pa.float64(),
        }
        shifts = [
            find_level_shifts(row.values.to_numpy(), min_points, max_cost_ratio)
            for row in batch
        ]
        return pa.array(shifts, pa.list_(pa.struct(fields)))

    return (
        _collect_series(points, series)
        .select(*series, "points.run_date", F.inline(find_shifts_udf("points.value")))
        .selectExpr(
            *series, "run_date[position] AS shift_date", "mean_before", "mean_after"
        )
    )


def _collect_series(points: DataFrame, series: Sequence[str]) -> DataFrame:
    sorted_points_sql = (
        "sort_array(collect_list(struct(run_date, double(value) AS value)))"
    )
    return points.groupBy(*series).agg(*named_exprs(points=sorted_points_sql))
