"""Estimate metered fares with a regression that is robust to outlier fares and distances.

A meter charges a base fee plus a rate per mile and per minute, and the rates depend on the tariff.
Spark aggregates the training trips into a grid whose increasingly wide buckets cover the full
numeric range: 80 per measure, regardless of the trip count. One task per tariff fits the rates to
its cells by least absolute deviations, which is robust to outliers. The rates are applied as a
native Spark expression to feature values of any magnitude.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, named_exprs
from tripwatch.functions.literals import struct_array_literal, double_literal
from tripwatch.functions.numbers import is_finite, log_bucket

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Treat anything but a positive, finite number as missing, encoded as 0.
_FEATURE_EXPRS = {
    name: f"IF({column} > 0 AND {is_finite(column)}, {column}, 0)"
    for name, column in (("miles", "trip_distance"), ("minutes", "trip_duration"))
}
# Rates are fitted per tariff (0 if unknown) and per combination of available features: if distance
# is missing, duration must explain the whole fare.
_TARIFFS, _COMBINATIONS = 7, 4
_SEGMENT_EXPRS = {
    "tariff": f"IF(RatecodeID > 0 AND RatecodeID < {_TARIFFS}, int(RatecodeID), 0)",
    "usable": "int(miles > 0) + 2 * int(minutes > 0)",
}
_RATES_SCHEMA = "base DOUBLE, per_mile DOUBLE, per_minute DOUBLE"

_CELL_STEPS = 12
_MIN_TRIPS = 10
_IRLS_ITERATIONS = 50
# Floor residuals at one cent to keep the reweighting stable.
_MIN_RESIDUAL = 0.01
# Above this multiple of the median, a value gets inverse-square weight, so its influence vanishes.
_PLAUSIBLE_MULTIPLE = 10


class Rates(NamedTuple):
    base: float
    per_mile: float = 0.0
    per_minute: float = 0.0


def fit_fares(trips: DataFrame) -> list[Rates]:
    """Fit rates for every segment from clean metered trips; empty input gives an empty list.

    A tariff with too few trips falls back to rates pooled across tariffs, then to the median fare.
    """
    measures = ("miles", "minutes", "fare_amount")
    grid = {
        f"{name}_cell": log_bucket(f"log1p({name})", _CELL_STEPS) for name in measures
    }
    sums = named_exprs(**{name: f"sum({name})" for name in ("trips", *measures)})
    binned = derive(_with_features(trips), trips="1L", **grid)
    cells = binned.groupBy(*_SEGMENT_EXPRS, *grid).agg(*sums)
    # A null key marks a rollup: first across tariffs, then across feature combinations too.
    grouping_sets = [
        [*grid, "usable", "tariff"],
        [*grid, "usable"],
        ["fare_amount_cell"],
    ]
    pooled = cells.groupingSets(grouping_sets, *_SEGMENT_EXPRS, *grid).agg(*sums)
    fits = pooled.groupBy(*_SEGMENT_EXPRS).applyInPandas(
        _fit_segment, f"tariff INT, usable INT, {_RATES_SCHEMA}"
    )
    segment_rates = {
        (tariff, usable): Rates(*rates) for tariff, usable, *rates in fits.collect()
    }
    return [
        segment_rates.get((tariff, usable))
        or segment_rates.get((None, usable))
        or segment_rates[None, None]
        for usable in range(_COMBINATIONS if segment_rates else 0)
        for tariff in range(_TARIFFS)
    ]


def flag_fares(
    trips: DataFrame,
    rates: Sequence[Rates],
    min_error: float = 10.0,
    min_relative_error: float = 0.5,
) -> DataFrame:
    """Add ``expected_fare``, and ``is_outlier`` for fares that exceed both error thresholds."""
    rate_lookup = struct_array_literal(
        [segment._asdict() for segment in rates], _RATES_SCHEMA
    )
    price = "rates.base + rates.per_mile * miles + rates.per_minute * minutes"
    finite_price = f"least({price}, {double_literal(sys.float_info.max)})"
    tolerance = f"greatest({double_literal(min_error)}, {double_literal(min_relative_error)} * expected_fare)"
    return (
        _with_features(trips)
        .withColumn(
            "rates", F.get(rate_lookup, F.expr(f"usable * {_TARIFFS} + tariff"))
        )
        .transform(
            derive,
            expected_fare=f"IF(rates IS NULL, NULL, greatest(0D, {finite_price}))",
        )
        .transform(
            derive,
            is_outlier=f"(abs(fare_amount - expected_fare) > {tolerance}) IS TRUE",
        )
        .drop(*_FEATURE_EXPRS, *_SEGMENT_EXPRS, "rates")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    return derive(derive(trips, **_FEATURE_EXPRS), **_SEGMENT_EXPRS)


def _fit_segment(segment: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Return one row with the segment key and its rates, or no rows if it has too few trips."""
    measures = ["miles", "minutes", "fare_amount"]
    cells[measures] = (
        cells[measures].div(cells.trips, axis=0).clip(upper=sys.float_info.max)
    )
    if pd.isna(segment[1]):
        return pd.DataFrame(
            [(*segment, *Rates(_weighted_median(cells, "fare_amount")))]
        )
    if cells.trips.sum() < _MIN_TRIPS:
        return pd.DataFrame()
    return pd.DataFrame([(*segment, *_fit_irls(cells.sort_values(measures)))])


def _fit_irls(cells: pd.DataFrame) -> Rates:
    """Fit by iteratively reweighted least squares, starting from the median to resist outliers."""
    design = np.column_stack([np.ones(len(cells)), cells.miles, cells.minutes])
    fares = cells.fare_amount.to_numpy()
    trip_counts = cells.trips.to_numpy()
    feature_limits = [
        _PLAUSIBLE_MULTIPLE * max(_weighted_median(cells, name), 1)
        for name in _FEATURE_EXPRS
    ]
    excess_ratio = (design[:, 1:] / feature_limits).max(axis=1).clip(1)
    rates = np.array([_weighted_median(cells, "fare_amount"), 0.0, 0.0])
    design = design / excess_ratio[:, None]
    fares = fares / excess_ratio
    for _ in range(_IRLS_ITERATIONS):
        residuals = np.maximum(np.abs(fares - design @ rates), _MIN_RESIDUAL)
        sqrt_weights = np.sqrt(trip_counts / excess_ratio / residuals)
        rates = np.linalg.lstsq(design * sqrt_weights[:, None], fares * sqrt_weights)[0]
    return Rates(*rates.tolist())


def _weighted_median(cells: pd.DataFrame, measure: str) -> float:
    return float(
        np.quantile(cells[measure], 0.5, weights=cells.trips, method="inverted_cdf")
    )
