"""Approximate statistics from fixed-size, mergeable sketches. Only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import select_finite_measures, named_exprs
from tripwatch.functions.literals import double_literal, quoted, text_literal
from tripwatch.functions.numbers import approx_quantiles
from tripwatch.operators.trips import HAS_ROUTE, with_feed_and_date
from tripwatch.sources.feeds import detect_dataset

MONITORED_MEASURES = ("fare_amount", "trip_distance", "trip_duration")
ROUTE_PRECISION = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_route_sketches(
    trips: DataFrame, precision: int = ROUTE_PRECISION
) -> DataFrame:
    """Return the exact ``trips`` count and a theta sketch of ``routes`` per dataset and date.

    The input must have the common columns. A sketch retains the ``2**precision`` smallest hashes,
    so unlike HyperLogLog, its estimate is independent of row order and partitioning. By default it
    is exact up to 16,384 routes, and beyond that has a standard error of 0.8% using 128 KB.
    """
    route_id_sql = "shiftleft(bigint(pickup_zone), 32) ^ dropoff_zone"
    sketch_sql = f"theta_sketch_agg(IF({HAS_ROUTE}, {route_id_sql}, NULL), {precision})"
    by_day = trips.filter("pickup_at IS NOT NULL").groupBy(
        "dataset", *named_exprs(run_date="pickup_date")
    )
    return by_day.agg(*named_exprs(trips="count(*)", routes=sketch_sql))


def estimate_distinct_routes(
    sketches: DataFrame, precision: int = ROUTE_PRECISION
) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct route counts from daily sketches."""
    history_window = Window.partitionBy("dataset").orderBy(F.unix_date("run_date"))
    merged = F.theta_union_agg("routes", precision)
    return sketches.select(
        "dataset",
        "run_date",
        "trips",
        F.theta_sketch_estimate("routes").alias("routes_day"),
        F.theta_sketch_estimate(merged.over(history_window.rangeBetween(-6, 0))).alias(
            "routes_week"
        ),
        F.theta_sketch_estimate(merged.over(history_window)).alias("routes_to_date"),
    )


def daily_quantiles(
    trips: DataFrame, columns: Sequence[str] = MONITORED_MEASURES
) -> DataFrame:
    """Estimate ``p50``, ``p90`` and ``p99`` of a cleaned feed's ``columns`` per pickup date."""
    sketches_sql = ", ".join(
        f"({text_literal(name)} AS column_name, "
        f"{approx_quantiles(f'double({quoted(name)})', _QUANTILES.values())} AS found)"
        for name in columns
    )
    day_keys = ("dataset", "run_date")
    quantile_exprs = [
        f"found[{position}] AS {name}" for position, name in enumerate(_QUANTILES)
    ]
    return (
        with_feed_and_date(trips)
        .groupBy(*day_keys)
        .agg(*named_exprs(trips="count(*)", sketches=f"array({sketches_sql})"))
        .selectExpr(*day_keys, "trips", "inline(sketches)")
        .selectExpr(*day_keys, "column_name", "trips", *quantile_exprs)
    )


def frequent_values(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find values that account for at least ``min_share`` of a double column's finite values.

    Each column's frequent-items sketch has an error below 10% of ``min_share``. The threshold is
    75% of ``min_share``, so there are no false negatives but may be a few false positives.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / threshold)
    max_items_tracked = math.ceil(40 / min_share)
    values = select_finite_measures(raw)
    sketches_sql = ", ".join(
        f"({text_literal(name)} AS column_name, count({quoted(name)}) AS finite_rows, "
        f"approx_top_k({quoted(name)}, {top_k}, {max_items_tracked}) AS top)"
        for name in values.columns
    )
    return (
        values.agg(*named_exprs(sketches=f"array({sketches_sql})"))
        .selectExpr("inline(sketches)")
        .selectExpr(
            f"'{detect_dataset(raw).name}' AS dataset",
            "column_name",
            "inline(top) AS (value, estimated_rows)",
            "finite_rows",
        )
        .filter(
            f"value IS NOT NULL AND estimated_rows >= {double_literal(threshold)} * finite_rows"
        )
    )
