"""Detect distribution drift in daily trips that totals alone do not reveal."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import add_up, derive, named_exprs
from tripwatch.functions.literals import double_literal
from tripwatch.functions.numbers import TOLERANCE
from tripwatch.operators.quantiles import build_histogram, add_cumulative_weights
from tripwatch.operators.volumes import count_daily_trips


def compute_fare_drift(
    trips: DataFrame, start: date, threshold: float = 0.1
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` of daily fares from those before ``start``.

    ``trips`` holds clean metered trips in the common schema. A day's empirical CDF only steps at
    its own fares, so the distance peaks at or just before one of them. The reference CDF is looked
    up at those fares only, rather than replicated for every day.
    """
    day_keys = ["dataset", "run_date"]
    is_reference = f"run_date < DATE '{start}'"
    # Collapse the reference period into a single date, the day before the start.
    dated_trips = derive(
        trips, run_date=f"greatest(pickup_date, date_sub(DATE '{start}', 1))"
    )
    daily_histogram = build_histogram(dated_trips, day_keys, "fare")
    reference_histogram = daily_histogram.groupBy("dataset", "value").agg(
        *named_exprs(weight=f"sum(IF({is_reference}, weight, 0))")
    )
    reference_cdf = add_cumulative_weights(reference_histogram, ["dataset"]).selectExpr(
        "dataset",
        "value",
        "total AS reference_trips",
        "try_divide(below, total) AS share_below",
        "try_divide(through, total) AS share_through",
    )
    cdf_diff_sql = "greatest(abs(below / total - share_below), abs(through / total - share_through))"
    distances = (
        add_cumulative_weights(daily_histogram.filter(f"NOT {is_reference}"), day_keys)
        .join(reference_cdf, ["dataset", "value"])
        .groupBy(*day_keys, *named_exprs(trips="total"), "reference_trips")
        .agg(*named_exprs(distance=f"max({cdf_diff_sql})"))
    )
    is_drift = f"coalesce(distance > {double_literal(threshold + TOLERANCE)}, false)"
    return derive(distances, is_drift=is_drift)


def compute_zone_drift(trips: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each day's pickup zone distribution with that of the preceding ``lookback_days``.

    ``trips`` uses the common schema. ``distance`` is the total variation distance: the fraction of
    the day's trips that would have to start in another zone to match the baseline distribution.
    """
    day_keys = ("dataset", "run_date")
    zone_counts = (
        count_daily_trips(
            derive(trips, zone="coalesce(pickup_zone, 0)"), "dataset", "zone"
        )
        .selectExpr("*", f"explode(sequence(0, {lookback_days})) AS later")
        .selectExpr(
            "dataset",
            "date_add(run_date, later) AS run_date",
            "zone",
            "IF(later = 0, trips, 0) AS today",
            "IF(later = 0, 0, trips) AS earlier",
        )
        .transform(add_up, (*day_keys, "zone"), ("today", "earlier"))
    )
    totals = {
        "trips": F.sum("today").over(Window.partitionBy(*day_keys)),
        "baseline_trips": F.sum("earlier").over(Window.partitionBy(*day_keys)),
    }
    distance_sql = "sum(abs(today / trips - try_divide(earlier, baseline_trips))) / 2"
    agg_exprs = named_exprs(
        distance=f"IF({distance_sql} > 1, 1, {distance_sql})",
        lost_zones="count_if(today = 0)",
        new_zones="count_if(earlier = 0)",
    )
    return (
        zone_counts.withColumns(totals)
        .filter("trips > 0")
        .groupBy(*day_keys, *totals)
        .agg(*agg_exprs)
    )
