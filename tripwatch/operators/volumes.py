"""Detect trip volume anomalies by feed, zone and hour.

Each operator takes trips with the common columns and aggregates them once. Later steps use only
the aggregated counts, whose size depends on the number of dates and zones, not on trip volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import add_up, derive, named_exprs
from tripwatch.functions.literals import double_literal
from tripwatch.operators.detectors import anomaly_zscore, add_weekday_baseline
from tripwatch.session import materialize


def count_daily_trips(trips: DataFrame, *keys: str) -> DataFrame:
    """Count trips per key and pickup date (``run_date``), excluding null pickup times."""
    dated_trips = trips.filter("pickup_at IS NOT NULL")
    return dated_trips.groupBy(*keys, *named_exprs(run_date="pickup_date")).agg(
        *named_exprs(trips="count(*)")
    )


def detect_cross_feed_changes(
    trips: DataFrame, threshold: float = 0.5, min_citywide_feeds: int = 3
) -> DataFrame:
    """Find days when a dataset's relative week-over-week volume change exceeds ``threshold``.

    ``scope`` is ``citywide`` when at least ``min_citywide_feeds`` datasets change in the same
    direction on the same date. Otherwise it is ``feed``, as a feed-specific issue is more likely.
    """
    changes = (
        _add_lagged_counts(count_daily_trips(trips, "dataset"), ["dataset"], days=7)
        .filter(_exceeds_relative_change_sql("trips", "earlier_trips", threshold))
        .transform(derive, direction="IF(trips > earlier_trips, 'up', 'down')")
        .withColumn(
            "feeds_moved",
            F.count("*").over(Window.partitionBy("run_date", "direction")),
        )
    )
    return changes.selectExpr(
        "dataset",
        "run_date",
        "trips",
        "earlier_trips AS week_before",
        "direction",
        "int(feeds_moved) AS feeds_moved",
        f"IF(feeds_moved >= {min_citywide_feeds}, 'citywide', 'feed') AS scope",
    )


def explain_volume_changes(
    trips: DataFrame, threshold: float = 0.5, top_n: int = 5
) -> DataFrame:
    """Return the top contributing zones for relative day-over-day changes above ``threshold``."""
    day_window = Window.partitionBy("run_date")
    zone_counts = _add_lagged_counts(
        count_daily_trips(trips, "pickup_zone"), ["pickup_zone"], days=1
    )
    ranked = derive(zone_counts, change="trips - earlier_trips").withColumns(
        {
            "day_trips": F.sum("trips").over(day_window),
            "day_before": F.sum("earlier_trips").over(day_window),
            "zone_rank": F.row_number().over(
                day_window.orderBy(F.abs("change").desc(), "pickup_zone")
            ),
        }
    )
    anomalies = ranked.filter(
        _exceeds_relative_change_sql("day_trips", "day_before", threshold)
    )
    return anomalies.filter(f"change != 0 AND zone_rank <= {top_n}").selectExpr(
        "run_date",
        "zone_rank",
        "pickup_zone",
        "earlier_trips AS previous_trips",
        "trips",
        "change / (day_trips - day_before) AS contribution",
    )


def detect_zone_anomalies(trips: DataFrame) -> DataFrame:
    """Return the daily trip counts that ``anomaly_zscore`` flags against each zone's history.

    A zone's count is zero-filled on dates when only other zones have trips. Dates with no trips at
    all are skipped, because they indicate a feed outage rather than a zone anomaly.
    """
    counts = materialize(count_daily_trips(trips, "pickup_zone"))
    active_dates = counts.agg(F.collect_set("run_date")).scalar()
    zero_counts = (
        counts.select("pickup_zone")
        .distinct()
        .withColumn("dates", active_dates)
        .selectExpr("pickup_zone", "explode(dates) AS run_date", "0L AS trips")
    )
    points = (
        counts.unionByName(zero_counts)
        .repartition("pickup_zone")
        .groupBy("pickup_zone", "run_date")
        .agg(*named_exprs(value="sum(trips)"))
    )
    anomalies = anomaly_zscore(points, series=["pickup_zone"]).filter("is_anomaly")
    return anomalies.selectExpr(
        "pickup_zone", "run_date", "value AS trips", "expected", "score"
    )


def detect_hourly_anomalies(
    trips: DataFrame, weeks: int = 4, min_history: int = 2
) -> DataFrame:
    """Compare hourly trip counts with the same hour and weekday in recent weeks.

    Returns every hour of a dataset's active dates. An hour is flagged when its deviation from the
    median exceeds both half the median and a Poisson noise bound, which avoids false positives in
    low-volume night hours.
    """
    hourly_counts = (
        count_daily_trips(
            derive(trips, pickup_hour="hour(pickup_at)"), "dataset", "pickup_hour"
        )
        .groupBy("dataset", "run_date")
        .agg(
            *named_exprs(counts="map_from_entries(collect_list((pickup_hour, trips)))")
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS pickup_hour")
        .transform(derive, value="coalesce(counts[pickup_hour], 0)")
    )
    tolerance_sql = "greatest(expected / 2, 3 * sqrt(expected + 1))"
    return add_weekday_baseline(
        hourly_counts, weeks, min_history, ["dataset", "pickup_hour"]
    ).selectExpr(
        "dataset",
        "run_date",
        "pickup_hour",
        "value AS trips",
        "expected",
        f"coalesce(abs(value - expected) > {tolerance_sql}, false) AS is_anomaly",
    )


def _add_lagged_counts(counts: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Add ``earlier_trips``, the count for the same key ``days`` days earlier.

    A missing count on either side is filled with 0. Dates after the last input date are excluded.
    """
    counts = materialize(counts)
    current = counts.selectExpr(*keys, "run_date", "trips", "0L AS earlier_trips")
    lagged = counts.selectExpr(
        *keys,
        f"date_add(run_date, {days}) AS run_date",
        "0L AS trips",
        "trips AS earlier_trips",
    ).filter(F.col("run_date") <= counts.agg(F.max("run_date")).scalar())
    return add_up(
        current.unionByName(lagged), (*keys, "run_date"), ("trips", "earlier_trips")
    )


def _exceeds_relative_change_sql(current: str, previous: str, threshold: float) -> str:
    return f"{previous} > 0 AND abs({current} - {previous}) > {double_literal(threshold)} * {previous}"
