"""Detect data gaps: periods without pickups, base reporting gaps and missed runs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import add_up, derive, named_exprs
from tripwatch.functions.times import to_epoch_seconds
from tripwatch.functions.windows import date_ordered_window


def find_pickup_gaps(trips: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Return the exact intervals longer than ``min_minutes`` in which a dataset has no pickups.

    ``trips`` uses the common schema. Such a gap cannot fit inside a ``min_minutes`` time bucket, so
    only the first and last pickup of each bucket are needed, which avoids sorting the trips.
    """
    bucket_sql = f"floor({to_epoch_seconds('pickup_at')} / {min_minutes * 60})"
    buckets = (
        trips.filter("pickup_at IS NOT NULL")
        .groupBy("dataset", *named_exprs(slot=bucket_sql))
        .agg(*named_exprs(first_pickup="min(pickup_at)", gap_start="max(pickup_at)"))
    )
    bucket_window = Window.partitionBy("dataset").orderBy("slot")
    return (
        buckets.withColumn("gap_end", F.lead("first_pickup").over(bucket_window))
        .transform(derive, seconds="CAST(gap_end - gap_start AS DECIMAL(20, 6))")
        .filter(f"seconds > {min_minutes * 60}")
        .selectExpr(
            "dataset", "gap_start", "gap_end", "double(seconds) / 60 AS minutes"
        )
    )


def find_base_gaps(trips: DataFrame, min_gap_days: int = 3) -> DataFrame:
    """Return the periods in which a base reported no trips and after which it resumed.

    ``trips`` uses the common schema. Base numbers are matched ignoring padding and ASCII case.
    They are normalized after aggregation, once per base and day instead of once per trip.
    """
    raw_counts = (
        trips.filter("base IS NOT NULL AND pickup_at IS NOT NULL")
        .groupBy("base", *named_exprs(run_date="pickup_date"))
        .agg(*named_exprs(trips="count(*)"))
    )
    normalized_base = f"translate(trim(base), '{ascii_lowercase}', '{ascii_uppercase}')"
    daily_counts = (
        derive(raw_counts.filter("trim(base) != ''"), base=normalized_base)
        .repartition("base")
        .transform(add_up, ["base", "run_date"], ["trips"])
    )
    intervals = daily_counts.withColumns(
        {
            "next_seen": F.lead("run_date").over(date_ordered_window(["base"])),
            "usual_trips": F.avg("trips").over(Window.partitionBy("base")),
        }
    )
    return intervals.selectExpr(
        "base",
        "run_date AS last_seen",
        "next_seen",
        "datediff(next_seen, run_date) - 1 AS silent_days",
        "usual_trips",
    ).filter(f"silent_days >= {min_gap_days}")


def find_missed_runs(metric_log: DataFrame) -> DataFrame:
    """Return the date ranges with no published metrics, per context and dataset.

    Each is expected daily from its own first run to the latest run in the entire log, so a feed
    that never resumed is reported as an ``ongoing`` gap.
    """
    feed_keys = ("context", "dataset")
    runs = (
        metric_log.filter("run_date IS NOT NULL")
        .select(*feed_keys, "run_date")
        .distinct()
    )
    intervals = runs.withColumns(
        {
            "next_run": F.lead("run_date").over(date_ordered_window(feed_keys)),
            "last_due": metric_log.agg(F.max("run_date")).scalar(),
        }
    )
    gaps = derive(intervals, last_missing="coalesce(date_sub(next_run, 1), last_due)")
    return gaps.filter("last_missing > run_date").selectExpr(
        *feed_keys,
        "date_add(run_date, 1) AS first_missing",
        "last_missing",
        "datediff(last_missing, run_date) AS days",
        "next_run IS NULL AS ongoing",
    )
