"""Business reports over processed trips."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import named_exprs, union_all
from tripwatch.operators.trips import HAS_ROUTE, ROUTE_KEYS, with_feed_and_date
from tripwatch.session import materialize


def roll_up_revenue(feeds: Iterable[DataFrame]) -> DataFrame:
    """Roll up trip counts, fares, revenue and mean duration for cleaned metered feeds.

    ``level`` is the number of keys that a row is grouped by, out of dataset, pickup date and
    payment type. Trips are pre-aggregated at the finest grain so that the rollup does not
    replicate each trip for every grouping set.
    """
    keys = ("dataset", "pickup_date", "payment_type")
    agg_exprs = named_exprs(
        trips="count(*)",
        fare_total="sum(fare_amount)",
        revenue="sum(total_amount)",
        minutes="sum(trip_duration)",
    )
    pre_aggregated = union_all(
        with_feed_and_date(trips, "pickup_date").groupBy(*keys).agg(*agg_exprs)
        for trips in feeds
    )
    rollup_exprs = named_exprs(
        level=f"{len(keys)} - bit_count(grouping_id())",
        trips="sum(trips)",
        fare_total="sum(fare_total)",
        revenue="sum(revenue)",
        mean_minutes="sum(minutes) / sum(trips)",
    )
    rolled_up = pre_aggregated.rollup(*keys).agg(*rollup_exprs)
    return rolled_up.select(
        "level", *keys, "trips", "fare_total", "revenue", "mean_minutes"
    )


def rank_top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes per dataset and month, with their share of known-route trips.

    ``trips`` must have the common columns. Each task applies a local top-N limit before the
    ranking shuffle.
    """
    month_keys = ["dataset", "year", "month"]
    route_counts = materialize(
        trips.filter(f"pickup_at IS NOT NULL AND {HAS_ROUTE}")
        .groupBy(
            "dataset",
            *named_exprs(year="year(pickup_date)", month="month(pickup_date)"),
            *ROUTE_KEYS,
        )
        .agg(*named_exprs(trips="count(*)"))
    )
    rank_window = Window.partitionBy(*month_keys).orderBy(F.desc("trips"), *ROUTE_KEYS)
    return (
        route_counts.withColumn("route_rank", F.row_number().over(rank_window))
        .filter(f"route_rank <= {top_n}")
        .join(
            route_counts.groupBy(*month_keys).agg(
                *named_exprs(month_trips="sum(trips)")
            ),
            month_keys,
        )
        .selectExpr(
            *month_keys,
            "route_rank",
            *ROUTE_KEYS,
            "trips",
            "trips / month_trips AS share",
        )
    )
