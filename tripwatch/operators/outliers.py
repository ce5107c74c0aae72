"""Detect per-route and per-zone fare outliers that a global range check would miss."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, named_exprs
from tripwatch.functions.kernels import sigma_clip_histogram
from tripwatch.functions.literals import double_literal
from tripwatch.functions.numbers import TOLERANCE
from tripwatch.operators.quantiles import exact_quantiles, build_histogram
from tripwatch.operators.trips import HAS_ROUTE, ROUTE_KEYS
from tripwatch.session import broadcast_if_small, materialize

# Maximum number of distinct fares (about 8 MB) for a zone to be processed in a single task.
MAX_FARES_PER_TASK = 250_000
# Sub-cent tolerance, so rounding error never flags a fare that lies exactly on a bound.
_FARE_TOLERANCE = 0.001


def find_route_outliers(
    trips: DataFrame, min_trips: int = 8, k: float = 3.0
) -> DataFrame:
    """Return trips more than ``k`` interquartile ranges outside their route's exact fare quartiles.

    ``trips`` holds clean metered trips in the common schema. The first pass computes each route's
    bounds and the second compares every trip against them.
    """
    route_trips = trips.filter(HAS_ROUTE)
    margin_sql = f"{double_literal(k)} * (q3 - q1)"
    quartiles = exact_quantiles(
        route_trips, ROUTE_KEYS, "fare", {"q1": 0.25, "q3": 0.75}, min_trips
    )
    bound_exprs = named_exprs(
        route_trips="total", lower=f"q1 - {margin_sql}", upper=f"q3 + {margin_sql}"
    )
    route_bounds = materialize(quartiles.select(*ROUTE_KEYS, *bound_exprs))
    tolerance = double_literal(_FARE_TOLERANCE)
    return (
        route_trips.selectExpr(
            *ROUTE_KEYS, "pickup_at", "dropoff_at", "fare AS fare_amount"
        )
        .join(broadcast_if_small(route_bounds), list(ROUTE_KEYS))
        .filter(
            f"fare_amount < lower - {tolerance} OR fare_amount > upper + {tolerance}"
        )
    )


def clip_fares(
    trips: DataFrame,
    k: float = 3.0,
    max_passes: int = 20,
    max_fares_per_task: int = MAX_FARES_PER_TASK,
) -> DataFrame:
    """Compute fare statistics per pickup zone after iterative sigma clipping.

    ``trips`` holds clean metered trips in the common schema. Each pass removes fares more than
    ``k`` standard deviations from the mean of the remaining fares. Trips are read once into a
    histogram. Zones with at most ``max_fares_per_task`` distinct fares run all passes in one task;
    larger zones use one distributed aggregation per pass, with the same result.
    """
    if k < 1:
        raise ValueError("with k below 1, a pass could remove every fare")
    histogram = build_histogram(trips, ["pickup_zone"], "fare")
    size_exprs = named_exprs(
        trips="sum(weight)", is_large=f"count(*) > {max_fares_per_task}"
    )
    zones = materialize(histogram.groupBy("pickup_zone").agg(*size_exprs))
    small_zones = zones.filter("NOT is_large")
    large_zones = zones.filter("is_large")
    clipped_df = _clip_in_tasks(
        histogram.join(broadcast_if_small(small_zones), "pickup_zone"), k, max_passes
    )
    if large_zones.isEmpty():
        return clipped_df
    return clipped_df.unionByName(
        _clip_distributed(histogram, large_zones, k, max_passes)
    )


def _clip_in_tasks(histogram: DataFrame, k: float, max_passes: int) -> DataFrame:
    @F.arrow_udf(
        "kept_trips LONG, rounds INT, mean_fare DOUBLE, min_fare DOUBLE, max_fare DOUBLE"
    )
    def clip(values: pa.Array, weights: pa.Array) -> pa.Array:
        fields = {"kept_trips": pa.int64(), "rounds": pa.int32()}
        fields |= dict.fromkeys(("mean_fare", "min_fare", "max_fare"), pa.float64())
        results = [
            sigma_clip_histogram(
                amounts.values.to_numpy(), counts.values.to_numpy(), k, max_passes
            )
            for amounts, counts in zip(values, weights)
        ]
        return pa.array(results, pa.struct(fields))

    return (
        histogram.groupBy("pickup_zone", "trips")
        .agg(*named_exprs(fares="sort_array(collect_list((value, weight)))"))
        .withColumn("clipped", clip("fares.value", "fares.weight"))
        .select("pickup_zone", "trips", "clipped.*")
    )


def _clip_distributed(
    histogram: DataFrame, zones: DataFrame, k: float, max_passes: int
) -> DataFrame:
    """Sigma-clip fares by iteratively narrowing the bounds, processing all ``zones`` in each pass."""
    zone_bounds = derive(zones, low="double('-inf')", high="double('inf')", rounds="0")
    has_outliers = "min_fare < max_fare AND (min_fare < low OR max_fare > high)"
    while True:
        joined_df = histogram.join(broadcast_if_small(zone_bounds), "pickup_zone")
        next_bounds = _compute_next_bounds(
            joined_df.filter("value BETWEEN low AND high"), k
        )
        zones = materialize(
            derive(next_bounds, narrows=f"rounds < {max_passes} AND {has_outliers}")
        )
        if zones.filter("narrows").isEmpty():
            return zones.drop("low", "high", "narrows")
        bound_exprs = named_exprs(
            low="IF(narrows, greatest(low, min_fare), min_fare)",
            high="IF(narrows, least(high, max_fare), max_fare)",
            rounds="rounds + int(narrows)",
        )
        zone_bounds = zones.select("pickup_zone", "trips", *bound_exprs)


def _compute_next_bounds(inliers: DataFrame, k: float) -> DataFrame:
    """Compute each zone's fare statistics and the ``low`` and ``high`` bounds for its next pass.

    Spark has no weighted variance, so fares are grouped by weight and aggregated with the
    numerically stable ``var_pop``. The few resulting groups are then pooled.
    """
    zone_keys = ("pickup_zone", "trips", "rounds")
    moment_exprs = named_exprs(
        size="sum(weight)",
        mean="avg(value)",
        variance="var_pop(value)",
        least="min(value)",
        most="max(value)",
    )
    zone_window = Window.partitionBy(*zone_keys)
    weighted_mean = F.expr("sum(size * mean)").over(zone_window) / F.sum("size").over(
        zone_window
    )
    groups = (
        inliers.groupBy(*zone_keys, "weight")
        .agg(*moment_exprs)
        .withColumn("mean_fare", weighted_mean)
    )
    variance_sql = (
        "try_divide(sum(size * (variance + pow(mean - mean_fare, 2))), sum(size) - 1)"
    )
    margin_sql = (
        f"({double_literal(k)} * sqrt({variance_sql}) + {double_literal(TOLERANCE)})"
    )
    agg_exprs = named_exprs(
        kept_trips="sum(size)",
        min_fare="min(least)",
        max_fare="max(most)",
        low=f"mean_fare - {margin_sql}",
        high=f"mean_fare + {margin_sql}",
    )
    return groups.groupBy(*zone_keys, "mean_fare").agg(*agg_exprs)
