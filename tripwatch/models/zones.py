"""Cluster pickup zones by their hourly distribution of pickups."""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, named_exprs
from tripwatch.functions.literals import struct_array_literal
from tripwatch.session import materialize

HOURS_PER_DAY = 24


def build_hourly_profiles(
    trips: DataFrame, min_trips: int = HOURS_PER_DAY
) -> DataFrame:
    """Compute the trip count and ``profile`` (24 hourly shares) per ``pickup_zone`` and ``weekend``.

    ``trips`` must have the common columns.
    """
    time_columns = named_exprs(
        weekend="weekday(pickup_date) >= 5", hour="hour(pickup_at)"
    )
    shares = f"transform(sequence(0, {HOURS_PER_DAY - 1}), hour -> coalesce(hours[hour], 0) / trips)"
    return (
        trips.filter("pickup_at IS NOT NULL AND pickup_zone IS NOT NULL")
        .groupBy("pickup_zone", *time_columns)
        .count()
        .groupBy("pickup_zone", "weekend")
        .agg(
            *named_exprs(
                trips="sum(count)",
                hours="map_from_entries(collect_list((hour, count)))",
            )
        )
        .filter(f"trips >= {min_trips}")
        .selectExpr("pickup_zone", "weekend", "trips", f"{shares} AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 0, max_steps: int = 100
) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its ``distance`` from that cluster's centroid.

    Spark's k-means|| fits the initial centroids on all profiles. Further Lloyd iterations reseed
    empty clusters, so there are fewer than ``n_clusters`` only if there are fewer distinct
    profiles. Warns if the centroids have not converged after ``max_steps`` iterations per phase.
    """
    profiles = materialize(profiles)
    n_clusters = min(n_clusters, profiles.select("profile").distinct().count())
    if not n_clusters:
        return derive(profiles, cluster="int(NULL)", distance="double(NULL)")
    centroids = _init_centroids(profiles, n_clusters, seed, max_steps)
    mean_exprs = ", ".join(
        f"avg(profile[{hour}])" for hour in range(centroids.shape[1])
    )
    for _ in range(max_steps):
        assigned = _assign_clusters(profiles, centroids)
        means = dict(
            assigned.groupBy("cluster")
            .agg(*named_exprs(mean=f"array({mean_exprs})"))
            .collect()
        )
        new_centroids = np.array(
            [means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)]
        )
        empty_ids = [
            cluster for cluster in range(len(centroids)) if cluster not in means
        ]
        if empty_ids:
            new_centroids[empty_ids[0]] = (
                assigned.orderBy(F.array_min("distances").desc()).first().profile
            )
        elif np.allclose(new_centroids, centroids, rtol=0, atol=1e-6):
            break
        centroids = new_centroids
    else:
        warnings.warn(
            f"the clusters did not settle in {max_steps} steps", RuntimeWarning, 2
        )
    clustered = derive(
        _with_distances(assigned, new_centroids), distance="distances[cluster]"
    )
    return clustered.drop("distances")


def _with_distances(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroid_array = struct_array_literal(
        [{"shares": row} for row in centroids.tolist()], "shares ARRAY<DOUBLE>"
    )
    squared_diffs = "zip_with(profile, centre.shares, (own, usual) -> (own - usual) * (own - usual))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    with_centroids = profiles.withColumn("centres", centroid_array)
    return derive(
        with_centroids, distances=f"transform(centres, centre -> {distance})"
    ).drop("centres")


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    nearest = "int(array_position(distances, array_min(distances))) - 1"
    return derive(_with_distances(profiles, centroids), cluster=nearest)


def _init_centroids(
    profiles: DataFrame, n_clusters: int, seed: int, max_steps: int
) -> np.ndarray:
    """Run k-means||, padding missing centroids with copies of the first, to be reseeded later."""
    if n_clusters == 1:
        return np.array([profiles.first().profile])
    points = profiles.select(array_to_vector("profile").alias("features"))
    centroids = (
        KMeans(k=n_clusters, seed=seed, maxIter=max_steps, tol=1e-9)
        .fit(points)
        .clusterCenters()
    )
    return np.array(centroids + centroids[:1] * (n_clusters - len(centroids)))
