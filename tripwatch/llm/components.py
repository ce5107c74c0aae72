"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwatch.session import materialize_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to the smallest node in its component, ``root``.

    Root nodes get no output row. No step increases the edge count or collects adjacency lists, and
    the number of iterations grows logarithmically with component size. Each iteration is
    materialised to shared storage.
    """
    edges_df = pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges_df = materialize_table(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize_table(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the endpoint's smaller neighbours, or null if it has none."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("end")).agg(
        F.min("root").alias("least")
    )
    return edges_df.join(min_neighbour_df, F.col(endpoint_col) == F.col("end"), "left")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges_df, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges_df, "node").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, larger)"
    )
    vertex_status_df = endpoints_df.groupBy("vertex").agg(
        F.expr("bool_or(larger) AND count(*) > 1 AS unsettled")
    )
    return vertex_status_df.filter("unsettled").count() == 0
