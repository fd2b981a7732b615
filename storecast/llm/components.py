"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.runtime import Stage


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    # The hint adds a separate shuffle on this side, which Spark needs to split skewed joins on high-degree nodes.
    return (
        edges_df.groupBy(F.col("node").alias(join_key))
        .agg(F.min("root").alias("least"))
        .hint("rebalance")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum ID in its neighbourhood."""
    joined_df = edges_df.join(_min_neighbours(edges_df, "root"), "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum ID among them."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_min_neighbours(edges_df, "node"), "node")
    return joined_df.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("degree"), F.max("is_larger").alias("is_larger")
    )
    return degrees_df.filter(
        (F.col("degree") > 1) & (F.col("is_larger") == 1)
    ).isEmpty()


def connected_components(df: DataFrame, stage: Stage) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum ID in its component. Roots have no row of their own.

    ``df`` is an edge list with two ID columns, in either order. Adjacency lists are never collected, and the number
    of iterations is O(log^2 n) for a component of n nodes.
    """
    ordered_df = df.select(
        F.greatest(*df.columns).alias("node"), F.least(*df.columns).alias("root")
    )
    edges_df = stage(ordered_df.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(_large_star(edges_df)))
    return edges_df
