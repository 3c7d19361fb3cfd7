"""Compute connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count or collects a node's neighbours: their minimum is aggregated and joined back,
with salting for high-degree nodes. Each step is materialised to a table to truncate the lineage.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.frames import Store, salted_join, keep


def connected_components(edges: DataFrame, materialise: Store = keep) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` is a two-column undirected edge list. Self-loops, duplicates and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a <> b")
    edges = materialise(
        valid_edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = materialise(next(steps)(edges).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        by="high",
        how="left",
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges, _min_neighbours(edges), "high", by="low")
    return joined_df.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").count() == 0
