"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest one."""
    both = edges.unionByName(edges.select(F.col("peer").alias("node"), F.col("node").alias("peer")))
    lowest = (both.groupBy("node").agg(F.min("peer").alias("low"))
              .select("node", F.least("node", "low").alias("low")))
    return (both.filter(F.col("peer") > F.col("node")).join(lowest, "node")
            .select(F.col("peer").alias("node"), F.col("low").alias("peer")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("peer").alias("low"))
    moved = (edges.join(lowest, "node").filter(F.col("peer") != F.col("low"))
             .select(F.col("peer").alias("node"), F.col("low").alias("peer")))
    return moved.unionByName(lowest.withColumnRenamed("low", "peer")).distinct()


def component_roots(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for linked nodes.

    Roots themselves and nodes without a link to another node have no row.
    The number of rounds grows with the logarithm of a component's diameter;
    each round's edges are checkpointed, and only a count and a checksum of
    them reach the driver.
    """
    shared_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = (links.filter(a != b)
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("peer"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "peer"))).first()
        if state == seen:
            return edges.withColumnRenamed("peer", "root")
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
