"""Connected components of an undirected graph held as an edge table.

Alternates two steps until nothing changes: every node points its larger
neighbours at the smallest node it knows (large star), then its smaller
neighbours and itself at the smallest of them (small star). The number of
alternations grows with the logarithm of the longest path, not with the path
itself. The smallest neighbours are stored before they are joined back, so
adaptive execution can split a node with very many neighbours, and no state is
lost with an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.plans.store import stage


def _large_star(spark: SparkSession, edges: DataFrame) -> DataFrame:
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = stage(spark, near.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "components")
    return near.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``a`` is the larger end of each edge."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge; component is its smallest reachable node.

    Edges with a null end and edges from a node to itself are ignored. Nodes may be of any type
    that can be ordered.
    """
    current = stage(
        spark,
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "components",
    )

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before, now = None, state(current)
    while now != before and now[0]:
        current = stage(spark, _small_star(_large_star(spark, current)), "components")
        before, now = now, state(current)
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
