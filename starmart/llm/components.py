"""Connected components by alternating large-star and small-star steps.

Each step groups the edges by node and links a node's neighbours to the smallest of
them. Only the smallest neighbour is kept per node, as a partially aggregated
``min``, so a node with millions of neighbours needs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import written


def _directed(edges: DataFrame) -> DataFrame:
    """Every edge from its larger to its smaller end, once."""
    return (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("lowest"))
    return _directed(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b")))


def small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of these."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
    return _directed(moved.unionByName(lowest.select("a", F.col("lowest").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b: long ids), where component is
    the smallest node that it is connected with. Edges with a null end, loops and repeated
    edges change nothing; without edges the result is empty."""
    edges = written(_directed(edges.select("a", "b").dropna()), "edges")
    before = None
    while True:
        # A sum of hashes tells whether the edges changed, in any order of rows.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = written(small_star(large_star(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
