"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.tables import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest member) for every node of edges (a, b: long).

    Alternates two steps until nothing changes: link every neighbour larger than a
    node, then every one no larger, to the node's smallest neighbour. Each round
    roughly squares the reach, and a node's neighbours are never gathered: their
    minimum is a partial aggregate, joined back. Loops and repeated edges are harmless.
    """
    edges = kept(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select("b", "b")).distinct()
        before = state
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = kept(small.where("a <> b").distinct())
