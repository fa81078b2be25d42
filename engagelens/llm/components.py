"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagelens.session import materialize


def _state(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``edges``.

    ``edges`` has the columns ``u`` and ``v``; their order and repeated rows do not matter.
    Each round links every node's larger neighbours to its smallest one (large star), then
    its smaller neighbours likewise (small star), until only stars are left.  The number
    of rounds grows with the logarithm of the number of nodes.  Every round is stored in the
    shared folder, so a lost executor costs one round at most.
    """
    pair = [F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")]
    edges = materialize(edges.where("u != v").select(*pair).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.join(smallest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(smallest, "u")
        small = (joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest.select("u", F.col("m").alias("v"))).select(*pair).distinct())
        edges = materialize(small, "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
