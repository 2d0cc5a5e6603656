"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import keep


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns ``a`` and ``b``) with the smallest node it can reach.

    Every round hangs each node's neighbours under the smallest of them, first the larger
    neighbours and then the smaller ones, until each component is a star around its smallest
    node.  The rounds grow with the logarithm of the longest path.  Edges with a NULL end and
    loops join nothing and are left out.  Returns ``node`` and ``component``.
    """
    links = edges.where(F.col("a") != F.col("b"))
    links = keep(links.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("x", "y")), F.bit_xor(F.xxhash64("y", "x"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("low"))
        hung = (links.select(F.col("y").alias("x"), F.col("x").alias("up")).join(least, "x")
                .select(F.col("up").alias("x"), F.col("low").alias("y")))  # at most one row a link, so repeats may stay
        least = hung.groupBy("x").agg(F.min("y").alias("low"))
        pairs = hung.join(least, "x")
        links = keep(pairs.select(F.col("y").alias("x"), F.col("low").alias("y"))
                     .unionByName(least.select("x", F.col("low").alias("y")))
                     .where("x != y").distinct(), "links")
    roots = links.select(F.col("y").alias("node"), F.col("y").alias("component")).distinct()
    return links.select(F.col("x").alias("node"), F.col("y").alias("component")).unionByName(roots)
