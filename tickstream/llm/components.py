"""Connected components of a large graph, as a few joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.common import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """For every node of the links ``a``, ``b``: ``node`` and ``component``, the
    smallest node it is linked with, directly or through others.

    Large-star and small-star steps in turn: each node links its larger, then its
    smaller neighbours with the smallest one, until every component is a star.
    The number of rounds grows with the logarithm of the size.  Each node's
    neighbours only ever meet as a minimum, so a hub needs no task of its own.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, turn = None, 0
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        large = scratch.write(large, f"{name}-large-{turn}")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        edges = scratch.write(small.where("a > b").distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-large-{turn}")
        if turn:
            scratch.drop(f"{name}-{turn - 1}")
        now = tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == before:
            break
        before, turn = now, turn + 1
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
