"""Connected components of a large set of links, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.storage import remove, written


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (``a``, ``b``)
    that is not a root itself.

    Each round links the neighbours of a node to the smallest of them (first the larger ones, then
    the smaller ones), which halves long paths, until only stars are left.  Every aggregate is a
    minimum, so nodes with very many links are summed up before each shuffle.  Rounds are written as
    tables, so a lost executor repeats one round at most."""
    edges, path = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        after, new_path = written(smaller.union(low.select("a", "m")).distinct(), "links")
        state = after.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        remove(edges.sparkSession, path)
        edges, path = after, new_path
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
