"""Connected components of an edge table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b): root is the smallest node connected with it.

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the smallest node it knows.  Edges turn into stars around
    the roots in a number of rounds that grows with the logarithm of the longest path.
    """
    current, before = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), None
    while (state := _fingerprint(current)) != before:
        before = state
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = _stored(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        current = _stored(smaller.union(least))
    roots = current.select("b").distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))


def _stored(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("a") != F.col("b")).distinct().checkpoint()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
