"""Connected components of a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.rows import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least neighbour of ``a``, which may be ``a`` itself, as ``low``."""
    low = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "least_neighbours")
    return links.join(low, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for all nodes but the roots.

    ``links`` has the comparable columns ``a`` and ``b``.  Nodes move to their least neighbour in
    alternating rounds, first those larger than the node between them, then the smaller ones, so
    the rounds grow with the logarithm of the longest chain.  Every round is written once.
    """
    current = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = current.union(current.select("b", "a"))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"),
                                                       F.col("low").alias("b")).distinct()
        smaller = _to_least(stored(larger, "links"))
        current = stored(smaller.select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"),
                                                            F.col("low").alias("b")))).alias("x"))
            .select("x.*").where("a != b").distinct(), "links")
