"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges``
    (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least one, then its smaller ones.  Each component shrinks
    to a star around its least node in a number of rounds that grows with the
    logarithm of its size, and no round has more edges than the first.
    """
    edges = written(_directed(edges), "component_edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large_star = _directed(larger)
        # Now a > b everywhere: link each node and its smaller neighbours to the least of them.
        least = large_star.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large_star.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(_directed(smaller.union(least.select("a", F.col("least").alias("b")))), "component_edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 20)))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
