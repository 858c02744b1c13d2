"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours
    to its smallest one, then its smaller neighbours to the smallest.  Chains shrink
    by half each time, so the number of passes grows with the logarithm of their
    length.  Both steps group by one node and join its minimum back, so a node with very
    many links is split over tasks like any skewed join.  Each pass is written to
    the shared folder, which cuts lineage.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = _summary(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = _summary(links)
        if state == before:
            break
        before = state
    pairs = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.union(roots)


def _summary(links: DataFrame) -> tuple:
    """Row count and checksum; equal summaries mean equal link tables."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
