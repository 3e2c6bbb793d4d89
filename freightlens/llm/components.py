"""Connected components of a link table, by joins on keys.

Every node points at a smaller node of its component; in each round the nodes
seen through its links and its current target are compared and the smallest
wins (large-star, small-star). The number of rounds grows with the logarithm
of the longest chain. Hubs are no danger: rows are grouped by minimum, with a
map-side combine, and never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.tables import stored


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and hash sums of a set of links; equal for equal sets."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` (the smallest node it reaches) for links (``a``, ``b``).

    Nodes without a link do not appear. Links with a null end and links from
    a node to itself say nothing and are ignored; repeated links count once.
    """
    edges = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _fingerprint(edges)
    while True:
        # Large star: every neighbour above a node moves to the smallest node near it.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = edges.select("b", F.col("a").alias("up")).join(low.withColumnRenamed("a", "b"), "b").select(
            F.col("up").alias("a"), F.col("m").alias("b"))
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.*").filter("a <> b").distinct()
        edges, before = stored(small), state
        state = _fingerprint(edges)
        if state == before:
            break
    roots = edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return roots.union(edges.select("b", "b").distinct())
