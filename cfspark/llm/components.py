"""Connected components of an edge table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfspark.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and self-loops do
    not matter.  Returns ``node``, ``component`` for all nodes with a link to
    another one, except components' smallest nodes, which represent themselves.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then every node hands its smaller
    neighbours to the smallest of them.  The number of rounds grows with the
    logarithm of the longest chain, and no step gathers a component in one
    task: minima are aggregated before the shuffle.
    """
    links = stored(_larger_first(edges.select("a", "b")), "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        handed = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        handed = _larger_first(handed)
        least = handed.groupBy("a").agg(F.min("b").alias("m"))
        lower = handed.join(least, "a")
        links = stored(
            _larger_first(
                lower.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                    lower.select("a", F.col("m").alias("b"))
                )
            ),
            "links",
        )
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free digest of an edge table."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
