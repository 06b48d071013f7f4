"""Connected components of an edge table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component.

    ``edges`` has the columns ``a`` and ``b`` of one comparable type; direction,
    repeats and loops don't matter. Returns ``node`` and ``component`` for every
    node that has an edge to another one. An empty table gives an empty result.

    Alternates two contractions until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then every node's smaller
    neighbours are. Each is one partial aggregation and one join; the number of
    rounds grows with the logarithm of the longest path. Edges stay on shared
    storage between rounds and never reach the driver.
    """
    links = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "component-links",
    )
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _contract(both, F.col("b") > F.col("a"))
        links = stored(_contract(links, F.lit(True)), "component-links")
        state, before = _fingerprint(links), state
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _contract(links: DataFrame, chosen) -> DataFrame:
    """Link the chosen neighbours ``b`` of each ``a``, and ``a`` itself, to the smallest of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    moved = links.where(chosen).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.select("a", F.col("low").alias("b"))
    return moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free checksum: equal for equal edge tables."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(0xFFFFFFFF))).first())
