"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.stored import stored


def _linked_to_least(edges: DataFrame, keep: Column) -> DataFrame:
    """Links from each node's least neighbour (or itself) to those neighbours that ``keep`` selects.

    ``edges`` holds ``a`` (the node) and ``b`` (its neighbour). The least
    neighbour is found by a plain aggregate and joined back, so a node with
    very many links is summed before the shuffle and its join may be split.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (edges.join(least, "a").where(keep & (F.col("b") != F.col("m")))
            .select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least one, then its smaller neighbours and itself. The
    number of links never grows, and a chain of any length shrinks to a star
    in a logarithmic number of steps. Each step is written to the shared
    folder. Links of a node with itself, NULLs and repeated links are ignored.
    """
    links = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a <> b").distinct())
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked_to_least(both, F.col("b") > F.col("a")).distinct()
        rooted = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(rooted, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        links = stored(small)
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.count_distinct("a")).first()
        if tuple(state) == seen or state[0] == state[2] and not _has_chain(links):
            break
        seen = tuple(state)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _has_chain(links: DataFrame) -> bool:
    """Whether some node is both a member and a root."""
    return bool(links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").take(1))
