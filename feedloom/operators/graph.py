"""Connected groups of an undirected graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import stored


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, group): group is the least node of the node's connected component.

    Edges are columns ``a`` and ``b`` of one orderable type; edges with a NULL end are left out.
    Every pass hangs the larger neighbours of each node on the least one it sees, then does the same
    for the smaller neighbours, until each component is a star around its least node. The number of
    links never grows, the passes needed grow with the logarithm of the longest chain, and each
    pass is stored in the shared work folder, so a lost executor replays one pass at most.
    """
    ends = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group")
    given = stored(edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).select(*ends).distinct(), "links")
    links, alone, before = given.filter(F.col("node") != F.col("group")), given.filter(F.col("node") == F.col("group")), None
    while (now := _signature(links)) != before:
        links, before = stored(_hang_smaller(_hang_larger(links)), "links"), now
    centres = links.select(F.col("group").alias("node"), "group")
    # A node that links only to itself is its own group; one that has other links is in ``links`` with its least group.
    return links.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("group").alias("group"))


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("group").alias("node"), F.col("node").alias("group")))
    least = both.groupBy("node").agg(F.min("group").alias("least"))
    return (both.join(least, "node").filter(F.col("group") > F.col("node"))
            .select(F.col("group").alias("node"), F.least("node", "least").alias("group")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("group").alias("least"))
    moved = (links.join(least, "node").filter(F.col("group") != F.col("least"))
             .select(F.col("group").alias("node"), F.col("least").alias("group")))
    return moved.unionByName(least.select("node", F.col("least").alias("group"))).distinct()


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and two combined hashes."""
    key = F.xxhash64("node", "group")
    return tuple(links.agg(F.count("*"), F.bit_xor(key), F.sum(F.shiftright(key, 24))).first())
