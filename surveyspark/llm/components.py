"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.shared import saved


def _lowest(pairs: DataFrame) -> DataFrame:
    """For each ``u`` the lowest of itself and its neighbours ``v``."""
    return pairs.groupBy("u").agg(F.min("v").alias("lowest")).select("u", F.least("u", "lowest").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest node around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("lowest").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    lowest = _lowest(edges)
    moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("lowest").alias("v"))
    return moved.union(lowest.select("u", F.col("lowest").alias("v"))).where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest reachable node) of a link table.

    ``links`` has two columns of one integer type, in either direction; repeats,
    links of a node to itself and links with a null are harmless and add no node.
    Large-star and small-star steps alternate until the links stay the same;
    then each node hangs on the lowest of its component.  A step keeps no list of
    a node's neighbours, only their minimum, which is taken before the shuffle,
    so a node with very many links is safe.  Each round is written to the shared
    folder and starts from those files.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
    edges, before = saved(edges.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        edges, before = saved(_small_star(_large_star(edges)), "links"), now
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
