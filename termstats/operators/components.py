"""Connected components of a graph too large for one task or the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.session import materialize


def _least(edges: DataFrame) -> DataFrame:
    """For each node, the least of itself and its neighbours."""
    return edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of an edge.

    Alternates two steps: each node links its greater neighbours, then its lesser
    ones, to the least node around it. Chains thereby shrink by a factor per round,
    however long they are. A node with many neighbours costs a partial aggregate
    and one side of a join, never a group in memory.
    """
    links = materialize(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node != other").distinct())
    state = None
    while True:
        both = links.union(links.select("other", "node"))
        large = both.join(_least(both), "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.where("node != other").distinct()
        small = large.join(_least(large), "node").select("node", "other", "least")
        moved = small.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = materialize(small.select("node", F.col("least").alias("other")).union(moved).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).union(roots)
