"""Connected components on DataFrames by alternating star contractions.

Edges are rewired towards the smallest node in reach: a large-star step links
every larger neighbour of a node to the smallest node around it, a small-star
step does the same for the smaller ones. The paths shorten by a factor each
time, so a long chain needs few rounds, and the loop ends only when a round
changes no edge: then every node hangs on the smallest node of its component.
Each step is an aggregation (combined before the shuffle) and a join; the edges
are checkpointed to the shared folder so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import work_root


def _linked(edges: DataFrame) -> DataFrame:
    """Each edge once from its larger node ``u`` to its smaller node ``v``."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction). Returns (id, component).
    """
    work_root(nodes.sparkSession)
    links = _linked(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))).checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = _linked(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = large.checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = _linked(small.unionByName(least.select("u", F.col("m").alias("v")))).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(roots, F.col("id") == F.col("u"), "left").select("id", F.coalesce("component", "id").alias("component"))
