"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelake.session import ensure_checkpointing

#: Links that one task takes at least, so that rounds over few links don't write thousands of tiny files.
TASK_LINKS = 250_000


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node with a link to another: the smallest node reachable from it.

    In each round all links of a node are hung on its smallest neighbour, first those to larger nodes,
    then those to smaller ones, until every component is a star around its root. A node's
    neighbours are never gathered: only their minimum is. Self-links, nulls and repeated links don't matter.
    """
    ensure_checkpointing(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 2**40)).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        seen, tasks = state, 4 + state[0] // TASK_LINKS
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).distinct().coalesce(tasks).checkpoint()
