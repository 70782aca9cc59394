"""Breadth-first walks over a reporting graph held as an edge table.

Each step is one join of the current frontier with the edges and one
anti-join with what has been reached, so work per step grows with the
frontier, not with the whole graph. The loop runs once per level of the
hierarchy; every step's new rows are checkpointed to the shared checkpoint
folder (each once; the reached set is the union of those steps), which keeps
plans short and lets a lost executor recompute only the last step. Cycles end the walk because nothing new is
reached.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelake.session import ensure_checkpointing


def _freeze(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def levels_to_top(edges: DataFrame, child: str = "emp_id", parent: str = "manager_id") -> DataFrame:
    """For every child with an edge: the fewest edges up to a top (an id with
    no parent edge) and the smallest top reached at that distance.

    Returns (child, levels, top_id); both NULL when no top is reachable.
    """
    ensure_checkpointing(edges.sparkSession)
    e = edges.select(F.col(child).alias("c"), F.col(parent).alias("p")).distinct()
    e = _freeze(e)
    tops = e.select(F.col("p").alias("node")).distinct().join(
        e.select(F.col("c").alias("node")).distinct(), "node", "left_anti")
    frontier = _freeze(tops.select("node", F.col("node").alias("top_id"), F.lit(0).alias("levels")))
    steps = [frontier]
    level = 0
    while not frontier.isEmpty():
        level += 1
        reached = reduce(DataFrame.unionByName, steps)
        step = (frontier.join(e, frontier["node"] == e["p"])
                .select(F.col("c").alias("node"), "top_id")
                .join(reached.select("node"), "node", "left_anti")
                .groupBy("node").agg(F.min("top_id").alias("top_id"))
                .withColumn("levels", F.lit(level)))
        frontier = _freeze(step)
        steps.append(frontier)
    reached = reduce(DataFrame.unionByName, steps)
    children = e.select(F.col("c").alias("node")).distinct()
    result = children.join(reached.filter(F.col("levels") > 0), "node", "left")
    return result.select(F.col("node").alias(child), F.col("levels").cast("int").alias("levels"),
                         F.col("top_id").cast("int").alias("top_id"))


def descendants(edges: DataFrame, child: str = "emp_id", parent: str = "manager_id") -> DataFrame:
    """All (ancestor, descendant, distance) pairs: every id reachable downward
    from an ancestor in one or more edges, at its shortest distance, the
    ancestor itself excluded even when a cycle leads back to it.

    An id with one parent is reached only through it, and so once from each ancestor. Only
    ids with several parents are compared with the pairs found before.
    """
    ensure_checkpointing(edges.sparkSession)
    e = edges.select(F.col(child).alias("c"), F.col(parent).alias("p")).where(F.col("c") != F.col("p")).distinct()
    parents = e.groupBy("c").agg(F.count(F.lit(1)).alias("parents"))
    e = _freeze(e.join(parents, "c").select("c", "p", (F.col("parents") > 1).alias("again")))
    frontier = _freeze(e.select(F.col("p").alias("anc"), F.col("c").alias("node"), F.lit(1).alias("dist"), "again"))
    steps = [frontier]
    dist = 1
    while not frontier.isEmpty():
        dist += 1
        found = (frontier.select("anc", "node").join(e, F.col("node") == F.col("p"))
                 .select("anc", F.col("c").alias("node"), "again")
                 .where(F.col("anc") != F.col("node")))
        reached = reduce(DataFrame.unionByName, steps).where("again").select("anc", "node")
        new = found.where("again").distinct().join(reached, ["anc", "node"], "left_anti")
        frontier = _freeze(found.where(~F.col("again")).unionByName(new).select("anc", "node", F.lit(dist).alias("dist"), "again"))
        steps.append(frontier)
    return reduce(DataFrame.unionByName, steps).drop("again")
