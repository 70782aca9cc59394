"""Approximate nearest neighbours: stable random projections indexed by kd-trees, with a chi-square stopping test.

A Gaussian projection to m dimensions turns the distance d of two vectors into one whose square, over d squared, follows a
chi-square law with m degrees of freedom. Neighbours are therefore visited by their projected distance and
verified on the original vectors, until a nearer one would very likely have come earlier.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplelake.llm.vectors import unit_rows, usable

#: Projected dimensions (an even number), vectors in a leaf, and the wanted chance that no nearer vector is missed.
DIMENSIONS, LEAF, CHANCE = 8, 64, 0.985
#: Rows of the table and queries that meet in one task.
ROWS, QUERIES = 8192, 4096


def chi_square_below(x: np.ndarray) -> np.ndarray:
    """The chance that a chi-square variable with ``DIMENSIONS`` degrees of freedom is below ``x``."""
    half = np.asarray(x) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIMENSIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of ``points`` by leaf of a kd-tree, which halves the widest dimension until leaves are small."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        spread = np.ptp(points[rows], axis=0)
        if len(rows) <= LEAF or not spread.any():
            leaves.append(rows)
            continue
        half = len(rows) // 2
        order = np.argpartition(points[rows, int(spread.argmax())], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return leaves


def search(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, neighbour, cosine) of each query's ``k`` nearest rows found, nearest first, ties to smaller ids."""
    projection = np.random.default_rng(5).normal(size=(rows.shape[1], DIMENSIONS))
    points, wanted = rows @ projection, queries @ projection
    leaves = kd_leaves(points)
    low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    leaf_rows, leaf_ids = [rows[leaf] for leaf in leaves], [ids[leaf] for leaf in leaves]
    found = []
    for query, own, at in zip(queries, query_ids, wanted):
        gaps = (np.maximum(np.maximum(low - at, at - high), 0)**2).sum(axis=1)
        near, names = np.zeros(0), np.zeros(0, np.int64)
        for leaf in np.argsort(gaps, kind="stable"):
            if len(near) == k and chi_square_below(gaps[leaf] / max(2 - 2 * near[-1], 1e-12)) >= CHANCE:
                break
            # Summed in one order for every row, so that equal vectors get equal cosines.
            near = np.concatenate([near, (leaf_rows[leaf] * query).sum(axis=1)])
            names = np.concatenate([names, leaf_ids[leaf]])
            other = names != own
            best = np.lexsort((names[other], -near[other]))[:k]
            near, names = near[other][best], names[other][best]
        found += zip([int(own)] * len(near), names.tolist(), near.tolist())
    return found


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of ``embeddings`` by cosine for each of ``queries``, the query's own id excluded.

    Both have vec_id and embedding; returns query_id, rank from 1, vec_id and score. Vectors that are null, zero
    or hold null or non-finite components take no part, nor do rows without an id. Of equal vectors only
    the k + 1 smallest ids can be among the nearest, so the others are left out first. Rows and queries are
    dealt into blocks that meet pairwise, each with a tree of its own; the nearest of all blocks are merged.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")

    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = clean(embeddings).dropDuplicates(["vec_id"]).withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n")
    asked = clean(queries).dropDuplicates(["vec_id"])
    row_blocks, query_blocks = max(1, -(-rows.count() // ROWS)), max(1, -(-asked.count() // QUERIES))

    def deal(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    def meet(left, right):
        found = []
        if left.num_rows and right.num_rows:
            found = search(unit_rows(left["embedding"]), np.asarray(left["vec_id"]), unit_rows(right["embedding"]), np.asarray(right["vec_id"]), k)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    blocks = ["_row_block", "_query_block"]
    left = deal(rows, "_row_block", row_blocks, "_query_block", query_blocks).groupBy(*blocks)
    right = deal(asked, "_query_block", query_blocks, "_row_block", row_blocks).groupBy(*blocks)
    found = left.cogroup(right).applyInArrow(meet, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
