"""Near-duplicate embeddings by lattice hashing with the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from peoplelake.llm.components import component_roots
from peoplelake.llm.vectors import unit_rows, usable
from peoplelake.llm.words import mix
from peoplelake.session import ensure_checkpointing

#: Hash tables, lattice points joined to one cell, the cells' size, and neighbouring cells probed in each table.
TABLES, POINTS, SCALE, PROBES = 6, 3, 2.0, 6


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: from a lattice point to its neighbours."""
    whole = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in zip(whole, product(combinations(range(8), 2), product((1, -1), repeat=2))):
        row[i], row[j] = a, b
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.concatenate([whole, halves[(halves < 0).sum(axis=1) % 2 == 0]])


_STEPS = _shortest()


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to each row: of whole numbers with an even sum, or those moved by one half."""
    def even(y: np.ndarray) -> np.ndarray:
        near = np.round(y)
        off = y - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a)**2).sum(axis=1) <= ((x - b)**2).sum(axis=1))[:, None], a, b)


def _cells(points: np.ndarray, table: int) -> np.ndarray:
    key = np.full(len(points), np.uint64(table + 1))
    for column in (2 * points).astype(np.int64).astype(np.uint64).T:
        key = mix(key * np.uint64(65599) + column)
    return key.view(np.int64)


def _file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's cell in every table (``home``), and the neighbouring cells it lies closest to."""
    for batch in (b.slice(at, 4096) for b in batches for at in range(0, b.num_rows, 4096)):
        rows, ids = unit_rows(batch.column("embedding")), np.asarray(batch.column("vec"))
        for table in range(TABLES):
            r = np.random.default_rng([8, table])
            x = rows @ r.normal(size=(rows.shape[1], 8 * POINTS)) / SCALE + r.uniform(0, 2, 8 * POINTS)
            split = x.reshape(-1, 8)
            point = nearest_points(split)
            gain = ((split - point) @ _STEPS.T).reshape(len(rows), -1)
            point = point.reshape(len(rows), -1)
            keys = [_cells(point, table)]
            for move in np.argpartition(-gain, PROBES, axis=1)[:, :PROBES].T:
                moved = point.reshape(len(rows), POINTS, 8).copy()
                moved[np.arange(len(rows)), move // len(_STEPS)] += _STEPS[move % len(_STEPS)]
                keys.append(_cells(moved.reshape(len(rows), -1), table))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.tile(ids, len(keys))), pa.array(np.arange(len(ids) * len(keys)) < len(ids))],
                ["cell", "vec", "home"])


@F.pandas_udf(DoubleType())
def _cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    if a.empty:
        return pd.Series([], dtype="float64")
    x, y = (unit_rows(pa.array(s, pa.list_(pa.float64()))) for s in (a, b))
    return pd.Series((x * y).sum(axis=1))


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """Vectors linked by a cosine of ``least`` or more, and the groups that the links form.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id reachable) and
    kept, true for one vector of a group. Vectors that are null, zero or hold null or non-finite
    components are linked with nothing; the others must have one length.

    Equal vectors are one class with a count. Classes are filed under the lattice cells of several random
    projections; a pair is compared if one lies in a cell that the other lies in or close to.
    """
    ensure_checkpointing(embeddings.sparkSession)
    good = embeddings.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    classes = good.groupBy("embedding").agg(F.min("vec_id").alias("vec"), F.count(F.lit(1)).alias("copies")).where("vec is not null").checkpoint()
    filed = classes.select("vec", "embedding").mapInArrow(_file, "cell bigint, vec bigint, home boolean").checkpoint()
    near = filed.where("home").select("cell", F.col("vec").alias("a")).join(filed.select("cell", F.col("vec").alias("b")), "cell")
    pairs = near.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda x: classes.select(F.col("vec").alias(x), F.col("embedding").alias(f"v_{x}"), F.col("copies").alias(f"n_{x}"))
    links = (pairs.join(side("a"), "a").join(side("b"), "b").where(_cosine("v_a", "v_b") >= least)
             .select("a", "b", "n_a", "n_b").checkpoint())
    counts = (links.select(F.col("a").alias("vec"), F.col("n_b").alias("n")).union(links.select("b", "n_a"))
              .groupBy("vec").agg(F.sum("n").alias("others")))
    roots = component_roots(links, "a", "b").withColumnRenamed("node", "vec")
    named = classes.join(counts, "vec", "left").join(roots, "vec", "left").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec").alias("component"))
    component = F.coalesce("component", "vec_id")
    return embeddings.select("vec_id", "embedding").join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
