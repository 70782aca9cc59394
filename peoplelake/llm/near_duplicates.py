"""Near-duplicate documents by word shingles: signatures of b-bit minima and a multi-index Hamming join.

A document's set is its distinct runs of five words. Its signature has 64 slots, each the low 16
bits of the set's minimum under one of 64 hash functions; two sets differ in a slot with a chance of
one less their similarity. Signatures are cut into 16 chunks of 4 slots. If two differ in at most 31 slots,
some chunk has at most one differing slot (16 chunks with two each make 32). So every document
is filed under each chunk with each one of its slots left out, and all pairs of signatures within
31 slots share a key. Sets of similarity 0.75 lie beyond that with a chance of about 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from peoplelake.llm.components import component_roots
from peoplelake.llm.words import mix, runs_of, text_bytes, text_slices, word_hashes
from peoplelake.session import ensure_checkpointing

WORDS, SLOTS, CHUNK, DISTANCE = 5, 64, 4, 31
#: Shingles that documents compared with each other in one task have at most, a document counting as BASE more.
TILE, BASE = 2_000_000, 2_000
#: Up to this many ids are broadcast to pick out their documents; more are joined by key.
BROADCAST_IDS = 2_000_000

_SALTS = np.random.default_rng(6).integers(1, 2**63, SLOTS, dtype=np.int64).astype(np.uint64) | np.uint64(1)


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, first, _ = word_hashes(*text_bytes(batch.column("text")))
    return runs_of(hashes, first, WORDS)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        runs, ends = _sets(batch)
        sizes = np.diff(ends)
        some, heads = np.flatnonzero(sizes), ends[:-1][sizes > 0]
        slots = np.zeros((len(sizes), SLOTS), np.uint16)
        prints = np.zeros((len(sizes), 2), np.uint64)
        if len(some):
            for k, salt in enumerate(_SALTS):
                values = runs * salt
                values ^= values >> np.uint64(32)
                values *= np.uint64(0x9E3779B97F4A7C15)
                slots[some, k] = np.minimum.reduceat(values, heads) >> np.uint64(24) & np.uint64(0xFFFF)
            for k in range(2):
                prints[some, k] = np.add.reduceat(mix(runs ^ _SALTS[k]), heads)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(prints[:, k].view(np.int64)) for k in range(2)),
             pa.array([row.tobytes() for row in slots], pa.binary())], ["doc_id", "n_shingles", "print_a", "print_b", "signature"])


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        runs, ends = _sets(batch)
        raw, at = runs.tobytes(), (ends * 8).tolist()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([raw[a:b] for a, b in zip(at, at[1:])], pa.binary())],
                                         ["doc", "members"])


def _file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature's keys: every chunk with one slot left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        slots = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SLOTS).astype(np.uint64)
        keys = np.empty((len(slots), SLOTS), np.uint64)
        for out in range(SLOTS):
            key = np.full(len(slots), np.uint64(out + 1))
            for k in range(out - out % CHUNK, out - out % CHUNK + CHUNK):
                if k != out:
                    key = mix(key * np.uint64(65599) + slots[:, k] + np.uint64(1))
            keys[:, out] = key
        doc = np.repeat(np.asarray(batch.column("doc")), SLOTS)
        for at in range(0, len(doc), 1 << 18):
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)[at:at + (1 << 18)].view(np.int64)),
                                              pa.array(doc[at:at + (1 << 18)])], ["key", "doc"])


@F.pandas_udf(IntegerType())
def _differing(a: pd.Series, b: pd.Series) -> pd.Series:
    """Slots in which two signatures differ."""
    if a.empty:
        return pd.Series([], dtype="int32")
    x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, SLOTS) for s in (a, b))
    return pd.Series((x != y).sum(axis=1).astype(np.int32))


@F.pandas_udf(LongType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    """Members that two sets, stored as ascending 64-bit values, have in common."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(a, b)], dtype="int64")


def _similar(size_a, size_b, shared):
    """Whether the similarity is at least 0.75, in whole numbers."""
    return 100 * shared >= 75 * (size_a + size_b - shared)


def _could_be(size_a, size_b):
    return 4 * F.least(size_a, size_b) >= 3 * F.greatest(size_a, size_b)


def _links(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) that are similar: by size, by signature, then by their full sets."""
    side = lambda x: classes.select(F.col("doc").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("signature").alias(f"s_{x}"))
    near = (pairs.join(side("a"), "a").join(side("b"), "b").where(_could_be(F.col("n_a"), F.col("n_b")))
            .where(_differing("s_a", "s_b") <= DISTANCE).select("a", "b", "n_a", "n_b"))
    full = near.join(sets.select(F.col("doc").alias("a"), F.col("members").alias("m_a")), "a").join(
        sets.select(F.col("doc").alias("b"), F.col("members").alias("m_b")), "b")
    return full.where(_similar(F.col("n_a"), F.col("n_b"), _shared("m_a", "m_b"))).select("a", "b")


def _tile_links(key, table):
    """Links between documents of part ``row`` and part ``column`` that lie in one cluster but in different groups."""
    _, _, row, column = (k.as_py() for k in key)
    part, cluster, root, doc = (table[c].to_numpy().copy() for c in ("part", "cluster", "root", "doc"))
    slots = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, SLOTS)
    members = [np.frombuffer(m, np.uint64) for m in table["members"].to_pylist()]
    sizes = np.array([len(m) for m in members])
    others, found = np.flatnonzero(part == column), []
    for i in np.flatnonzero(part == row).tolist():
        j = others[(cluster[others] == cluster[i]) & (root[others] != root[i]) & ((doc[others] > doc[i]) | (row != column))]
        j = j[4 * np.minimum(sizes[j], sizes[i]) >= 3 * np.maximum(sizes[j], sizes[i])]
        for k in j[(slots[j] != slots[i]).sum(axis=1) <= DISTANCE].tolist():
            if root[k] != root[i] and _similar(sizes[i], sizes[k], len(np.intersect1d(members[i], members[k], assume_unique=True))):
                found.append((doc[i], doc[k]))
                root[root == root[k]] = root[i]  # one group now, which needs no further comparison
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a word-shingle similarity of 0.75 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept, true for one document
    of each group. Null and blank texts have no shingles and are linked with nothing; other columns are not
    read. Rows of equal doc_id are one document; without one, a row is kept unless its text is another's.

    Equal sets become one class first, so exact copies cost nothing. Under each key all classes are
    compared with the smallest; most groups are whole then. Classes that share a key but are still apart form
    clusters, which are compared in full, large ones in tiles of bounded size that return links alone. No pair is
    left out; comparisons grow with the square of a cluster, so only where many texts are alike but not linked.
    """
    ensure_checkpointing(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sketches = texts.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, signature binary").checkpoint()
    same = ["n_shingles", "print_a", "print_b"]
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
               .agg(F.min("doc_id").alias("doc"), F.first("signature").alias("signature")).checkpoint())
    keys = classes.select("doc", "signature").mapInArrow(_file, "key bigint, doc bigint")
    pivots = keys.groupBy("key").agg(F.min("doc").alias("pivot"), F.max("doc").alias("last")).where("pivot < last").drop("last")
    filed = keys.join(pivots, "key").checkpoint()

    ids = filed.select(F.col("doc").alias("doc_id")).distinct().checkpoint()
    few = ids.count() <= BROADCAST_IDS
    sets = texts.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi").mapInArrow(_members, "doc bigint, members binary")
    sets = sets.dropDuplicates(["doc"]).checkpoint()

    links = _links(filed.where("doc != pivot").select(F.col("pivot").alias("a"), F.col("doc").alias("b")).distinct(), classes, sets).checkpoint()
    roots = component_roots(links, "a", "b")
    placed = filed.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    apart = placed.groupBy("key").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low < _high").select("key")
    rest = placed.join(apart, "key").checkpoint()

    lows = rest.groupBy("key").agg(F.min("doc").alias("low"))
    together = component_roots(rest.join(lows, "key").select("doc", "low").distinct(), "doc", "low")
    near = (rest.select("doc", "root").distinct().join(together.withColumnsRenamed({"node": "doc", "root": "cluster"}), "doc")
            .join(classes, "doc").select("doc", "root", "cluster", "signature", (F.col("n_shingles") + BASE).alias("weight")).checkpoint())
    bins = max(1, -(-(near.agg(F.sum("weight")).first()[0] or 0) // TILE))
    loads = near.groupBy("cluster").agg(F.ceil(F.sum("weight") / TILE).cast("int").alias("parts"))
    tiled = (near.join(loads, "cluster").withColumn("part", F.pmod(F.xxhash64("doc"), "parts").cast("int"))
             .withColumn("large", F.col("parts") > 1)
             .withColumn("place", F.when(F.col("large"), F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins))))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("row", F.least("part", "other")).withColumn("column", F.greatest("part", "other"))
             .drop("weight", "parts", "other").join(sets, "doc"))
    tiles = tiled.groupBy("large", "place", "row", "column").applyInArrow(_tile_links, "a bigint, b bigint")
    linked = component_roots(links.union(tiles), "a", "b")

    named = classes.join(linked.withColumnRenamed("node", "doc"), "doc", "left").select(
        *same, F.coalesce("root", "doc").alias("component_id"))
    out = sketches.select("doc_id", *same).join(named, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; all columns stay.

    Rows without a doc_id, or with one that other rows have too, are told apart by their text: equal texts
    count once, and different texts under one doc_id are judged each for itself. Rows without words all stay.
    """
    ensure_checkpointing(docs.sparkSession)
    few = lambda ids: F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id", F.lit(True).alias("_repeated")).checkpoint()
    if unclear.isEmpty():
        return docs.join(few(_dropped(docs)), "doc_id", "left_anti").select(*docs.columns)
    by_text = F.col("doc_id").isNull() | F.coalesce("_repeated", F.lit(False))
    print_of = F.when(F.col("text").rlike(r"[^\x09-\x0D\x20]"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62))
    rows = docs.join(few(unclear.where("doc_id is not null")), "doc_id", "left").withColumn("_by_text", by_text)
    rows = rows.withColumn("_id", F.when(F.col("_by_text"), print_of).otherwise(F.col("doc_id")))
    gone = _dropped(rows.select(F.col("_id").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_id")
    left = rows.join(few(gone), "_id", "left_anti")
    copied = F.col("_by_text") & F.col("_id").isNotNull()
    return left.where(~copied).unionByName(left.where(copied).dropDuplicates(["_id"])).select(*docs.columns)


def _dropped(docs: DataFrame) -> DataFrame:
    """The doc_ids that ``near_duplicate_groups`` does not keep."""
    return near_duplicate_groups(docs).where("not kept and doc_id is not null").select("doc_id").checkpoint()
