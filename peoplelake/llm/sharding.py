"""Balanced shards from sampled splitters over the range of record keys."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelake.llm.numbering import number_within
from peoplelake.session import ensure_checkpointing

#: Ranges for each shard, and sampled keys for each range.
RANGES, SAMPLES = 256, 16


def _deal(sizes: list[tuple[float, int]], shards: int) -> tuple[list[int], list[tuple[float, int]]]:
    """The shard of each (size, number), dealt to the lightest shard, largest first, and the shards' loads as a heap."""
    shard_of, load = [0] * len(sizes), [(0, s) for s in range(shards)]
    for at in sorted(range(len(sizes)), key=lambda k: (-sizes[k][0], sizes[k][1])):
        have, shard_of[at] = load[0]
        heapq.heapreplace(load, (have + sizes[at][0], shard_of[at]))
    return shard_of, load


def pieces_of_keys(sizes: dict[int, int], shards: int, share: float, least: float) -> dict[int, int]:
    """Into how many pieces each large key is cut so that no shard gets more than its ``share`` of them.

    Keys stay whole as long as they fit side by side; then the largest piece of the fullest shard is halved. Pieces of
    up to ``least`` are small enough for any balance.
    """
    pieces = dict.fromkeys(sizes, 1)
    while pieces:
        parts = [(sizes[k] / n, k) for k, n in pieces.items() for _ in range(n)]
        shard_of, load = _deal(parts, shards)
        most, full = max(load)
        size, key = max(p for p, s in zip(parts, shard_of) if s == full)
        if most <= share + least or size <= least:
            break
        pieces[key] *= 2
    return pieces


def split_by_size(records: DataFrame, key: str, tie: str, size: str, shards: int, ranges: int = RANGES,
                  samples: int = SAMPLES) -> DataFrame:
    """Add ``shard``: records dealt into ``shards`` parts with nearly equal sums of ``size``.

    About ``shards * ranges * samples`` keys are sampled, each record with a chance in
    proportion to its size; their quantiles split the keys into ranges. Every range is
    measured, one of more than twice the wanted size is subdivided by a hash of the key, a key that alone has more than that
    becomes a part of its own, and the parts go to the lightest shard, largest first. Records of equal
    key, a 64-bit integer, stay together unless that would unbalance the shards; then they are cut by a hash of ``tie``. All tables
    on the driver have a size set by the parameters. An empty table gives an empty result.
    """
    ensure_checkpointing(records.sparkSession)
    rows = records.checkpoint()
    total = rows.agg(F.sum(size)).first()[0] or 0
    wanted = total / (shards * ranges)
    chance = F.pmod(F.xxhash64(F.lit("sample"), tie), F.lit(2**31)) / 2**31
    drawn = rows.where(chance < F.col(size) * float(samples / max(wanted, 1e-9))).select(key)
    keys = np.sort(np.array([r[0] for r in drawn.toLocalIterator()], np.int64))
    splitters = np.unique(keys[samples - 1::samples])

    @F.pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, values.to_numpy(), "left").astype(np.int32))

    ranged = rows.withColumn("_range", range_of(key))
    sizes = {r[0]: r[1] for r in ranged.groupBy("_range").agg(F.sum(size)).collect()}
    over = {r: int(np.ceil(n / wanted)) for r, n in sizes.items() if n > 2 * wanted}
    cuts = np.ones(len(splitters) + 1, np.int64)
    cuts[list(over)] = list(over.values())
    first = np.append(0, np.cumsum(cuts))
    large = ranged.where(F.col("_range").isin(list(over))).groupBy(key).agg(F.sum(size).alias("_sum")).where(F.col("_sum") > 2 * wanted)
    pieces = pieces_of_keys({r[0]: r[1] for r in large.collect()} if over else {}, shards, total / shards, 2 * wanted)
    heavy = np.array(sorted(pieces), np.int64)
    pieces = np.array([pieces[k] for k in heavy.tolist()] + [1], np.int64)
    own = first[-1] + np.cumsum(pieces) - pieces

    @F.pandas_udf("long")
    def part_of(found: pd.Series, keys: pd.Series, by_key: pd.Series, by_tie: pd.Series) -> pd.Series:
        at = np.searchsorted(heavy, keys.to_numpy())
        alone = np.append(heavy, 0)[at] == keys.to_numpy() if len(heavy) else np.zeros(len(keys), bool)
        alone &= at < len(heavy)
        return pd.Series(np.where(alone, own[at] + by_tie.to_numpy() % pieces[at], first[found] + by_key.to_numpy() % cuts[found]))

    spread = [F.pmod(F.xxhash64(F.lit("part"), c), F.lit(2**40)) for c in (key, tie)]
    parts = ranged.withColumn("_part", part_of("_range", key, *spread))
    shard_of = np.zeros(own[-1] + 1, np.int32)
    measured = [(n, part) for part, n in parts.groupBy("_part").agg(F.sum(size)).collect()]
    shard_of[[part for _, part in measured]] = _deal(measured, shards)[0]

    @F.pandas_udf("int")
    def dealt(found: pd.Series) -> pd.Series:
        return pd.Series(shard_of[found])

    return parts.withColumn("shard", dealt("_part")).drop("_range", "_part")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Documents in ``shards`` parts of nearly equal bytes, each numbered 0, 1, ... by ``slot``.

    A document's size is its text's UTF-8 bytes plus 1; a null text has none. Documents of equal text
    share a shard unless that would make it larger than the others. ``grown_shard`` is null: balance by bytes, unlike
    hashing of keys, does not say which documents one more shard would take.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("_key"))
    numbered = number_within(split_by_size(rows, "_key", "doc_id", "size", shards), "shard", "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))
