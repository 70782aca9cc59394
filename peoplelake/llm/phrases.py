"""Phrases whose words stand together more often than apart, counted with quotient filters.

Texts are read once and stored as blocks of word numbers, each with the list of its own distinct words. Frequent words
get an id, which goes back to the blocks that hold them. Every block then counts its word sequences in a
quotient filter, and the filters' shards are merged. Pairs are counted first: a
longer phrase can only be frequent if all pairs in it are, which a bitmap of fixed size tells nearly always.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplelake.llm.quotient import QUOTIENT_BITS, Counters, permuted, restored
from peoplelake.llm.words import text_bytes, text_slices, word_hashes
from peoplelake.operators.keys import consecutive_ids
from peoplelake.sources.sinks import stored

LONGEST = 4
#: Bytes of text in a block.
BLOCK_BYTES = 4 << 20
#: Blocks whose counters one task merges, at least.
MERGED_BLOCKS = 4
#: Bits of the map of frequent pairs, 16 MB at any size of the corpus. A full map lets more sequences be counted, but never fewer.
PAIR_BITS = 27

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[_BREAKS] = _PLAIN[0x09] = 0x20
_PLAIN[65:91] = _PLAIN[97:123]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's word numbers with 0 between pieces, and its distinct words (behind language and tab) with their counts."""
    for batch in (part for whole in batches for part in text_slices(whole, "text", BLOCK_BYTES)):
        data, bounds = text_bytes(batch.column("text"))
        plain = _PLAIN[data]
        hashes, first, at = word_hashes(plain, bounds, fold=False)
        langs = batch.column("lang").dictionary_encode()
        text = np.repeat(np.arange(batch.num_rows), np.diff(first))
        lang = np.asarray(langs.indices, np.int64)[text]
        piece = np.cumsum(_BREAKS[data])[at] + text if len(at) else text
        order = np.lexsort((hashes, lang))
        new = np.ones(len(at), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (lang[order][1:] != lang[order][:-1])
        starts = np.flatnonzero(new)
        number = np.empty(len(at), np.int32)
        number[order] = np.cumsum(new)
        sample = order[starts]
        gaps = np.append(np.flatnonzero(plain == 0x20), len(plain))
        ends = np.minimum(gaps[np.searchsorted(gaps, at[sample])], bounds[1:][text[sample]])
        sizes = ends - at[sample]
        ranges = np.append(0, np.cumsum(sizes))
        flat = plain[np.repeat(at[sample] - ranges[:-1], sizes) + np.arange(ranges[-1])]
        words = pa.Array.from_buffers(pa.large_string(), len(sample), [None, pa.py_buffer(ranges.astype(np.int64)), pa.py_buffer(flat)]).cast(pa.string())
        named = pa.compute.binary_join_element_wise(langs.dictionary.take(pa.array(lang[sample])), words, "\t")
        codes = np.insert(number, np.flatnonzero(np.diff(piece)) + 1, 0)
        one = np.array([0, 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(one * len(codes), codes), pa.ListArray.from_arrays(one * len(named), named),
             pa.ListArray.from_arrays(one * len(starts), np.diff(np.append(starts, len(at))).astype(np.int64))], ["block", "codes", "words", "counts"])


def _with_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks' texts as ids of frequent words, with 0 between pieces and for all other words."""
    for batch in batches:
        for i in range(batch.num_rows):
            codes, place, ids = (batch.column(c)[i].values.to_numpy() for c in ("codes", "place", "ids"))
            known = np.zeros(max(codes.max(initial=0), place.max(initial=0) + 1) + 1, np.int64)
            known[place + 1] = ids
            text = known[codes]
            text = text[np.append(text[1:] != 0, False) | (text != 0)]  # one 0 is enough
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.array([0, len(text)]), text)], ["text"])


def _counted(lengths: list[int], bits: int, pairs=None):
    """Count the sequences of some lengths in every block; with ``pairs``, only those whose pairs may all be frequent."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("text"):
                ids = row.values.to_numpy().astype(np.uint64)
                together = ids[:-1] << np.uint64(32) | ids[1:]
                good = (ids[:-1] > 0) & (ids[1:] > 0)
                if pairs is not None:
                    spot = permuted(together, np.zeros_like(together)) >> np.uint64(64 - PAIR_BITS)
                    good &= (pairs.value[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                first, second = [], []
                for k in lengths:
                    windows = max(0, len(ids) - k + 1)
                    whole = good[:windows].copy()
                    for j in range(1, k - 1):
                        whole &= good[j:windows + j]
                    at = np.flatnonzero(whole)
                    first.append(together[at])
                    second.append(np.zeros(len(at), np.uint64) if k == 2 else ids[at + 2] << np.uint64(32) if k == 3 else together[at + 2])
                first, second = np.concatenate(first), np.concatenate(second)
                shards = Counters.of(permuted(first, second), second).shards(bits)
                if shards:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*shards), [pa.int32(), *[pa.binary()] * 4])],
                                                     ["shard", "held", "rest", "second", "n"])
    return count


def _merged(bits: int, least: int):
    """Merge the shards' filters as they come and return the sequences with ``least`` occurrences."""
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, waiting, size = [], [], 0
        for row in (row for batch in batches for row in zip(*(c.to_pylist() if k == 0 else map(_bytes, c) for k, c in enumerate(batch.columns)))):
            waiting.append(Counters.from_shard(bits, *row))
            size += len(waiting[-1].n)
            if size > max([1 << 20, *(len(w.n) for w in whole)]):  # as much again as there is
                whole, waiting, size = [Counters.merged(whole + waiting)], [], 0
        if whole or waiting:
            found = Counters.merged(whole + waiting)
            often = found.n >= least
            first, second = found.first[often], found.second[often]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (restored(first, second), second, found.n[often])], ["first", "second", "n"])
    return merge


def _bytes(value: pa.Scalar) -> pa.Buffer | bytes:
    return value.as_buffer() or b""


def _apart(filters: DataFrame, bits: int) -> DataFrame:
    """Every shard in a task of its own. Dealt by hash, some tasks would merge several, and more of them the larger the corpus is."""
    return filters.repartitionById(2**bits, F.col("shard"))


def _frequent(encoded: DataFrame, lengths: list[int], least: int, bits: int, pairs=None) -> DataFrame:
    filters = encoded.mapInArrow(_counted(lengths, bits, pairs), "shard int, held binary, rest binary, second binary, n binary")
    rows = _apart(filters, bits).mapInArrow(_merged(bits, least), "first bigint, second bigint, n bigint")
    low = F.lit(2**32 - 1)
    ids = F.array(F.shiftrightunsigned("first", 32), F.col("first").bitwiseAND(low), F.shiftrightunsigned("second", 32), F.col("second").bitwiseAND(low))
    return rows.select(F.filter(ids, lambda x: x > 0).alias("gram"), F.col("n").alias("a"), "first")


def _pair_map(spark, pairs: DataFrame):
    """Which places of a map of fixed size frequent pairs fall on, for all tasks."""
    def spots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column(0).to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array((permuted(first, np.zeros_like(first)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64))], ["spot"])
    marked = pairs.select("first").mapInArrow(spots, "spot bigint").groupBy(F.bitmap_bucket_number(F.col("spot") + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("spot") + 1)).alias("bits"))
    whole = np.zeros(2**PAIR_BITS // 8, np.uint8)
    for bucket, bits in marked.toLocalIterator():  # at most 4096 rows of 4 kB
        whole[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, np.uint8)
    return spark.sparkContext.broadcast(whole)


def _parts(gram: Column, shortest: int) -> Column:
    """All shorter runs of at least ``shortest`` words within a phrase."""
    def runs(k: int) -> Column:
        return F.when(F.size(gram) > k, F.transform(F.sequence(F.lit(1), F.size(gram) - k + 1), lambda at: F.slice(gram, at, F.lit(k))))

    return F.flatten(F.array_compact(F.array(*map(runs, range(shortest, LONGEST)))))


def mine_phrases(docs: DataFrame, least: int = 30, kept: int = 2000) -> DataFrame:
    """The ``kept`` strongest phrases of two to four words of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang; a null language is ``und``, a null text is empty, and repeated rows count each. Words are in lower case (A-Z only),
    and no phrase goes across punctuation or line ends. ``a`` is how often a phrase occurs, at least ``least`` times, and n the number of
    words in its language. Of all ways to cut it in two, the one with the lowest score counts: two million times a over l + r, the
    occurrences of both parts, rounded down. Phrases within a longer one that has at least 80 % of their occurrences are left out.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    blocks = stored(texts.mapInArrow(_blocks, "block string, codes array<int>, words array<string>, counts array<bigint>"))
    words = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("w.words").agg(F.sum("w.counts").alias("n"))
    words = words.select("words", F.regexp_extract("words", r"(?s)^(.*)\t", 1).alias("lang"), "n").checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = consecutive_ids(words.where(F.col("n") >= least), "id")

    held = blocks.select("block", F.posexplode("words").alias("place", "words")).join(known.select("words", "id"), "words")
    answers = held.groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("a")).select("block", "a.place", F.col("a.id").alias("ids"))
    encoded = stored(blocks.select("block", "codes").join(answers, "block").select("codes", "place", "ids").mapInArrow(_with_ids, "text array<bigint>"))
    bits = min(QUOTIENT_BITS, max(3, int(encoded.count() // MERGED_BLOCKS).bit_length()))
    pairs = _frequent(encoded, [2], least, bits).checkpoint()
    longer = _frequent(encoded, [3, 4], least, bits, _pair_map(spark, pairs))
    phrases = pairs.unionByName(longer).drop("first").checkpoint()

    seen = phrases.unionByName(known.select(F.array("id").alias("gram"), F.col("n").alias("a")))
    cuts = phrases.select("gram", "a", F.explode(F.sequence(F.lit(1), F.size("gram") - 1)).alias("k")).select(
        "gram", "a", "k", F.slice("gram", F.lit(1), F.col("k")).alias("head"), F.slice("gram", F.col("k") + 1, F.lit(LONGEST)).alias("tail"))
    cuts = (cuts.join(seen.select(F.col("gram").alias("head"), F.col("a").alias("l")), "head")
            .join(seen.select(F.col("gram").alias("tail"), F.col("a").alias("r")), "tail"))
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.groupBy("gram", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    within = phrases.select(F.explode(_parts(F.col("gram"), 2)).alias("gram"), F.col("a").alias("whole")).groupBy("gram").agg(F.max("whole").alias("whole"))
    free = scored.join(within, "gram", "left").where("whole is null or 100 * whole < 80 * a")

    spelt = free.select("gram", F.posexplode("gram").alias("at", "id")).join(known.select("id", "words", "lang"), "id")
    spelt = spelt.groupBy("gram").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", F.substring_index("words", "\t", -1).alias("w")))).alias("w"))
    named = free.join(spelt, "gram").select("lang", F.array_join("w.w", " ").alias("phrase"), "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first of every share of a language come first, so that a large language isn't sorted in one task.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(2**bits))).orderBy(*order)
    best = named.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= kept)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= kept)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
