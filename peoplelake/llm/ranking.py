"""Ranked lexical search with bit-sliced Bloom signatures.

The index holds documents in groups of similar length. A document's terms set bits of its signature, and the
group's signatures are stored by bit: one row of bits tells which documents have it set. For a query term the
rows of its bits are combined, which finds every document that holds it and few others. Terms
that occur often have further bits for two, four and more occurrences. Summing the weights of the
terms found gives more than any document's score can be, so only documents that might
still be among the best are read, split into terms and scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplelake.llm.words import mix, text_bytes, text_slices, word_hashes
from peoplelake.sources.sinks import stored

#: Signature bits per entry of the longest document of a group, and bits set for each entry.
BITS, SET = 10, 3
#: Numbers of occurrences that have bits of their own.
LEVELS = np.array([1, 2, 4, 8])
#: Most documents of a group, and the fewest before a much shorter one starts a new group.
GROUP, FEW = 1024, 8
#: Queries are answered in blocks of about this many terms.
QUERY_TERMS = 20_000
_INDEX = "ids array<bigint>, texts array<string>, n array<bigint>, width int, bits binary, terms binary, df binary"

_PLAIN = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _PLAIN[_low:_high] = np.arange(_low, _high)
_PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and the n + 1 offsets of the texts."""
    data, bounds = text_bytes(texts)
    return word_hashes(_PLAIN[data], bounds, fold=False)[:2]


def _spots(terms: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The places of a term's bits for one number of occurrences."""
    key = mix(terms + np.uint64(level + 1))
    return [(mix(key + np.uint64(i)) % np.uint64(width)).astype(np.int64) for i in range(SET)]


def _distinct(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by ``columns`` and then ``keys``, and where new values start in it."""
    order = np.lexsort((keys, *columns))
    new = np.ones(len(keys), bool)
    new[1:] = np.any([c[order][1:] != c[order][:-1] for c in (keys, *columns)], axis=0)
    return order, np.flatnonzero(new)


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of all documents in groups; the first group of a slice also has the slice's terms and their documents."""
    for batch in (part for whole in batches for part in text_slices(whole, "text", 4 << 20)):
        hashes, first = _terms(batch.column("text"))
        n = np.diff(first)
        order, starts = _distinct(hashes, np.repeat(np.arange(len(n)), n))
        doc, term, tf = np.repeat(np.arange(len(n)), n)[order][starts], hashes[order][starts], np.diff(np.append(starts, len(order)))
        terms, df = np.unique(term, return_counts=True)
        entries = np.bincount(doc, np.searchsorted(LEVELS, tf, "right"), len(n)).astype(np.int64)
        by, at = np.argsort(-entries, kind="stable"), 0
        while at < len(n):
            size = entries[by[at:at + GROUP]]
            to = at + max(min(FEW, len(size)), int(np.searchsorted(-size, -size[0] // 2, "right")))
            docs, width = by[at:to], int(max(size[0], 1)) * BITS
            row = np.full(len(n), -1)
            row[docs] = np.arange(len(docs))
            signs = np.zeros((width, len(docs)), bool)
            for level, least in enumerate(LEVELS):
                held = np.flatnonzero((row[doc] >= 0) & (tf >= least))
                for spot in _spots(term[held], level, width):
                    signs[spot, row[doc[held]]] = True
            one, rows = np.array([0, 1]), batch.take(pa.array(docs))
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(one * len(docs), c) for c in (rows.column("doc_id"), rows.column("text"), n[docs])),
                 pa.array([width], pa.int32()), pa.array([np.packbits(signs, axis=1).tobytes()], pa.binary()),
                 *(pa.array([x.tobytes() if not at else None], pa.binary()) for x in (terms, df))],
                ["ids", "texts", "n", "width", "bits", "terms", "df"])
            at = to


def _frequencies(terms: np.ndarray):
    """How many documents hold each of the query terms."""
    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, df in zip(*map(pa.Array.to_pylist, batch.columns)):
                known, df = np.frombuffer(known, np.uint64), np.frombuffer(df, np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                    found += np.where(known[at] == terms, df[at], 0)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "df"])
    return look


class _Queries:
    """A block of queries as numbers of their distinct terms, and the best documents found so far for each."""

    def __init__(self, terms: np.ndarray, used: np.ndarray, bounds: np.ndarray, weights: np.ndarray, average: tuple[int, int], kept: int):
        self.terms, self.used, self.bounds, self.weights, self.average, self.kept = terms, used, bounds, weights, average, kept
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in bounds[1:]]

    def least(self) -> np.ndarray:
        """The score that a document needs to be among the best of each query."""
        return np.array([max(1, scores[-1]) if len(scores) == self.kept else 1 for scores, _ in self.best])

    def _norm(self, n: np.ndarray) -> np.ndarray:
        docs, total = self.average
        return 10 + 90 * n * docs // total

    def limits(self, width: int, bits: np.ndarray, n: np.ndarray) -> np.ndarray:
        """More than the score of every document for every query."""
        found, before, out = None, 0.0, np.zeros((len(self.bounds) - 1, len(n)), np.float32)
        norm = 8.0 * self._norm(n)
        for level, upto in enumerate([*(LEVELS[1:] - 1), None]):
            spots = _spots(self.terms, level, width)
            rows = np.bitwise_and.reduce([bits[s] for s in spots])
            found = rows if found is None else found & rows
            share = np.full(len(n), 1e6) if upto is None else 1e9 * upto / (1e3 * upto + norm)
            present = np.unpackbits(found, axis=1, count=len(n))
            for q in range(len(self.bounds) - 1):
                mine = self.used[self.bounds[q]:self.bounds[q + 1]]
                out[q] += (self.weights[mine].astype(np.float32) @ present[mine].astype(np.float32)) * (share - before)
            before = share
        return out * 1.0001 + 1

    def score(self, wanted: np.ndarray, texts: pa.Array, ids: np.ndarray, n: np.ndarray) -> None:
        """Score the ``wanted`` documents of each query exactly and keep the best."""
        docs = np.flatnonzero(wanted.any(axis=0))
        hashes, first = _terms(texts.take(pa.array(docs)))
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        times = np.bincount((np.repeat(np.arange(len(docs)), np.diff(first)) * len(self.terms) + at)[known],
                            minlength=len(docs) * len(self.terms)).reshape(len(docs), -1)
        norm = 8 * self._norm(n[docs])
        for q in np.flatnonzero(wanted.any(axis=1)):
            mine, rows = self.used[self.bounds[q]:self.bounds[q + 1]], np.flatnonzero(wanted[q][docs])
            tf = times[np.ix_(rows, mine)]
            sums = (10**9 * tf // np.maximum(1000 * tf + norm[rows, None], 1)) @ self.weights[mine]
            good = sums > 0
            scores, names = np.append(self.best[q][0], sums[good]), np.append(self.best[q][1], ids[docs[rows[good]]])
            order = np.lexsort((names, -scores))[:self.kept]
            self.best[q] = scores[order], names[order]


def _search(queries: _Queries):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, texts, n = (batch.column(c)[k].values for c in ("ids", "texts", "n"))
                named = np.asarray(ids.is_valid())
                ids, n, width = np.asarray(ids.fill_null(0)), n.to_numpy(), batch.column("width")[k].as_py()
                bits = np.frombuffer(batch.column("bits")[k].as_buffer(), np.uint8).reshape(width, -1)
                limits = queries.limits(width, bits, n) * (named & (n > 0))
                # The most promising documents first: their scores exclude most others.
                most = np.partition(limits, -min(queries.kept, len(n)), axis=1)[:, -min(queries.kept, len(n))]
                early = (limits >= np.maximum(most, queries.least())[:, None])
                if early.any():
                    queries.score(early, texts, ids, n)
                later = (limits >= queries.least()[:, None]) & ~early
                if later.any():
                    queries.score(later, texts, ids, n)
        found = [(q, *pair) for q, best in enumerate(queries.best) for pair in zip(*map(np.ndarray.tolist, best))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)], ["query", "score", "doc_id"])
    return search


def _query_blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of queries: their ids, distinct terms, and each query's own terms as numbers with n + 1 offsets."""
    def block(rows: list) -> tuple:
        terms, used = np.unique(np.concatenate([t for _, t in rows]), return_inverse=True)
        return [i for i, _ in rows], terms, used.reshape(-1), np.append(0, np.cumsum([len(t) for _, t in rows]))

    rows, size = [], 0
    for item, text in items.toLocalIterator():
        terms = np.unique(_terms(pa.array([text], pa.string()))[0])
        if len(terms):
            rows.append((item, terms))
            size += len(terms)
        if size >= QUERY_TERMS:
            yield block(rows)
            rows, size = [], 0
    if rows:
        yield block(rows)


def rank_documents(docs: DataFrame, items: DataFrame, kept: int = 10) -> DataFrame:
    """The ``kept`` documents that fit each item's text best: item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of letters, digits and characters beyond ASCII, A-Z in
    lower case. A term counts by how few documents hold it and how often it occurs, less in long documents; all is
    integer arithmetic, so ties are real and go to the smaller doc_id. Null texts have no terms. Repeated rows are ranked each,
    documents without an id count for the weights but are not returned, and items without a match have no row.
    """
    spark = docs.sparkSession
    index = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_groups, _INDEX))
    held = F.size(F.filter("n", lambda x: x > 0))
    average = index.agg(F.sum(held), F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    out = None
    for number, (names, terms, used, bounds) in enumerate(_query_blocks(items.select("item_id", "text")) if average[1] else ()):
        counts = index.where("terms is not null").select("terms", "df").mapInArrow(_frequencies(terms), "term bigint, df bigint")
        df = np.zeros(len(terms), np.int64)
        for term, n in counts.groupBy("term").agg(F.sum("df")).collect():  # one row for each term of the block at most
            df[term] = n
        weights = np.floor(1000 * np.log((2 * average[0] + 2) / (2 * df + 1))).astype(np.int64)
        queries = _Queries(terms, used, bounds, weights, tuple(average), kept)
        found = index.select("ids", "texts", "n", "width", "bits").mapInArrow(_search(queries), "query bigint, score bigint, doc_id bigint")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
        named = spark.createDataFrame(list(enumerate(names)), f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = ranked.join(named, "query").select("item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.unionByName(ranked)
    if out is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    return out
