"""Pack tokenized documents into sequences of fixed length with little padding.

Documents are cut into pieces of at most one window. The few classes of piece
lengths are combined: non-negative least squares finds how often each
combination of up to three lengths that fills a window must be used to take up the
histogram, the counts are rounded down, and what remains is packed greedily.
Only the histogram reaches the Spark driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplelake.llm.numbering import number_within
from peoplelake.llm.tokens import token_ids
from peoplelake.llm.words import text_slices

WINDOW, UNIT = 4096, 16


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    limit = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= limit:
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            part = a[:, at]
            s = np.linalg.solve(part.T @ part, part.T @ b)
            low = s <= 0
            if not low.any():
                x[:] = 0
                x[at] = s
                break
            way = x[at][low] / np.maximum(x[at][low] - s[low], 1e-300)
            x[at] += way.min() * (s - x[at])
            used[at[low][way <= way.min()]] = False
            x[~used] = 0
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Sequences for ``histogram[k]`` pieces of k units each; its last class fills a window.

    Returns (pieces of each class in a sequence, number of such sequences); together they hold every piece once.
    """
    full = len(histogram) - 1
    left = histogram.astype(np.int64)
    mixes = [(a, b, full - a - b) for a in range(full // 3 + 1) for b in range(a, (full - a) // 2 + 1)]
    columns = np.zeros((full + 1, len(mixes)))
    for j, parts in enumerate(mixes):
        for k in parts:
            columns[k, j] += k > 0
    times = np.floor(non_negative_least_squares(columns[1:], left[1:].astype(float)) + 1e-6)
    plan = []

    def take(parts: Iterable[int], most: float) -> None:
        need = {k: n for k, n in zip(*np.unique([k for k in parts if k], return_counts=True))}
        repeats = int(min(most, *(left[k] // n for k, n in need.items())))
        if repeats > 0:
            for k, n in need.items():
                left[k] -= n * repeats
            plan.append(({int(k): int(n) for k, n in need.items()}, repeats))

    for j in np.argsort(-times, kind="stable"):
        if times[j] > 0:
            take(mixes[j], times[j])
    while left.any():  # the largest piece, then the largest that still fit; as often as all of them last
        spare, room, parts = left.copy(), full, []
        while room and spare[1:room + 1].any():
            k = int(np.flatnonzero(spare[:room + 1])[-1])
            spare[k] -= 1
            room -= k
            parts.append(k)
        take(parts, np.inf)
    return plan


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Token pieces of every document: windows from its start, then the rest.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers) and
    doc_tokens. A null or empty text is one piece holding ``end_id``.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            ids, bounds = token_ids(batch.column("text"), tokenizer_file, end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // window)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, sizes[doc] - start)
            raw, at = memoryview(ids.astype("<u4").tobytes()), (bounds[doc] + start) * 4
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in (start, length, sums, sizes[doc]))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def pack_pieces(pieces: DataFrame, window: int = WINDOW, unit: int = UNIT) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence of each piece and its first place there.

    ``length`` may be 1 to ``window``. Lengths count as the next multiple of ``unit``, so a sequence loses
    less than ``unit`` places a piece. Pieces in a sequence lie one behind another from 0.
    """
    numbered = number_within(pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int")), "_class", "_number")
    histogram = np.zeros(window // unit + 1, np.int64)
    for k, n in numbered.groupBy("_class").count().collect():
        histogram[k] = n
    # Breakpoints in the order of (class, number): first piece, pieces a sequence, first sequence.
    taken, slots, sequence = np.cumsum(histogram) - histogram, [], 0
    class_start = taken.copy()
    for parts, repeats in plan_sequences(histogram):
        for k, n in parts.items():
            slots.append((taken[k], n, sequence))
            taken[k] += n * repeats
        sequence += repeats
    first, per, base = np.array(sorted(slots) or [(0, 1, 0)], np.int64).T

    @F.pandas_udf("long")
    def sequence_of(classes: pd.Series, numbers: pd.Series) -> pd.Series:
        place = class_start[classes] + numbers.to_numpy()
        slot = np.searchsorted(first, place, "right") - 1
        return pd.Series(base[slot] + (place - first[slot]) // per[slot])

    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_number").rowsBetween(
        Window.unboundedPreceding, -1)
    return (numbered.withColumn("sequence_id", sequence_of("_class", "_number"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_class", "_number"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """All documents as token pieces in sequences of 4096: one row per piece."""
    return pack_pieces(cut_pieces(docs, tokenizer_file, end_id))
