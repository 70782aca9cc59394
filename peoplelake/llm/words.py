"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space and 0x09-0x0D; A-Z count as a-z
unless ``fold`` is off. All words of a batch are hashed at once: each byte has
a random 64-bit code, and a word's hash is the polynomial of its codes,
so no Python object is made per word. Two of n distinct words collide with a
chance of about n * n / 2**65.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = [0x20, *range(0x09, 0x0E)]
#: Bytes hashed in one go; longer words are hashed on their own.
STEP = 1 << 20
#: Bytes of text handled at once by callers of ``text_slices``.
SLICE_BYTES = 2 << 20

_EXACT = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_EXACT[SEPARATORS] = 0
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_IN_WORD = _EXACT != 0
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(STEP, np.uint64(base % 2**64))
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and the n + 1 offsets of its texts. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``most`` bytes of text each, or one text.

    After the last one, unused memory goes back to the system, as Python workers live on between tasks.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
        yield batch.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # numpy's share, where the C library can
        trim(0)


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, the n + 1 word offsets of the texts, and each word's first byte."""
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    ends = np.append(at[1:], len(data))[:len(at)]
    codes, hashes, i = _FOLDED if fold else _EXACT, np.empty(len(at), np.uint64), 0
    while i < len(at):
        to = int(np.searchsorted(ends, at[i] + STEP, "right"))
        if to == i:
            word = data[at[i]:ends[i]]
            word = word[_IN_WORD[word]].tobytes()
            digest = hashlib.blake2b(word.lower() if fold else word, digest_size=8).digest()
            hashes[i], i = int.from_bytes(digest, "little"), i + 1
            continue
        first = at[i]
        terms = codes[data[first:ends[to - 1]]]
        terms *= _UP[:len(terms)]
        starts = at[i:to] - first
        hashes[i:to], i = np.add.reduceat(terms, starts) * _DOWN[starts], to
    return mix(hashes), np.searchsorted(at, bounds), at


def runs_of(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``width`` words per text, sorted, and their n + 1 offsets.

    A text of fewer words has one run, all of its words; one without words has none.
    """
    counts = np.diff(first)
    runs = np.zeros(len(hashes), np.uint64)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    left = np.repeat(counts, counts) - place
    for k in range(width):
        have = np.flatnonzero(left > k)
        runs[have] = mix(runs[have] * np.uint64(_BASE) + hashes[have + k] + np.uint64(k + 1))
    keep = (left >= width) | (place == 0)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    runs, ends = runs[keep], np.append(0, np.cumsum(sizes))
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a > 1:
            runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[ends[:-1][sizes > 0]] = True
    return runs[new], np.append(0, np.cumsum(new))[ends]
