"""Counting quotient filters: lossless, compact counters of word sequences.

A sequence of up to four 32-bit word ids is packed into two 64-bit numbers and permuted by a bijection
that spreads its first number evenly. The upper bits of that number, the quotient, say where a counter lies; all
other bits, the remainder, are stored whole, so no two sequences are ever mixed up. Counters are
sorted, hence filters of different texts are merged like sorted lists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from peoplelake.llm.words import mix

#: Bits of the quotient. Filters can be split into up to as many shards as there are quotients.
QUOTIENT_BITS = 16
_REST_BYTES = (64 - QUOTIENT_BITS) // 8


def _inverse(factor: int) -> np.uint64:
    return np.uint64(pow(factor, -1, 2**64))


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``: its steps undone, the last one first."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        y = x
        for _ in range(64 // shift):
            y = x ^ (y >> np.uint64(shift))
        x = y * _inverse(factor)
    return x


@dataclass
class Counters:
    """Counts of sequences by their permuted packed ids, in ascending order."""

    first: np.ndarray
    second: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray, second: np.ndarray, n: np.ndarray | None = None) -> Counters:
        """Counters of permuted sequences in any order, equal ones added up."""
        order = np.lexsort((second, first)) if second.any() else np.argsort(first)
        first, second = first[order], second[order]
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        starts = np.flatnonzero(new)
        sums = np.diff(np.append(starts, len(first))) if n is None else np.add.reduceat(n[order], starts) if len(starts) else n
        return cls(first[starts], second[starts], sums.astype(np.int64))

    @classmethod
    def merged(cls, parts: list[Counters]) -> Counters:
        return cls.of(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("first", "second", "n")))

    def shards(self, bits: int) -> list[tuple[int, bytes, bytes, bytes, bytes]]:
        """The filter cut into 2**bits shards: each one's number, counters per quotient, remainders and counts."""
        cuts = np.searchsorted(self.first >> np.uint64(64 - bits), np.arange(2**bits + 1)) if bits else np.array([0, len(self.first)])
        quotient, out, width = (self.first >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64), [], 2 ** (QUOTIENT_BITS - bits)
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[shard], cuts[shard + 1])
            held = np.bincount(quotient[part] - shard * width, minlength=width).astype(np.uint32)
            rest = np.ascontiguousarray(self.first[part]).view(np.uint8).reshape(-1, 8)[:, :_REST_BYTES]
            second = self.second[part]
            out.append((shard, held.tobytes(), rest.tobytes(), second.tobytes() if second.any() else b"", self.n[part].astype(np.uint32).tobytes()))
        return out

    @classmethod
    def from_shard(cls, bits: int, shard: int, held: bytes, rest: bytes, second: bytes, n: bytes) -> Counters:
        """The counters of a stored shard."""
        width = 2 ** (QUOTIENT_BITS - bits)
        quotient = np.repeat(np.arange(shard * width, (shard + 1) * width, dtype=np.uint64), np.frombuffer(held, np.uint32))
        low = np.zeros((len(quotient), 8), np.uint8)
        low[:, :_REST_BYTES] = np.frombuffer(rest, np.uint8).reshape(-1, _REST_BYTES)
        first = low.view(np.uint64).reshape(-1) | quotient << np.uint64(64 - QUOTIENT_BITS)
        return cls(first, np.frombuffer(second, np.uint64) if second else np.zeros(len(first), np.uint64), np.frombuffer(n, np.uint32).astype(np.int64))


def permuted(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The first number of packed sequences, spread evenly; with the second one it gives the sequence back."""
    return mix(first + mix(second))


def restored(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The packed first number behind a permuted one."""
    return unmix(first) - mix(second)
