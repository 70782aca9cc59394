"""Token ids of whole text columns by a public tokenizer, each distinct word encoded once while it is remembered."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

from peoplelake.llm.words import text_bytes, word_hashes

#: A word of its own between the words that are encoded together, to find their ends again.
_MARK = "\x01"
_TOGETHER = 64
#: Words whose ids a Python process remembers, about 50 bytes each.
REMEMBERED = 600_000


@cache
def tokenizer(path: str):
    """The tokenizer in file ``path``, one per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _encode_words(words: list[bytes], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in order, and how many ids each has."""
    tool = tokenizer(path)
    mark = tool.encode(_MARK, add_special_tokens=False).ids
    groups = [words[i:i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
    texts = [f" {_MARK} ".encode().join([*g, b""]).decode() for g in groups]
    ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for group, done in zip(groups, tool.encode_batch_fast(texts, add_special_tokens=False)):
        found = np.array(done.ids, np.uint32)
        ends = np.flatnonzero(found == mark[0]) if len(mark) == 1 else []
        if len(ends) == len(group):
            ids.append(np.delete(found, ends))
            counts.append(np.diff(ends, prepend=-1) - 1)
        else:  # some word holds the mark itself
            single = [x.ids for x in tool.encode_batch_fast([w.decode() for w in group], add_special_tokens=False)]
            ids.append(np.array([i for x in single for i in x], np.uint32))
            counts.append(np.array([len(x) for x in single]))
    return np.concatenate(ids), np.concatenate(counts)


class _Known:
    """Ids of the words that this process has encoded, by ascending hash."""

    def __init__(self, path: str):
        self.path = path
        self.clear()

    def clear(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, hashes: np.ndarray, texts) -> None:
        """Encode those of ``hashes``, sorted, that are new; ``texts`` gives the words at some of their places."""
        if len(self.hashes) > REMEMBERED:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        ids, counts = _encode_words(texts(new), self.path)
        every = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(every, kind="stable")
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.hashes, self.ids = every[order], np.concatenate([self.ids, ids])


_known = cache(_Known)


def token_ids(texts: pa.Array, path: str, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by ``end``, and the n + 1 offsets of the texts.

    For tokenizers that drop white space and case, so that a text's ids are those of its words. Null
    counts as empty: only ``end``.
    """
    data, bounds = text_bytes(texts)
    raw = data.tobytes()
    # Case makes no difference, except in the names of special tokens.
    hashes, first, at = word_hashes(data, bounds, fold=b"<|" not in raw)
    distinct, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
    stops = np.minimum(np.append(at[1:], len(data))[:len(at)], bounds[1:][np.searchsorted(bounds, at, "right") - 1])
    known = _known(path)
    known.learn(distinct, lambda new: [raw[a:b].rstrip() for a, b in zip(at[sample[new]].tolist(), stops[sample[new]].tolist())])
    place = np.searchsorted(known.hashes, distinct)
    starts, counts = np.append(known.starts[place], len(known.ids)), np.append(known.counts[place], 1)
    ids = np.append(known.ids, np.uint32(end))
    word = np.insert(word.reshape(-1), first[1:], len(distinct))
    sizes = counts[word]
    ends = np.cumsum(sizes)
    flat = ids[np.repeat(starts[word] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
    return flat, np.append(0, ends)[first + np.arange(len(first))]
