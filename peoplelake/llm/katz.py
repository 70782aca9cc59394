"""Katz backoff language models: Good-Turing discounted n-gram counts with exactly normalised backoff weights.

Texts are kept as blocks of word numbers. For each order of n-grams, every block sends its distinct n-grams as packed
arrays to the task that counts their context, and gets their counts back in the order sent, so that no key travels
back. An n-gram seen in training has its discounted relative frequency, any other the
probability of its last words times the backoff weight of its first words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelake.llm.words import mix, text_bytes, text_slices, word_hashes
from peoplelake.sources.sinks import stored

#: Counts up to this one are discounted.
RARE = 5
#: Bytes of text in one block, or one text.
BLOCK_BYTES = 10 << 20
#: Tokens whose n-grams one task counts, about.
PART_TOKENS = 2_000_000
#: A context with more tokens than this is counted in several tasks.
CONTEXT_TOKENS = 1_000_000
_END, _FACTOR = np.uint64(2), np.uint64(0x9E3779B97F4A7C15)
_ANSWER = "block bigint, level int, part int, packed array<binary>, types array<bigint>"


def _pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes: all lowest bytes first, as the high ones of small numbers take no room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(-1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as hashes, each text with one end, and the texts' numbers of tokens."""
    hashes, first, _ = word_hashes(*text_bytes(texts))
    return np.insert(hashes, first[1:], _END), np.diff(first) + 1


def _places(sizes: np.ndarray) -> np.ndarray:
    """Each token's place in its text."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _before(words: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """The word ``k`` places before each token; 0 before the text."""
    return np.where(place >= k, np.roll(words, k), np.uint64(0))


def _joined(tokens: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    place, out = _places(sizes), np.full(len(tokens), np.uint64(order))
    for k in range(order - 1, -1, -1):
        out = mix(out * _FACTOR + _before(tokens, place, k))
    return out


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each token, as in ``gram_tables``, and the texts' numbers of tokens."""
    tokens, sizes = _tokens(texts)
    return _joined(tokens, sizes, order), sizes


def discounts(types: dict[int, int]) -> list[float]:
    """What share of a count of 1 to RARE is kept, by Good-Turing from the number of n-grams of each count.

    Where these numbers are too uneven for shares between 0 and 1, one constant is taken off each count.
    """
    n = [0, *(types.get(r, 0) for r in range(1, RARE + 2))]
    if all(n[1:]):
        common = (RARE + 1) * n[RARE + 1] / n[1]
        kept = [((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if common < 1 else -1 for r in range(1, RARE + 1)]
        if all(0 < d < 1 for d in kept):
            return kept
    off = min(0.9, max(0.1, n[1] / max(1, n[1] + 2 * n[2])))
    return [(r - off) / r for r in range(1, RARE + 1)]


def _kept(seen: np.ndarray, shares: list[float]) -> np.ndarray:
    """Discounted counts."""
    return seen * np.array([0.0, *shares, 1.0])[np.minimum(seen, RARE + 1)]


@dataclass
class Totals:
    """What is known of all texts together: a few numbers for each order."""

    tokens: int = 0  # learned from
    words: int = 0  # distinct ones of them
    texts: int = 0
    parts: int = 1
    most: int = CONTEXT_TOKENS  # tokens of a context that one task counts
    shares: list[list[float]] = field(default_factory=list)  # by order, of counts 1 to RARE
    held: float = 0.0  # the sum of all words' discounted counts

    def word_chance(self, seen: np.ndarray) -> np.ndarray:
        """The probability of single words by their counts. All unknown words together are one."""
        room = self.tokens + float(self.held >= self.tokens)
        return np.where(seen > 0, _kept(seen, self.shares[0]), room - self.held) / room

    def pieces(self, times: np.ndarray | int) -> np.ndarray | int:
        """In how many pieces a context is counted that occurs so many times."""
        return 1 + times // self.most

    def word_part(self, high: np.ndarray) -> np.ndarray:
        """The task that counts a word, from the 16 highest bits of its hash."""
        return high.astype(np.int64) * min(self.parts, 1 << 16) >> 16


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _key(context: np.ndarray, piece: np.ndarray) -> np.ndarray:
    return mix(mix(context) * _FACTOR + piece)


class Grams:
    """The distinct n-grams of a block, sorted by the task that counts them, context and last word.

    The last words of a very frequent context are dealt out to several ``pieces`` of it. Each block
    asks for all of them by an entry without a word, so that it can add up what is known of the context.
    """

    def __init__(self, words: np.ndarray, place: np.ndarray, order: int, pieces: np.ndarray, first_pieces: int, learn: np.ndarray, low: np.ndarray) -> None:
        context = _before(words, place, 1)
        if order > 2:
            context = np.full(len(words), np.uint64(order))
            for k in range(order - 1, 0, -1):
                context = mix(context * _FACTOR + _before(words, place, k))
        split = np.where(place > 0, np.roll(pieces, 1), first_pieces).astype(np.uint64)
        piece, n = mix(words) % split, len(words)
        if (split > 1).any():
            large, at = np.unique(context[split > 1], return_index=True)
            times = split[split > 1][at].astype(np.int64)
            context, piece = np.append(context, np.repeat(large, times)), np.append(piece, _places(times).astype(np.uint64))
            words, learn, low = (np.append(x, np.zeros(times.sum(), x.dtype)) for x in (words, learn, low))
        key = _key(context, piece)
        by = np.lexsort((words, key))
        starts = _starts(key[by], words[by])
        self.of = np.empty(len(by), np.int64)
        self.of[by] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(by))))
        self.of = self.of[:n]
        one = by[starts]
        self.words, self.low, self.seen = words[one], low[one], _sums(learn[by].astype(np.int64), starts)
        self.times = np.diff(np.append(starts, len(by)))
        self.starts = _starts(key[one])  # of contexts
        self.key, self.context, self.piece = (x[one][self.starts] for x in (key, context, piece))

    def requests(self, parts: int) -> Iterator[tuple[int, list[bytes]]]:
        part = (self.key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        ends = np.append(self.starts, len(self.words))
        bounds = _starts(part)
        for a, b in zip(bounds, np.append(bounds[1:], len(part))):
            these = slice(ends[a], ends[b])
            yield int(part[a]), [_pack(x) for x in (self.context[a:b], self.piece[a:b], np.diff(ends[a:b + 1]), self.words[these],
                                                    self.seen[these], self.times[these], self.low[these])]

    def chances(self, answers: list[list[bytes]], shares: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability after its context, and in how many pieces its n-gram is counted as a context."""
        seen, pieces, told, rare, covered = (np.concatenate([_unpack(a[k], kind) for a in answers])
                                             for k, kind in enumerate([np.int64] * 4 + [np.float64]))
        sizes = np.diff(np.append(self.starts, len(seen)))
        backs = np.flatnonzero(np.minimum.reduceat(seen, self.starts) == 0)
        contexts, group = np.unique(self.context, return_inverse=True)
        group = group.reshape(-1)
        add = lambda values, at=slice(None): np.bincount(group[at], values, len(contexts))
        total = add(told >> 1)
        room = total + (add(told & 1) == 0)
        off = rare.reshape(-1, RARE) @ (np.arange(1, RARE + 1) * (1 - np.array(shares)))
        backoff = np.where(total > 0, (room - total + add(off, backs)) / room / (1 - add(covered, backs)), 1.0)
        of = np.repeat(group, sizes)
        p = np.where(seen > 0, _kept(seen, shares) / room[of], backoff[of] * self.low)
        return p[self.of], pieces[self.of]


def _types(seen: np.ndarray) -> list[int]:
    """How many n-grams there are in all, and of each count up to one more than RARE."""
    return [int((seen > 0).sum()), *np.bincount(seen[seen <= RARE + 1], minlength=RARE + 2)[1:].tolist()]


def _answered(table: pa.Table, level: int, packed: list[list[bytes]], types: list[int]) -> pa.Table:
    n = table.num_rows
    return pa.table({"block": table["block"], "level": pa.array([level] * n, pa.int32()), "part": table["part"],
                     "packed": pa.array(packed, pa.list_(pa.binary())), "types": pa.array([types] + [None] * (n - 1), pa.list_(pa.int64()))})


def _count_words(totals: Totals) -> Callable[[pa.Table], pa.Table]:
    def count(table: pa.Table) -> pa.Table:
        """Number the words of one part, frequent ones first, and count them."""
        asked = table["packed"].to_pylist()
        words, seen, times = (np.concatenate([_unpack(a[k], kind) for a in asked]) for k, kind in enumerate((np.uint64, np.int64, np.int64)))
        distinct, of = np.unique(words, return_inverse=True)
        of = of.reshape(-1)
        seen, times = (np.bincount(of, x, len(distinct)).astype(np.int64) for x in (seen, times))
        number = np.empty(len(distinct), np.int64)
        number[np.argsort(-times, kind="stable")] = np.arange(len(distinct))
        number = 1 + number * totals.parts + table["part"][0].as_py()
        ends = np.cumsum([0] + [int.from_bytes(a[0][:8], "little") for a in asked])
        return _answered(table, 1, [[_pack(x[of[a:b]]) for x in (number, seen, totals.pieces(times))] for a, b in zip(ends[:-1], ends[1:])], _types(seen))
    return count


def _count_grams(level: int, totals: Totals) -> Callable[[pa.Table], pa.Table]:
    def count(table: pa.Table) -> pa.Table:
        """Count the n-grams of one part and sum them up by context."""
        asked = table["packed"].to_pylist()
        kinds = [np.uint64, np.uint64, np.int64, np.uint64, np.int64, np.int64, np.int64 if level == 2 else np.float64]
        context, piece, sizes, words, seen, times, low = (np.concatenate([_unpack(a[k], kind) for a in asked]) for k, kind in enumerate(kinds))
        key = np.repeat(_key(context, piece), sizes)
        by = np.lexsort((words, key))
        starts = _starts(key[by], words[by])
        of = np.empty(len(by), np.int64)
        of[by] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(by))))
        seen, times, low = _sums(seen[by], starts), _sums(times[by], starts), low[by[starts]]
        low = totals.word_chance(low) if level == 2 else low
        heads = _starts(key[by[starts]])
        total, covered = _sums(seen, heads), _sums(np.where(seen > 0, low, 0.0), heads)
        rare = np.stack([_sums((seen == r).astype(np.int64), heads) for r in range(1, RARE + 1)], axis=1)
        told = total * 2 + rare.any(axis=1)
        head = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(starts))))
        packed, c, g = [], 0, 0
        for a in asked:
            many = int.from_bytes(a[0][:8], "little")
            first = np.cumsum(sizes[c:c + many]) - sizes[c:c + many]
            mine = of[g:g + sizes[c:c + many].sum()]
            here = head[mine[first]]
            backs = here[np.minimum.reduceat(seen[mine], first) == 0]  # contexts with an n-gram never seen
            packed.append([_pack(x) for x in (seen[mine], totals.pieces(times[mine]), told[here], rare[backs].reshape(-1), covered[backs])])
            c, g = c + many, g + len(mine)
        return _answered(table, level, packed, _types(seen))
    return count


def _blocks(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text, learn) in blocks: word numbers that hold in the block, and the block's words by falling frequency."""
    most = BLOCK_BYTES

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", most)):
            tokens, sizes = _tokens(batch.column("text"))
            learn = np.asarray(batch.column("learn")).astype(np.uint8)
            words, of, times = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(words), np.uint32)
            rank[order] = np.arange(len(words))
            of = rank[of.reshape(-1)]
            seen = np.bincount(of, np.repeat(learn, sizes), len(words)).astype(np.int64)
            words = words[order]
            packed = [_pack(x) for x in (sizes, learn, of, (words >> np.uint64(48)).astype(np.uint16))]
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("doc_id"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row")[:1], ids, pa.array([packed], pa.list_(pa.binary())), pa.array([[_pack(x) for x in (words, seen, times[order])]], pa.list_(pa.binary())),
                 pa.array([len(tokens)]), pa.array([int(seen.sum())]), pa.array([len(batch)])],
                ["block", "doc_ids", "packed", "words", "tokens", "learned", "texts"])

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "learn")
    kind = texts.schema["doc_id"].dataType.simpleString()
    # Stored once: read again, rows could come in another order.
    return stored(rows.mapInArrow(encode, f"block bigint, doc_ids array<{kind}>, packed array<binary>, words array<binary>, tokens bigint, learned bigint, texts bigint"))


@dataclass
class Block:
    """A block of texts with the chances of its tokens, as far as they are known."""

    sizes: np.ndarray
    tokens: np.ndarray
    known: np.ndarray  # each token's count in training
    chance: np.ndarray
    next: Grams | None  # n-grams to be counted next


def _read_block(packed: list[bytes], answers: pa.Table, totals: Totals, upto: int) -> Block:
    """Work out the chances of all orders up to ``upto`` from ``answers``, and the n-grams of the next order if they are still to be counted."""
    sizes, learn, tokens, high = (_unpack(x, kind) for x, kind in zip(packed, (np.int64, np.uint8, np.uint32, np.uint16)))
    told: dict[int, list] = {}
    for level, part, arrays in sorted(zip(*(answers[c].to_pylist() for c in ("level", "part", "packed"))), key=lambda x: x[:2]):
        told.setdefault(level, []).append(arrays)
    asked = np.argsort(totals.word_part(high), kind="stable")
    number, seen, pieces = (np.empty(len(high), np.int64) for _ in range(3))
    for k, out in enumerate((number, seen, pieces)):
        out[asked] = np.concatenate([_unpack(a[k]) for a in told[1]])
    known, pieces, words = seen[tokens], pieces[tokens], number.astype(np.uint64)[tokens]
    chance, place, learn = totals.word_chance(known), _places(sizes), np.repeat(learn, sizes)
    for level in range(2, upto + 1):
        grams = Grams(words, place, level, pieces, totals.pieces(totals.texts), learn, known if level == 2 else chance)
        if level not in told:
            return Block(sizes, tokens, known, chance, grams)
        if level == 2:
            grams.low = totals.word_chance(grams.low)
        chance, pieces = grams.chances(told[level], totals.shares[level - 1])
    return Block(sizes, tokens, known, chance, None)


def _ask_words(totals: Totals) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, arrays in ((b, a) for batch in batches for b, a in zip(batch.column("block").to_pylist(), batch.column("words").to_pylist())):
            words, seen, times = (_unpack(x, kind) for x, kind in zip(arrays, (np.uint64, np.int64, np.int64)))
            part = totals.word_part(words >> np.uint64(48))
            by = np.argsort(part, kind="stable")
            starts = _starts(part[by])
            packed = [[_pack(x[by[a:b]]) for x in (words, seen, times)] for a, b in zip(starts, np.append(starts[1:], len(by)))]
            yield _requests(block, part[by[starts]].tolist(), packed)
    return ask


def _ask_grams(level: int, totals: Totals) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        grams = _read_block(left["packed"][0].as_py(), right, totals, level).next
        parts, packed = zip(*grams.requests(totals.parts))
        return pa.Table.from_batches([_requests(left["block"][0].as_py(), list(parts), list(packed))])
    return ask


def _requests(block: int, parts: list[int], packed: list[list[bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block] * len(parts), pa.int64()), pa.array(parts, pa.int32()), pa.array(packed, pa.list_(pa.binary()))],
                                      ["block", "part", "packed"])


def _with_answers(blocks: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    return blocks.groupBy("block").cogroup(answers.select("block", "level", "part", "packed").groupBy("block")).applyInArrow(work, schema)


def _train(blocks: DataFrame, order: int) -> tuple[DataFrame, Totals]:
    """What every block has to know of its n-grams up to ``order``, and the totals."""
    sums = blocks.agg(F.sum("tokens"), F.sum("learned"), F.sum("texts")).first()
    tokens, learned, texts = (int(x or 0) for x in sums)
    totals = Totals(tokens=learned, texts=texts, parts=-(-tokens // PART_TOKENS) or 1, most=CONTEXT_TOKENS)
    schema, answers = "block bigint, part int, packed array<binary>", None
    for level in range(1, order + 1):
        if level == 1:
            asked, count = blocks.select("block", "words").mapInArrow(_ask_words(totals), schema), _count_words(totals)
        else:
            asked, count = _with_answers(blocks.select("block", "packed"), answers, _ask_grams(level, totals), schema), _count_grams(level, totals)
        found = stored(asked.groupBy("part").applyInArrow(count, _ANSWER))
        types = [int(x or 0) for x in found.agg(*[F.sum(F.get("types", F.lit(k))) for k in range(RARE + 2)]).first()]
        shares = discounts(dict(enumerate(types[1:], 1)))
        totals.shares.append(shares)
        if level == 1:
            totals.words = types[0]
            totals.held = learned - sum(r * types[r] * (1 - d) for r, d in enumerate(shares, 1))
        answers = found if answers is None else answers.unionByName(found)
    return answers, totals


def gram_tables(texts: DataFrame, order: int) -> DataFrame:
    """The table of the highest order: gram, p (its last word's probability after the others) and known (that word's count).

    ``texts`` has text and learn, whether the text is learned from. The probabilities of all words after
    any context, with one more for all unknown words together, add up to 1. A context that keeps no mass
    for other words after discounting counts as seen once more.
    """
    blocks = _blocks(texts.withColumn("doc_id", F.lit(0)))
    answers, totals = _train(blocks, order)

    def tell(left: pa.Table, right: pa.Table) -> pa.Table:
        block = _read_block(left["packed"][0].as_py(), right, totals, order)
        grams = _joined(_unpack(left["words"][0][0].as_py(), np.uint64)[block.tokens], block.sizes, order)
        grams, one = np.unique(grams, return_index=True)
        return pa.table({"gram": grams.view(np.int64), "p": block.chance[one], "known": block.known[one]})

    found = _with_answers(blocks.select("block", "packed", "words"), answers, tell, "gram bigint, p double, known bigint")
    return found.groupBy("gram").agg(F.first("p").alias("p"), F.first("known").alias("known"))


def score_documents(docs: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """The log10 probability of every whole text, by a model of the texts for which ``learn`` holds.

    Returns doc_id, held_out (not learned from), n_tokens, n_known (tokens seen in training), train_tokens, base_score (of single words
    with 0.5 added to each count) and score. Tokens are words and one end a text; a null text is empty. Repeated rows stay apart.
    """
    blocks = _blocks(docs.select("doc_id", "text", F.coalesce(learn, F.lit(True)).alias("learn")))
    answers, totals = _train(blocks, order)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        packed = left["packed"][0].as_py()
        block = _read_block(packed, right, totals, order)
        starts = np.cumsum(block.sizes) - block.sizes
        base = np.log10((block.known + 0.5) / (totals.tokens + 0.5 * (totals.words + 1)))
        return pa.table({
            "doc_id": left["doc_ids"].combine_chunks().flatten(), "held_out": _unpack(packed[1], np.uint8) == 0, "n_tokens": block.sizes,
            "n_known": _sums((block.known > 0).astype(np.int64), starts), "train_tokens": np.full(len(starts), totals.tokens),
            "base_score": _sums(base, starts), "score": _sums(np.log10(block.chance), starts)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_answers(blocks.select("block", "doc_ids", "packed"), answers, score,
                         f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
