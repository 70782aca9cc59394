"""Toxic documents by a small convolutional text classifier, trained with numpy.

A word's embedding is the sum of three hashed ones: two of the word and one of its first four bytes, so
that unseen forms of a known stem count too. Filters over one, two and three words are max-pooled
over the whole text and weighed into one score. Thresholds are calibrated for each language, which is
recognised by its function words; a score of 0.5 lies at the threshold.
"""

from __future__ import annotations

import copy
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelake.llm.words import SEPARATORS, mix, text_bytes, text_slices, word_hashes

WORD_ROWS, STEM_ROWS, DEPTH, FILTERS, WIDTHS, PADS = 1 << 18, 1 << 16, 8, 8, (1, 2, 3), 3
#: Labelled documents of each class that a first model is fitted on, at most; it then learns from all others too.
SAMPLE = 4_000
#: Labelled documents that one task learns from, at most about.
SHARD = 20_000
#: Parts in which tasks send what they learned.
PIECES = 64
#: Logits are counted in steps of one over this number where thresholds are set.
STEPS = 1_000
SLICE_BYTES = 2 << 20

# Function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was are this by from",
    "de": "der die und den von zu das mit sich des auf für ist nicht ein eine",
    "fr": "le les et des du une que qui dans pour par sur est au avec",
    "es": "el los las del y que en por con para una se no es al",
}
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "_"]
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[_PUNCTUATION] = 0x20
_PLAIN[65:91] += 32


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, stem rows and the n + 1 word offsets of all texts; punctuation counts as white space."""
    data, bounds = text_bytes(texts)
    data = _PLAIN[data]
    hashes, first, at = word_hashes(data, bounds)
    stems, alive = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
    ends = bounds[np.searchsorted(bounds, at, "right")] if len(at) else at
    for k in range(4):
        here = np.minimum(at + k, max(len(data) - 1, 0))
        alive &= (at + k < ends) & ~np.isin(data[here], SEPARATORS)
        stems = np.where(alive, stems * np.uint64(257) + data[here] + np.uint64(1), stems)
    return hashes, (mix(stems) % np.uint64(STEM_ROWS)).astype(np.uint16), first


def _known_languages() -> tuple[np.ndarray, np.ndarray]:
    hashes = [_features(pa.array([w]))[0] for w in FUNCTION_WORDS.values()]
    flat = np.concatenate(hashes)
    order = np.argsort(flat)
    return flat[order], np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]


_FUNCTION_HASHES, _FUNCTION_LANGUAGE = _known_languages()


def _languages(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each text's language by its function words; one more number stands for texts without any."""
    n, many = len(first) - 1, len(FUNCTION_WORDS)
    at = np.minimum(np.searchsorted(_FUNCTION_HASHES, hashes), len(_FUNCTION_HASHES) - 1)
    hit = np.flatnonzero(_FUNCTION_HASHES[at] == hashes)
    text = np.searchsorted(first, hit, "right") - 1
    counts = np.bincount(text * many + _FUNCTION_LANGUAGE[at[hit]], minlength=n * many).reshape(n, many)
    return np.where(counts.any(axis=1), counts.argmax(axis=1), many)


@dataclass
class Classifier:
    words: np.ndarray
    stems: np.ndarray
    filters: list[np.ndarray]  # by width: (width, DEPTH, FILTERS)
    offsets: np.ndarray
    output: np.ndarray
    bias: float
    thresholds: np.ndarray

    @classmethod
    def new(cls, seed: int = 2) -> Classifier:
        r = np.random.default_rng(seed)
        small = lambda *shape: r.normal(0, 0.1, shape).astype(np.float32)
        words, stems = small(WORD_ROWS + 1, DEPTH), small(STEM_ROWS + 1, DEPTH)
        words[-1] = stems[-1] = 0
        return cls(words, stems, [small(w, DEPTH, FILTERS) * 3 for w in WIDTHS], np.zeros(FILTERS * len(WIDTHS), np.float32),
                   np.full(FILTERS * len(WIDTHS), 0.5, np.float32), -1.0, np.zeros(len(FUNCTION_WORDS) + 1))

    def rows(self, hashes: np.ndarray, stems: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedding rows (two of the word, one of the stem) with empty places behind each text, and the texts' starts."""
        low = np.uint64(WORD_ROWS - 1)
        rows = np.stack([hashes & low, hashes >> np.uint64(32) & low, stems.astype(np.uint64)], axis=1).astype(np.int64)
        places = np.repeat(first[1:], PADS)
        return np.insert(rows, places, [WORD_ROWS, WORD_ROWS, STEM_ROWS], axis=0), first[:-1] + PADS * np.arange(len(first) - 1)

    def pooled(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The largest response of each filter in each text, all responses by width, and the embeddings."""
        e = self.words[rows[:, 0]] + self.words[rows[:, 1]] + self.stems[rows[:, 2]]
        ends = np.append(starts[1:], len(rows))
        responses = []
        for width, weights in zip(WIDTHS, self.filters):
            z = e @ weights[0]
            for k in range(1, width):
                z[:-k] += e[k:] @ weights[k]
            z[ends - 1] = z[ends - 2] = -np.inf  # of the empty places one counts, for texts without words
            responses.append(z)
        top = np.concatenate([np.maximum.reduceat(z, starts) for z in responses], axis=1) + self.offsets
        return np.maximum(top, 0), responses, e

    def logits(self, hashes: np.ndarray, stems: np.ndarray, first: np.ndarray) -> np.ndarray:
        if len(first) < 2:
            return np.zeros(0)
        return self.pooled(*self.rows(hashes, stems, first))[0] @ self.output + self.bias

    def scores(self, hashes: np.ndarray, stems: np.ndarray, first: np.ndarray) -> np.ndarray:
        away = self.logits(hashes, stems, first) - self.thresholds[_languages(hashes, first)]
        return 1 / (1 + np.exp(-np.clip(away.astype(float), -30, 30)))


    def weights(self) -> list[np.ndarray]:
        """All trained arrays but the bias."""
        return [*self.filters, self.offsets, self.output, self.words, self.stems]

    def flat(self) -> np.ndarray:
        return np.concatenate([*(w.reshape(-1) for w in self.weights()), [np.float32(self.bias)]])

    def moved(self, by: np.ndarray) -> Classifier:
        """A copy with ``by`` added to the values of ``flat``."""
        new, at = copy.deepcopy(self), 0
        for w in new.weights():
            w += by[at:at + w.size].reshape(w.shape)
            at += w.size
        new.bias += float(by[at])
        return new


def _joined(texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.concatenate([t[0] for t in texts]), np.concatenate([t[1] for t in texts]),
            np.append(0, np.cumsum([len(t[0]) for t in texts])))


class Trainer:
    """Trains a model in place by AdaGrad."""

    def __init__(self, model: Classifier, rate: float = 0.05, past: float = 1e-2) -> None:
        self.model, self.rate = model, rate
        self.past, self.past_bias = [np.full_like(p, past) for p in model.weights()], past

    def _move(self, value: np.ndarray, sums: np.ndarray, slope: np.ndarray, at=slice(None)) -> None:
        sums[at] += slope**2
        value[at] -= self.rate * slope / np.sqrt(sums[at])

    def step(self, words: tuple[np.ndarray, np.ndarray, np.ndarray], toxic: np.ndarray, weight: np.ndarray | float = 1.0) -> None:
        """One step on the word hashes, stem rows and word offsets of some texts."""
        model = self.model
        rows, starts = model.rows(*words)
        top, responses, e = model.pooled(rows, starts)
        error = (weight * (1 / (1 + np.exp(-(top @ model.output + model.bias))) - toxic)).astype(np.float32) / len(toxic)
        back = error[:, None] * model.output * (top > 0)
        slopes = [*(np.zeros_like(f) for f in model.filters), back.sum(axis=0), error @ top]
        ends, touched, pulls = np.append(starts[1:], len(rows)), [], []
        for j, (width, z) in enumerate(zip(WIDTHS, responses)):
            best = np.stack([a + z[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
            pull = back[:, j * FILTERS:(j + 1) * FILTERS]
            for k in range(width):
                slopes[j][k] = np.einsum("tfd,tf->df", e[best + k], pull)
                touched.append((best + k).reshape(-1))
                pulls.append((pull[:, :, None] * model.filters[j][k].T).reshape(-1, DEPTH))
        touched, pulls = np.concatenate(touched), np.concatenate(pulls)
        for value, sums, slope in zip(model.weights(), self.past, slopes):
            self._move(value, sums, slope)
        self.past_bias += float(error.sum())**2
        model.bias -= self.rate * float(error.sum()) / self.past_bias**0.5
        for table, sums, columns in ((model.words, self.past[-2], (0, 1)), (model.stems, self.past[-1], (2,))):
            at, inverse = np.unique(np.concatenate([rows[touched, c] for c in columns]), return_inverse=True)
            slope = np.zeros((len(at), DEPTH), np.float32)
            np.add.at(slope, inverse.reshape(-1), np.concatenate([pulls] * len(columns)))
            slope[at == len(table) - 1] = 0
            self._move(table, sums, slope, at)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, weight: np.ndarray, passes: int = 8, steps: int = 600,
        batch: int = 32, rate: float = 0.05, seed: int = 2) -> Classifier:
    """Train on (word hashes, stem rows) of texts by AdaGrad, in ``passes`` passes and at least ``steps`` steps.

    A fifth of the texts calibrates the thresholds.
    ``weight`` says how many documents a text stands for, so that thresholds suit the natural share of toxic ones.
    """
    model, r = Classifier.new(seed), np.random.default_rng(seed)
    order = r.permutation(len(texts))
    held, train = order[:len(order) // 5], order[len(order) // 5:]
    trainer = Trainer(model, rate)
    for _ in range(max(passes, -(-steps * batch // max(1, len(train))))):
        r.shuffle(train)
        for some in (train[i:i + batch] for i in range(0, len(train), batch)):
            trainer.step(_joined([texts[i] for i in some]), toxic[some])
    if len(held):
        logits, languages = [], []
        for part in (held[i:i + 256] for i in range(0, len(held), 256)):
            words = _joined([texts[i] for i in part])
            logits.append(model.logits(*words))
            languages.append(_languages(words[0], words[2]))
        _calibrate(model, np.concatenate(logits), np.concatenate(languages), toxic[held], weight[held])
    return model


def _calibrate(model: Classifier, logits: np.ndarray, languages: np.ndarray, toxic: np.ndarray, weight: np.ndarray,
               texts: np.ndarray | int = 1) -> None:
    """Set each language's threshold where F1 is largest; one with few toxic texts takes that of all.

    An entry may stand for several ``texts`` of one logit; ``toxic`` is then the share of toxic ones.
    """
    def best(some: np.ndarray) -> float:
        order = np.flatnonzero(some)[np.argsort(-logits[some], kind="stable")]
        hits, taken = np.cumsum(weight[order] * toxic[order]), np.cumsum(weight[order])
        f1 = 2 * hits / (taken + hits[-1])
        at = int(f1.argmax())
        below = logits[order[min(at + 1, len(order) - 1)]]
        return float(logits[order[at]] + below) / 2

    if toxic.any():
        model.thresholds[:] = best(np.ones(len(toxic), bool))
        for k in range(len(model.thresholds)):
            if (toxic * texts)[languages == k].sum() >= 30:
                model.thresholds[k] = best(languages == k)


def train_classifier(docs: DataFrame, labels: DataFrame, allowed: Column, sample: int = SAMPLE) -> Classifier:
    """Fit on ``docs`` with a ``toxic`` label of 0 or 1 in ``labels``, of those whose ``doc_id`` is ``allowed``.

    A first model is fitted on at most ``sample`` documents of each class, drawn by a hash of their id. Where
    there are more, it goes on learning from all of them in many tasks, but for a fifth, all of which set the
    thresholds. Without any labelled document the model is untrained, and scores mean nothing.
    """
    usable = labels.where(allowed & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    more = max(sizes.values(), default=0) > sample
    first = usable.where(~_calibrates()) if more else usable
    drawn = [first.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    chosen = drawn[0].union(drawn[1]).dropDuplicates(["doc_id"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            hashes, stems, first = _features(batch.column("text"))
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), cut(hashes), cut(stems)],
                                             ["doc_id", "toxic", "words", "stems"])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        if not table.num_rows:
            return
        order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
        toxic, words, stems = table["toxic"].to_numpy()[order].astype(np.float32), table["words"], table["stems"]
        weight = np.array([sizes.get(int(k), 0) / max(1, (toxic == k).sum()) for k in toxic])
        texts = [(np.frombuffer(words[i].as_buffer(), np.uint64), np.frombuffer(stems[i].as_buffer(), np.uint16)) for i in order.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, toxic, weight))], pa.binary())], ["model"])

    schema = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("words", pa.binary()), ("stems", pa.binary())])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        read, "doc_id bigint, toxic int, words binary, stems binary")
    # Trained in a task, so that only the model, whose size is fixed, comes to the driver.
    trained = rows.repartition(1).mapInArrow(learn, "model binary").collect()
    model = pickle.loads(trained[0]["model"]) if trained else Classifier.new()
    if not more:
        return model
    known = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return set_thresholds(learn_from_all(model, docs.where(allowed), known, sizes), docs.where(allowed), known)


def _calibrates() -> Column:
    """Whether a document sets thresholds instead of being learned from."""
    return F.coalesce(F.pmod(F.xxhash64(F.lit("thresholds"), "doc_id"), F.lit(5)) == 0, F.lit(False))


def learn_from_all(model: Classifier, docs: DataFrame, known: DataFrame, sizes: dict[int, int], batch: int = 32) -> Classifier:
    """The model after one pass over all documents with a label in ``known`` that do not set thresholds.

    Each task trains a copy on its documents. Every weight then moves by the mean over the tasks that moved it.
    Both classes count alike; ``sizes`` has their numbers of documents.
    """
    shared, total = docs.sparkSession.sparkContext.broadcast(model), sum(sizes.values())
    weight = np.array([total / (2 * max(1, sizes.get(k, 0))) for k in (0, 1)])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(copy.deepcopy(shared.value), rate=0.02, past=0.1)
        for part in (part for whole in batches for part in text_slices(whole, "text")):
            hashes, stems, first = _features(part.column("text"))
            toxic = part.column("toxic").to_numpy()
            order = np.random.default_rng(len(hashes)).permutation(len(toxic))
            for some in (order[i:i + batch] for i in range(0, len(order), batch)):
                texts = [(hashes[first[i]:first[i + 1]], stems[first[i]:first[i + 1]]) for i in some]
                trainer.step(_joined(texts), toxic[some], weight[toxic[some]])
        moves = np.array_split(trainer.model.flat() - shared.value.flat(), PIECES)
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([m.tobytes() for m in moves], pa.binary())], ["piece", "moves"])

    def mean(table: pa.Table) -> pa.Table:
        total, times = 0.0, 0
        for moves in table["moves"]:
            move = np.frombuffer(moves.as_buffer(), np.float32)
            total, times = total + move.astype(float), times + (move != 0)
        found = (total / np.maximum(times, 1)).astype(np.float32)
        return pa.table({"piece": table["piece"][:1], "moves": pa.array([found.tobytes()], pa.binary())})

    tasks = -(-total // SHARD)
    texts = docs.where(~_calibrates()).select("doc_id", "text").repartition(tasks, "doc_id")
    rows = texts.join(known.repartition(tasks, "doc_id").hint("merge"), "doc_id").select("text", "toxic")
    schema = "piece int, moves binary"
    pieces = rows.mapInArrow(learn, schema).groupBy("piece").applyInArrow(mean, schema).collect()
    shared.destroy()
    return model.moved(np.concatenate([np.frombuffer(r["moves"], np.float32) for r in sorted(pieces, key=lambda r: r["piece"])]))


def set_thresholds(model: Classifier, docs: DataFrame, known: DataFrame) -> Classifier:
    """The model with thresholds from all documents with a label in ``known`` that it did not learn from."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in text_slices(whole, "text", SLICE_BYTES)):
            hashes, stems, first = _features(part.column("text"))
            steps = np.round(shared.value.logits(hashes, stems, first) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_languages(hashes, first).astype(np.int32)), pa.array(steps)],
                                             ["doc_id", "language", "step"])

    rated = docs.where(_calibrates()).select("doc_id", "text").mapInArrow(rate, "doc_id bigint, language int, step bigint")
    counts = rated.join(known, "doc_id").groupBy("language", "step").agg(F.count(F.lit(1)).alias("texts"), F.avg("toxic").alias("toxic")).toArrow()
    shared.destroy()
    step, language, texts, toxic = (counts[c].to_numpy() for c in ("step", "language", "texts", "toxic"))
    model = copy.deepcopy(model)
    _calibrate(model, step / STEPS, language, toxic, texts, texts)
    return model


def score_toxicity(docs: DataFrame, model: Classifier, score: str = "toxicity") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, from their whole ``text`` alone; toxic at 0.5 or more.

    Null and empty texts get the score of a text without words. A column named ``score`` is replaced.
    """
    docs = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the constants above

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE_BYTES)):
            found = shared.value.scores(*_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, score])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(apply, f"{fields}, `{score}` double")


def fold(key: Column) -> Column:
    """A document's fold, 0 to 4, by the CRC-32 of its id as text."""
    return F.crc32(key.cast("string")) % 5


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out of training (fold 0), its score, and 1 if that is 0.5 or more."""
    model = train_classifier(docs, labels, fold(F.col("doc_id")) != 0)
    return score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a classifier trained on ``labels`` finds toxic.

    All documents stay where nothing can be learned, as ``docs`` has no toxic or no clean one that is labelled.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    if known.select("toxic").distinct().count() < 2:
        return docs
    model = train_classifier(docs, labels, F.lit(True))
    return score_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < 0.5).select(*docs.columns)
