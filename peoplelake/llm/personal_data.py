"""Personal data in texts: addresses, card and phone numbers.

Plain rules find the usual spellings. A semi-Markov conditional random field learns from them how such
data look as a whole, also when written in another way, and adds what the rules miss, for example
``name (at) host (dot) org`` or a phone number without its plus sign.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelake.llm.semi_markov import SemiMarkov, span_features, tokens
from peoplelake.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
#: Texts that the model learns from at most, and their greatest length. They are drawn by a hash of the text.
SAMPLE, SAMPLE_LENGTH = 300, 20_000
#: Characters beside personal data that the model learns with them, and those around a possible place that are searched.
MARGIN, REACH = 24, 64

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Where other spellings may stand: seven digits or more among marks, or an address sign in words.
_PLACES = re.compile(r"[0-9](?:[\x20()./\[\]_-]{0,3}[0-9]){6,}|[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}|[(\[]\x20?at\x20?[)\]]", re.IGNORECASE)


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def valid_check_digit(digits: list[int]) -> bool:
    """Whether a card number's digits pass the Luhn test."""
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. The part before the sign is looked for from there, in time linear in the text."""
    done = 0
    for m in _HOST.finditer(text):
        start = m.start()
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that the plain rules find, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and valid_check_digit(d):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _windows(text: str, places: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Places with their margins, those that touch joined."""
    at = end = None
    for a, b in sorted(places):
        if end is not None and a - REACH <= end:
            end = max(end, min(len(text), b + REACH))
            continue
        if end is not None:
            yield at, end
        at, end = max(0, a - REACH), min(len(text), b + REACH)
    if end is not None:
        yield at, end


#: Other ways to write what a rule found.
_SPELLINGS: dict[int, list[Callable[[str], str]]] = {
    0: [lambda s: s.replace("@", " (at) ").replace(".", " (dot) "), lambda s: s.replace("@", "[at]").replace(".", "[dot]"), lambda s: s.replace("@", " (at) ")],
    1: [lambda s: s.replace(".", "[.]")],
    2: [lambda s: ".".join(re.findall("[0-9]{1,4}", "".join(map(str, _digits(s))))), lambda s: "/".join(re.findall("[0-9]{1,4}", "".join(map(str, _digits(s)))))],
    3: [lambda s: re.sub(r"^\+[0-9]+\x20*", "", s), lambda s: re.sub(r"^\+", "00", s), lambda s: re.sub(r"[()]", "", s[1:]).replace(" ", ".").replace("-", ".")],
}


def training_texts(texts: Iterable[str]) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Short texts with their entities: everything the rules find, also in other spellings, and numbers that are none of it."""
    out = []
    for text in texts:
        spans = rule_spans(text)
        single = [s for k, s in enumerate(spans) if not any(s[0] < o[2] and o[0] < s[2] for o in spans[:k] + spans[k + 1:])]
        for a, kind, b in single:
            before, after = text[max(0, a - MARGIN):a], text[b:b + MARGIN]
            if rule_spans(before) or rule_spans(after):
                continue
            for spell in (str, *_SPELLINGS[kind]):
                written = spell(text[a:b])
                at = tokens(before + written + after)
                first, end = np.searchsorted(at, [len(before), len(before) + len(written)])
                if at[first] == len(before) and at[end] == len(before) + len(written) and 0 < end - first <= 24:
                    out.append((before + written + after, [(int(first), int(end), kind + 1)]))
        places = [m.span() for m in _PLACES.finditer(text) if not any(s[0] < m.end() and m.start() < s[2] for s in spans)]
        out += [(text[a:b][:200], []) for a, b in _windows(text, places) if not rule_spans(text[a:b])]
    return out


def learn_personal_data(docs: DataFrame) -> SemiMarkov:
    """A model of personal data from a sample of at most ``SAMPLE`` texts of ``docs`` that hold digits or address signs."""
    short = docs.where((F.length("text") <= SAMPLE_LENGTH) & F.col("text").rlike("@|[0-9]{3}")).select("text", F.xxhash64("text").alias("h"))
    # The smallest hashes are found first, so that few texts travel however many tasks there are.
    last = short.select("h").distinct().orderBy("h").limit(SAMPLE).agg(F.max("h")).first()[0]
    sample = short.where(F.col("h") <= last).select("text").distinct().orderBy("text").collect() if last is not None else []
    model = SemiMarkov.new(KINDS)
    examples = training_texts(r["text"] for r in sample)
    if any(entities for _, entities in examples):
        model.learn(examples)
    return model


def more_spans(text: str, known: list[tuple[int, int, int]], model: SemiMarkov) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the model finds apart from the ``known`` spans."""
    places, k = [], 0
    for m in _PLACES.finditer(text):
        while k < len(known) and known[k][2] <= m.start():
            k += 1
        if not any(s[0] < m.end() and m.start() < s[2] for s in known[max(0, k - 4):k + 8]):
            places.append(m.span())
    found = []
    for a, b in _windows(text, places):
        part = text[a:b]
        at = tokens(part)
        found += [(a + int(at[i]), kind - 1, a + int(at[j])) for i, j, kind in model.best(span_features(part, at))]
    ends = sorted(known)
    return [s for s in found if not any(o[0] < s[2] and s[0] < o[2] for o in ends)]


def find_personal_data(docs: DataFrame, model: SemiMarkov | None = None) -> DataFrame:
    """Every row of ``docs`` with ``found``: its spans as (start, end, kind, rule), in code points.

    ``rule`` tells whether a plain rule found the span; the model's own never overlap those. Null and empty texts have no spans, repeated
    rows stay separate rows, and a column of ``docs`` that is already named ``found`` is replaced. Without a ``model``, one is
    learned from the texts; where these hold no personal data, it finds nothing.
    """
    docs = docs.drop("found")
    model = docs.sparkSession.sparkContext.broadcast(model or learn_personal_data(docs))  # 150,000 weights
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("rule", pa.bool_())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = rule_spans(text)
                spans = sorted([(*s, True) for s in base] + [(*s, False) for s in more_spans(text, base, model.value)])
                found.append([dict(start=a, end=b, kind=KINDS[k], rule=rule) for a, k, b, rule in spans])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "found"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scan, f"{fields}, found array<struct<start: bigint, end: bigint, kind: string, rule: boolean>>")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each kind the rules found, a digest of these spans, and all spans.

    Spans are written ``kind:start:end``, ordered by start and then kind, and joined by commas; the digest is a SHA-256.
    """
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["rule"] & (s["kind"] == kind))).cast("long")
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(F.filter("found", lambda s: s["rule"])), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
