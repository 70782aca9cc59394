"""Secrets in texts: credentials, keys and long hexadecimal values.

All rules are compiled into one automaton that reads each byte once and tells in which short pieces of a
text which rules find something. In these pieces, a small automaton of the rule's own fixes where the spans begin and end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelake.llm.automaton import Automaton, compile_all
from peoplelake.llm.words import text_bytes, text_slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the longest matches of ``span``, not overlapping, from left to right.

    With ``counts``, only those that match it as a whole count. ``joint`` goes into the automaton of all rules. It matches
    in every span that counts and goes on as long as any span may; it may match more, if that keeps the automaton small.
    """

    kind: str
    joint: str
    span: str
    counts: str = ""


_KEY = r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
_PRIVATE_KEY = r"-----BEGIN[A-Z\x20]*PRIVATE\x20KEY-----(?:[A-Za-z0-9+/=\x20\x09-\x0D]+-----END[A-Z\x20]*PRIVATE\x20KEY-----)?"
RULES = (
    Rule("assign", _KEY + r"[A-Za-z0-9+/_.=-]+", _KEY + r"[A-Za-z0-9+/_.=-]+", _KEY + r"[A-Za-z0-9+/_.=-]{12,}"),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}", r"[0-9a-f]+", r"[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY, _PRIVATE_KEY),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]+", r"gh[pousr]_[A-Za-z0-9]{20,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")


@cache
def _automata(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton]]:
    """The automaton of all rules, and each rule's own, whose second bit says that a span counts."""
    return compile_all([r.joint for r in rules]), [compile_all([r.span, r.counts or r.span], anywhere=False) for r in rules]


def _spans(texts: pa.Array, rules: tuple[Rule, ...]) -> dict[int, list[tuple[int, int, str]]]:
    """(start, end, kind) in code points for each text with secrets, by start, then in the order of the rules."""
    joint, own = _automata(rules)
    data, bounds = text_bytes(texts)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for begin, end, bits in joint.hits(data, bounds):
        text = int(np.searchsorted(bounds, begin, "right")) - 1
        at = begin - int(bounds[text])
        for k, rule in enumerate(own):
            if bits >> k & 1:
                spans = [(at + a, k, at + b) for a, b, kinds in rule.matches(data[begin:end]) if kinds & 2]
                if spans:
                    found.setdefault(text, []).extend(spans)
    out = {}
    for text, spans in found.items():
        points = np.cumsum(data[bounds[text]:bounds[text + 1]] & 0xC0 != 0x80)  # up to each byte
        out[text] = [(int(points[a]) - 1, int(points[b - 1]), rules[k].kind) for a, k, b in sorted(spans)]
    return out


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with ``secrets``: its spans as (start, end, kind), in code points.

    Null and empty texts have no spans. Equal rows stay separate rows. A column
    of ``docs`` that is already named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, text)):
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i, spans in _spans(batch.column(text), rules).items():
                found[i] = [dict(zip(("start", "end", "kind"), x)) for x in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scan, f"{fields}, secrets array<struct<start: bigint, end: bigint, kind: string>>")


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; overlapping ones become one.

    Texts without secrets, null ones included, and all other columns stay as they are.
    """
    def hide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, text)):
            at, column = batch.schema.get_field_index(text), batch.column(text)
            found = sorted(_spans(column, rules).items())
            if found:
                hit = np.zeros(len(column), bool)
                hit[[i for i, _ in found]] = True
                clean = [_hidden(column[i].as_py(), spans) for i, spans in found]
                column = pc.replace_with_mask(column, pa.array(hit), pa.array(clean, column.type))
            yield batch.set_column(at, batch.schema.field(at), column)

    return docs.mapInArrow(hide, docs.schema)


def _hidden(text: str, secrets: list[tuple[int, int, str]]) -> str:
    out, at = [], 0
    for start, end, kind in secrets:
        if end > at:
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = end
    return "".join([*out, text[at:]])


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of the three base kinds, a digest of their spans, and all spans.

    Spans are written ``kind:start:end``, ordered by start and joined by commas; the digest
    is the SHA-256 of the base kinds' list (of the empty text, if there are none).
    """
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
