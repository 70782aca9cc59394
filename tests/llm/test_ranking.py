"""Ranked search against scoring every document, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from peoplelake.llm import ranking


def plain_ranking(docs: list, items: list, kept: int) -> list[tuple]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(split(t))) for i, t, *_ in docs]
    held, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text, *_ in items:
        found = []
        for i, c in counts:
            m = 10 + 90 * c.total() * held // total
            score = sum(math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(split(text)))
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:kept], 1)]
    return sorted(out)


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "GROUP", 64)
    monkeypatch.setattr(ranking, "QUERY_TERMS", 60)
    r = random.Random(2)
    words = [f"w{int(r.paretovariate(0.7))}" for _ in range(3000)] + ["É", "é", "漢字", "A1", "don't", "x-y"]
    texts = [" ".join(r.choices(words, k=int(min(900, r.paretovariate(0.5))))) for _ in range(500)]
    docs = [(k, t, k, "clash") for k, t in enumerate(texts)] + [(900, None, 1, ""), (901, "", 1, ""), (902, " -- ", 1, ""), (None, texts[0], 1, "")]
    docs += [(910 + k, texts[7], 1, "") for k in range(30)] + docs[:3]
    items = [(k, " ".join(r.sample(words, 12))) for k in range(12)] + [(50, texts[7]), (51, None), (52, "never seen"), (53, "w1 W1 é")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, rank int, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, ranking.rank_documents(frame, asked).collect()))
    assert got == plain_ranking(docs, items, 10) and len(got) > 100
    for empty in (ranking.rank_documents(frame.where("false"), asked), ranking.rank_documents(frame, asked.where("false"))):
        assert empty.count() == 0 and empty.columns == ["item_id", "rank", "doc_id", "score"]
