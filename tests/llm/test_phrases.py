"""Phrase mining and its counters against plain counting, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from peoplelake.llm import phrases
from peoplelake.llm.quotient import Counters, permuted, restored

DOC = "doc_id long, text string, lang string, n long, phrase string"


def plain_phrases(rows, least: int, kept: int) -> list[tuple]:
    """All rules, one after the other, over all sequences."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        often = {g: a for g, a in counts.items() if len(g) > 1 and a >= least}
        covered = {g[i:j] for g, whole in often.items() for i in range(len(g)) for j in range(i + 2, len(g) + 1)
                   if j - i < len(g) and 100 * whole >= 80 * counts[g[i:j]]}
        found = []
        for g, a in often.items():
            if g not in covered:
                score, _, left, right = min((2_000_000 * a // (counts[g[:k]] + counts[g[k:]]), k, counts[g[:k]], counts[g[k:]]) for k in range(1, len(g)))
                found.append((-score, -a, " ".join(g).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:kept], 1)]
    return sorted(out)


def test_phrases_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    r = random.Random(4)
    fixed = ["new york city", "New York", "de  facto\tstandard é", "a b c d e f", "x.y z", "été 漢字 ß", "Été 漢字"]
    texts = ["".join(r.choice(fixed + ["lorem", "ipsum", "dolor", "sit"]) + r.choice([" ", " ", ", ", "\n", "\t", "! "]) for _ in range(60)) for _ in range(90)]
    rows = [(k, t, ["en", "de", None, "und", "x\ty"][k % 5], 1, "clash") for k, t in enumerate(texts)]
    rows += [(900, None, "en", 1, ""), (901, "", None, 1, ""), (902, " ,\n.", "fr", 1, ""), (903, "lone", "en", 1, ""), *rows[:9]]
    docs = spark.createDataFrame(rows, DOC).repartition(3)
    for kept in (5, 2000):
        got = sorted(map(tuple, phrases.mine_phrases(docs, least=12, kept=kept).collect()))
        assert got == plain_phrases(rows, 12, kept) and len(got) > 12
    assert phrases.mine_phrases(docs.where("false")).count() == 0


def test_every_shard_has_a_task_of_its_own(spark):
    shards = spark.range(128).selectExpr("cast(id % 64 as int) as shard")
    tasks = phrases._apart(shards, 6).groupBy(F.spark_partition_id()).agg(F.count_distinct("shard").alias("n")).collect()
    assert [t["n"] for t in tasks] == [1] * 64


def test_counters_are_lossless():
    r = np.random.default_rng(1)
    ids = r.integers(0, 2**32, (2, 4, 5000), dtype=np.uint64)
    ids[:, :, 2500:] = ids[:, :, :2500]  # made to repeat
    ids[1, 3] = 0
    parts, plain = [], Counter()
    for w in ids:
        first, second = w[0] << np.uint64(32) | w[1], w[2] << np.uint64(32) | w[3]
        assert (restored(permuted(first, second), second) == first).all()
        parts += [Counters.from_shard(3, *row) for row in Counters.of(permuted(first, second), second).shards(3)]
        plain.update(zip(first.tolist(), second.tolist()))
    whole = Counters.merged(parts)
    assert dict(zip(zip(restored(whole.first, whole.second).tolist(), whole.second.tolist()), whole.n.tolist())) == plain
