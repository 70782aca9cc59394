"""Personal data against plain patterns and full enumeration. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np

from peoplelake.llm import personal_data
from peoplelake.llm.semi_markov import LONGEST, SemiMarkov, span_features, tokens

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), k, m.end()))
    return sorted(out)


def person(r: random.Random) -> str:
    digits = "".join(r.choices("0123456789", k=15))
    card = next(digits + c for c in "0123456789" if luhn(digits + c))
    return r.choice([r.choice(["ann.%d", "eve%d", "bob", "max.moe"]).replace("%d", str(r.randint(1, 99))) + r.choice(["@mail.example.org", "@example.com"]), f"+1 ({r.randint(200, 999)}) 555-{r.randint(1000, 9999)}", card, "10.20.30.%d" % r.randint(1, 254)])


def texts(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    words = lambda: " ".join(r.choices(["lorem", "ipsum", "dolor", "sit", "version 3.0", "in 1998,", "é"], k=r.randint(4, 9)))
    return [f"{words()} {person(r)} {words()}, {r.randint(10 ** 11, 10 ** 12)} {words()}" for _ in range(n)]


def test_rules_match_plain_patterns():
    r = random.Random(1)
    odd = ["a@b.c@d.e", " @b.c@d.e", "x@y", "x@y..z", "1.2.3.4.5.6.7.8", "1.2.3.999", "0001.2.3.4", "+12345678", "+1 (2) 3456789-", "é.a@b-c.de-.", "4111 1111 1111 1111", "4111  1111",
           "1" * 5000, "a" * 5000 + "@b.c", "", "٣@b.c", "+1" * 9]
    pieces = ["4111-1111-1111-1111", "+49 30 1234567", ".", "@", " ", "a", "7", "192.168.0.1", "-", "+"]
    for text in odd + ["".join(r.choices(pieces, k=12)) for _ in range(400)]:
        assert personal_data.rule_spans(text) == plain_spans(text), text[:80]


def test_best_labelling_and_sums_match_enumeration():
    text = "a (at) b.c 1-2"
    features = span_features(text, tokens(text))[:7]
    n, r = len(features), np.random.default_rng(3)
    model = SemiMarkov.new(("x", "y"))
    model.weights, model.steps = r.normal(size=model.weights.shape), r.normal(size=model.steps.shape)
    scores = model.scores(features[None], np.array([n]))[0]
    every = []
    for ends in product([0, 1], repeat=n - 1):
        cuts = [0, *(k + 1 for k, e in enumerate(ends) if e), n]
        spans = list(zip(cuts, cuts[1:]))
        for kinds in product(range(3), repeat=len(spans)):
            total = sum(scores[a, b - a - 1, k] + model.steps[before, k] for (a, b), k, before in zip(spans, kinds, (0, *kinds)))
            if np.isfinite(total):
                every.append((total, [(a, b, k) for (a, b), k in zip(spans, kinds) if k]))
    assert n <= LONGEST and model.best(features) == max(every)[1]
    whole, segments, _ = model.chances(features[None], np.array([n]))
    sums = np.array([t for t, _ in every])
    assert np.isclose(whole[0], np.log(np.exp(sums).sum()))
    assert np.isclose(segments[0, 2, 1, 1], sum(np.exp(t - whole[0]) for t, found in every if (2, 4, 1) in found))


def test_model_finds_other_spellings(spark):
    known = spark.createDataFrame([(t,) for t in texts(5, 120)], "text string")
    model = personal_data.learn_personal_data(known)
    held_out = personal_data.training_texts(texts(6, 60))
    right = sum(model.best(span_features(t, tokens(t))) == entities for t, entities in held_out)
    assert right >= 0.95 * len(held_out) > 100
    docs = [(1, "write to ann (at) mail (dot) example (dot) org today", "x"), (2, None, "x"), (3, "", "x"), (4, "plain words, version 3.0 of 1998", "x"),
            (5, texts(7, 1)[0], "x"), (5, texts(7, 1)[0], "x"), (6, "word " * 50_000 + "bob@example.com", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, found string")
    got = {r["doc_id"]: r["found"] for r in personal_data.find_personal_data(frame, model).collect()}
    assert [(s["kind"], s["rule"]) for s in got[1]] == [("email", False)] and not got[2] and not got[3] and not got[4]
    assert [(s["start"], s["end"]) for s in got[6]] == [(250_000, 250_015)]
    report = {r["doc_id"]: r for r in personal_data.personal_data_report(frame).collect()}
    for i, text, _ in docs:
        base = plain_spans(text or "")
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in base)
        assert report[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [report[i][f"n_{kind}"] for kind in PATTERNS] == [sum(k == j for _, k, _ in base) for j in range(4)]
    assert personal_data.personal_data_report(frame.where("false")).count() == 0
