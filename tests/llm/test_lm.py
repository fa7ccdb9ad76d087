"""Model scores against a plain version with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from rows import ODD, documents, prose
from voltide.llm import lm


def test_counts_and_scores(spark, monkeypatch):
    rng = random.Random(6)
    rows = [*ODD]
    for k in range(100, 300):
        word, out = "w0", []
        for _ in range(rng.randrange(80)):  # each word is often followed by its successor
            word = f"W{(int(word[1:]) + 1) % 50}" if rng.random() < 0.7 else prose(rng, 1, 50).strip(".")
            out.append(word)
        rows.append((k, " ".join(out)))
    held = lambda k: k is not None and k % 5 == 2
    docs = documents(spark, rows).selectExpr("doc_id", "text", "doc_id % 5 = 2 as held_out")
    tokens = [(k, [*(t or "").encode().lower().split(), "</s>"]) for k, t in rows]
    single = Counter(w for k, t in tokens if not held(k) for w in t)
    double = Counter(p for k, t in tokens if not held(k) for p in zip(["<s>", *t], t))
    contexts = single | {"<s>": sum(not held(k) for k, _ in tokens)}
    n, v = single.total(), len(single)
    seen = []
    real = lm.mixture_weights
    monkeypatch.setattr(lm, "mixture_weights", lambda *a: seen.append(real(*a)) or seen[0])
    found = lm.score(docs, "held_out").collect()

    def plain(key, t):
        base = sum(math.log10((single[w] + 1) / (n + v + 1)) for w in t)
        full = 0.0
        for a, b in zip(["<s>", *t], t):
            c = contexts.get(a, 0)
            x, y, z = seen[0][int(math.log2(c)) + 1 if c else 0]
            full += math.log10(x * double[a, b] / max(c, 1) + y * single[b] / n + z / (v + 1))
        return str(key), held(key), len(t), sum(single[w] > 0 for w in t), n, round(base, 6), round(full, 6)

    assert sorted(plain(*x) for x in tokens) == sorted(
        (str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in found)
    out = [r for r in found if r.held_out]
    assert sum(r.score for r in out) > 0.8 * sum(r.base_score for r in out)  # logs: a better model is nearer zero
    assert np.allclose(seen[0].sum(1), 1)


def test_no_rows(spark):
    docs = documents(spark, ODD).limit(0).selectExpr("doc_id", "text", "false as held_out")
    assert lm.score(docs, "held_out").count() == 0


def test_packing():
    for kind in (np.uint32, np.uint64):
        x = np.array([0, 1, 2 ** 31, 77], kind)
        assert lm._unpack(lm._pack(x), kind).tolist() == x.tolist()
        assert len(lm._unpack(b"", kind)) == 0
