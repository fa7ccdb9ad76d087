"""Targets by hand, and mixtures that meet them."""

from __future__ import annotations

from collections import defaultdict

import random

import pytest

from rows import ODD, documents, prose
from voltide.llm import mixing


def test_targets_by_hand():
    # 120 words over weights 1, 2, 3: 20, 40, 60.
    assert mixing.targets({"a": 40, "b": 40, None: 40}) == {"a": 20, "b": 40, None: 60}
    # NULL would get 60 but stops at 3 times 10; 90 are left for weights 1 and 2.
    assert mixing.targets({"a": 60, "b": 50, None: 10}) == {None: 30, "a": 30, "b": 60}
    assert mixing.targets({"a": 0}) == {"a": 0}
    assert mixing.targets({}) == {}


def test_mixture_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(900)]
    docs = documents(spark, [*rows, *[(i, t, "odd") for i, t in ODD]])
    found = mixing.mixture(docs).collect()
    assert len(found) == len(rows) + len(ODD)
    taken, target = defaultdict(int), {}
    for r in found:
        assert r.taken == r.copies * r.size and r.copies <= 3
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.copies >= int(r.target // r.source_size)  # whole epochs come first
    assert all(0 <= target[s] - taken[s] <= 3 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixture(docs.repartition(5)).collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in found)


def test_better_documents_are_taken_more_often(spark):
    words = "word " * 10
    marks = "1234 5678 " * 5
    docs = documents(spark, [(k, (words if k % 2 else marks) + str(k), "a") for k in range(2000)] + [(-1, words * 400, "b")])
    found = [r for r in mixing.mixture(docs, weights=(1, 6)).collect() if r.source == "a" and r.copies]
    assert 100 < len(found) < 1900
    assert sum(r.doc_id % 2 for r in found) > 0.65 * len(found)


def test_a_long_document_at_the_end_is_passed_over(spark):
    rng = random.Random(9)
    docs = documents(spark, [(k, prose(rng, 700 if k % 20 == 0 else rng.randrange(5, 40)), f"s{k % 3}") for k in range(600)])
    taken, target, left_out = defaultdict(int), {}, defaultdict(list)
    for r in mixing.mixture(docs).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        if r.copies == int(r.target // r.source_size):  # whole epochs only
            left_out[r.source].append(r.size)
    # Nothing that was left out would still fit.
    assert all(0 <= target[s] - taken[s] < min(left_out[s]) for s in target)


def test_no_rows(spark):
    assert mixing.mixture(documents(spark, ODD).limit(0)).count() == 0
