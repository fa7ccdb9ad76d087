"""Benchmark search against a plain scan of all pairs."""

from __future__ import annotations

import random

import pytest

from rows import ODD, documents, prose
from voltide.llm import decontaminate


def plain_share(item: str, text: str) -> float:
    a, b = (decontaminate.plain_words((t or "").encode()) for t in (item, text))
    n = min(5, len(a))
    cut = lambda w: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
    return len(cut(a) & cut(b)) / len(cut(a)) if n else 0.0


@pytest.fixture(scope="module")
def case():
    rng = random.Random(9)
    items = [(i, prose(rng, n)) for i, n in enumerate([1, 3, 5, 6, 9, 14, 20, 33, 59, 200])]
    items += [(90, items[6][1].upper()), (91, ""), (92, None)]
    rows = list(ODD)
    for k in range(100, 160):
        words = prose(rng, rng.randrange(20, 900)).split()
        for _, text in rng.sample(items[:10], 2):
            part = [w if rng.random() > 0.03 else "other" for w in text.split()]
            at = rng.randrange(len(words))
            words[at:at] = part[: rng.choice([len(part), len(part), len(part) * 3 // 4])]
        rows.append((k, " ".join(words)))
    return items, rows


def test_same_pairs_as_a_plain_scan(spark, case):
    items, rows = case
    table = spark.createDataFrame(items, "item_id int, text string")
    expected = {(d, i): plain_share(t, x) for d, x in rows for i, t in items if plain_share(t, x) >= 0.8}
    assert len(expected) > 60
    found = decontaminate.find_items(documents(spark, rows), table).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == pytest.approx(expected)
    left = decontaminate.without_items(documents(spark, rows), table)
    assert sorted(r.doc_id or -1 for r in left.collect()) == sorted(d or -1 for d, x in rows if all((d, i) not in expected for i, _ in items))


def test_blocks_of_items_add_up(case):
    items, rows = case
    packed = [(i, (t or "").encode()) for i, t in items]
    texts = [(x or "").encode() for _, x in rows]
    whole = decontaminate.ItemIndex(packed)
    halves = [decontaminate.ItemIndex(packed[:6]), decontaminate.ItemIndex(packed[6:])]
    for x in texts:
        assert sorted(whole.search(x)) == sorted(halves[0].search(x) + halves[1].search(x))


def test_without_items_nothing_is_found(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.find_items(docs, none).count() == 0
    assert decontaminate.without_items(docs, none).count() == len(ODD)
