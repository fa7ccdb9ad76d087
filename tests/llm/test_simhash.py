"""SimHash fingerprints, links and classes against a plain version that compares all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash

from rows import ODD, documents, prose
from voltide.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints: dict) -> dict:
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {k: find(k) for k in prints}


def test_fingerprints_and_classes_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [prose(rng, 300) for _ in range(20)]
    near = [" ".join(w if rng.random() > 0.004 else "new" for w in t.split()) for t in texts for _ in range(6)]
    rows = list(enumerate([*texts, *near, "", None, "A b", "a B", "one"]))
    prints = {k: plain_fingerprint(t) for k, t in rows}
    classes = plain_classes(prints)
    assert 20 < len(set(classes.values())) < len(rows) - 10
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.fp % 2 ** 64, r.component_id) for r in found} == {k: (prints[k], classes[k]) for k in prints}


def test_large_buckets_give_the_same_classes(spark):
    rng = random.Random(5)
    start = [rng.getrandbits(64) for _ in range(4)]
    values = {s ^ sum(1 << i for i in rng.sample(range(64), rng.randrange(5))) for s in start for _ in range(60)}
    values = [v - 2 ** 64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    expected = plain_classes({v: v % 2 ** 64 for v in values})
    for limit in (0, 3, 1000):
        found = {r.node: r.root for r in simhash.components(simhash.links(prints, bucket_limit=limit)).collect()}
        assert {v: found.get(v, v) for v in values} == expected


def test_masks_cover_every_pair_of_bits():
    masks = [m % 2 ** 64 for m in simhash.covering_masks(2)]
    assert len(masks) == 7
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in range(64))


def test_keep_one_row_of_each_class(spark):
    docs = documents(spark, ODD)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect())
    # NULL, empty and blank texts are one class; the repeated row stays once.
    assert ids == [(False, 1), (False, 4), (False, 5), (False, 6), (False, 7), (False, 7), (True, 0)]
    assert simhash.keep_one(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
