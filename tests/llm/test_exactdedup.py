"""The cuckoo index against a dictionary, and duplicates against grouping."""

from __future__ import annotations

import hashlib
import random

from rows import ODD, documents
from voltide.llm import exactdedup


def test_index_equals_a_dictionary():
    rng, index, plain = random.Random(2), exactdedup.CuckooIndex(2), {}
    for step in range(6000):
        digest = hashlib.sha256(str(rng.randrange(1500)).encode()).digest()
        if rng.random() < 0.35:
            assert index.delete(digest) == (plain.pop(digest, None) is not None)
        elif digest in plain:
            assert index.find(digest)[1] == plain[digest]
        else:
            assert index.find(digest) is None
            index.insert(digest, step)
            plain[digest] = step
    assert {d: v for d, v in index.items()} == plain and index.count == len(plain)


def test_duplicates(spark):
    rows = [*ODD, *[(k, f"Text {k % 7}" if k % 2 else f"tEXT {k % 7}") for k in range(100, 180)], (500, "É"), (501, "é")]
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for k, t in rows:
        groups.setdefault(lower(t), []).append(k)
    found = exactdedup.duplicates(documents(spark, rows)).collect()
    largest = lambda keys: max((k for k in keys if k is not None), default=None)
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found) == sorted(
        str((k, largest(groups[lower(t)]), len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest())) for k, t in rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups)
    assert all(r.doc_id == r.keep_id for r in kept)
    assert exactdedup.duplicates(documents(spark, ODD).limit(0)).count() == 0
