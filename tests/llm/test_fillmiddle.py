"""Cuts against a plain split into units, and round trips."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F
from rows import ODD, documents, prose
from voltide.llm import fillmiddle


def plain_way(key, text: str | None) -> tuple:
    """The same rearrangement through a list of all units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_way_and_comes_back(spark):
    rng = random.Random(4)
    shared = prose(rng, 3000)
    rows = [(k, rng.choice(("", "né 😀", "<P", "S>")) + prose(rng, rng.randrange(1, 500)) + shared[rng.randrange(9000):]) for k in range(100, 200)]
    rows += [(k, c * 20_000) for k, c in enumerate(("a", ".", "é", "😀", "a é", "\n"), 300)]
    rows += [(400, "holds <M> itself"), (401, "<"), (402, "<P<S<M"), *ODD]
    made = documents(spark, rows).select("doc_id", fillmiddle.transformed().alias("m"))
    found = made.select("doc_id", "m.*", fillmiddle.restored(F.col("m.output"), F.col("m.form")).alias("back")).collect()
    order = lambda r: tuple(map(str, r))
    assert sorted((tuple(r)[:6] for r in found), key=order) == sorted(((k, *plain_way(k, t)) for k, t in rows), key=order)
    assert sorted((str(r.doc_id), r.back) for r in found) == sorted((str(k), t or "") for k, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_chunks_follow_the_text():
    rng = random.Random(5)
    passage = prose(rng, 4000).encode()
    one, other = (set(fillmiddle.chunks(prose(rng, n).encode() + passage)) for n in (50, 777))
    assert len(one & other) > 0.8 * len(one)
    for text in (b"", b"a" * 9999, "ö".encode() * 9999, b"\x80" * 9999, passage):
        assert b"".join(fillmiddle.chunks(text)) == text
        assert all(len(c) <= 4096 for c in fillmiddle.chunks(text))


def test_no_documents(spark):
    assert documents(spark, ODD).limit(0).select(fillmiddle.transformed()).count() == 0
