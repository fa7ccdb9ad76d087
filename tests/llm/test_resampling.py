"""Importance weights and draws against a plain version."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from rows import ODD, documents, prose
from voltide.llm import resampling


def plain_way(rows: list[tuple], target: list, longest: int, buckets: int, percent: int) -> list[tuple]:
    def found(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for x in texts for b in found(x)[1]) for texts in ([x for _, x in rows], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = []
    for key, text in rows:
        n, features = found(text)
        h = int(sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features)
        out.append((key, n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r: i for i, r in enumerate(long[:percent * len(long) // 100], 1)}
    return [(*r, ranks.get(r)) for r in out]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_plain_way(spark, longest):
    rng = random.Random(longest)
    rows = [(k, prose(rng, rng.randrange(1, 90)) + rng.choice(("", " Ünï-code ÀÉ 😀x", " Za_9"))) for k in range(100, 400)]
    rows += [(500, prose(rng, 60_000)), (501, "w1 " * 30), (502, "w1 " * 30), *ODD]
    target = [prose(rng, 40, 30) for _ in range(20)] + [None, ""]
    found = resampling.resample(documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"),
                                longest=longest, buckets=500, percent=25)
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_way(rows, target, longest, 500, 25), key=order)


def test_likeness_decides(spark):
    rng = random.Random(6)
    rows = [(k, prose(rng, 50, 40) if k % 10 == 0 else prose(rng, 50, 40).replace("w", "v")) for k in range(200)]
    target = documents(spark, [(k, prose(rng, 50, 40)) for k in range(50)])
    drawn = resampling.resample(documents(spark, rows), target).filter("rank is not null").collect()
    assert sorted(r.doc_id for r in drawn) == list(range(0, 200, 10))


def test_empty_tables_and_other_columns(spark):
    docs = documents(spark, ODD)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    renamed = docs.selectExpr("doc_id as id", "text as key", "lang as score", "source as rank", "lang as weight")
    assert resampling.resample(renamed, docs.limit(0), "id", "key").count() == len(ODD)
