"""Shards of near-equal size, and few moves when they change."""

from __future__ import annotations

import random
import zlib

from rows import ODD, documents, prose
from voltide.llm import sharding


def test_shards(spark, tmp_path):
    rng = random.Random(3)
    rows = [*ODD, *[(k, prose(rng, rng.randrange(200))) for k in range(10, 700)]]
    found = sharding.assign(documents(spark, rows), 6, folder=(tmp_path / "map").as_uri()).collect()
    assert sorted((str(k), len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t in rows) == \
        sorted((str(r.doc_id), r.size, r.text_crc32) for r in found)
    loads = [sum(r.size for r in found if r.shard == s) for s in range(6)]
    assert max(loads) - min(loads) < 0.01 * sum(loads) / 6
    for s in range(6):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    latest = {r.virtual_slot: r.shard for r in sharding.load_map(spark, (tmp_path / "map").as_uri()).collect()}
    assert len(latest) == sharding.SLOTS and all(latest[r.virtual_slot] == r.shard for r in found)
    assert sharding.assign(documents(spark, ODD).limit(0), 6).count() == 0


def test_growth_moves_few_bytes():
    rng = random.Random(4)
    sizes = {s: rng.randrange(1, 1000) for s in range(sharding.SLOTS)}
    before = sharding.rebalance(sharding.even_map(10), sizes, 10)
    after = sharding.rebalance(before, sizes, 11)
    moved = sum(sizes[s] for s in sizes if before[s] != after[s])
    assert moved < 1.1 * sum(sizes.values()) / 11
    loads = [sum(sizes[s] for s in sizes if after[s] == i) for i in range(11)]
    assert max(loads) - min(loads) < 1000
