"""Outages from a stream of fetch attempts against a plain loop in time order."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from frames import data_root

from voltide.schemas import FETCH_ATTEMPTS
from voltide.session import work_dir
from voltide.sources import tables
from voltide.streaming import replay
from voltide.streaming.outages import OutageWatch


def plain_way(attempts) -> set:
    found = []
    for r in sorted((r for r in attempts if r.error_text is not None), key=lambda r: r.requested_at):
        if not found or r.requested_at - found[-1][-1].requested_at >= dt.timedelta(minutes=30):
            found.append([])
        found[-1].append(r)
    return {(o[0].requested_at, o[-1].requested_at, len(o), len({r.symbol.upper() for r in o})) for o in found}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_attempts(spark, name):
    folder = os.path.join(data_root(), name)
    assert {tuple(r) for r in replay.vendor_outages(spark, folder).collect()} == plain_way(tables.fetch_attempts(spark, folder).collect())


def test_batches_restarts_and_late_fetches(spark):
    rng, start = random.Random(3), dt.datetime(2024, 5, 1)
    minutes = sorted([rng.randrange(3000) for _ in range(120)] + [4000, 4030, 4059, 4089, 4200, 4200])  # made up, with gaps of just 30 minutes
    rows = [(i, 1, rng.choice(("a", "A", "b")), start + dt.timedelta(minutes=m), rng.choice(("", "down", None)) if m < 4000 else "down", None)
            for i, m in enumerate(minutes)]
    make = lambda part: spark.createDataFrame(part, FETCH_ATTEMPTS)
    watch = OutageWatch(spark, work_dir(spark, "outages"))
    for n, at in enumerate(range(0, len(rows), 21)):
        watch.process_batch(make(rows[at:at + 21]), n)
        if n % 2:  # as after a failure before Spark has noted the batch
            watch.process_batch(make(rows[at:at + 21]), n)
    expected = plain_way(make(rows).collect())
    assert {tuple(r) for r in watch.outages().collect()} == expected and watch.late() == 0
    assert watch.reported().count() == len(expected) - 1  # the last one may go on
    watch.process_batch(make([(900, 1, "a", start, "late", None), (901, 1, "a", start, None, None)]), n + 1)
    assert {tuple(r) for r in watch.outages().collect()} == expected and watch.late() == 1
