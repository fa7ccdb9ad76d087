"""Silent contracts from a stream of chain rows against a plain loop over the whole table."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from frames import data_root

from voltide.plans import jobs
from voltide.session import work_dir
from voltide.streaming import replay
from voltide.streaming.silences import SilenceWatch

CHAIN = "symbol string, contract_symbol string, snapshot_date date, ingest_seq long, expiry date"


def plain_way(rows, after: int = 5) -> set:
    """``rows`` in order of arrival."""
    days, seen, found = defaultdict(set), defaultdict(dict), set()
    for symbol, contract, date, _, expiry in rows:
        if contract:
            days[symbol].add(date)
            seen[symbol, contract][date] = expiry
    for (symbol, contract), dates in seen.items():
        for date, expiry in dates.items():
            following = sorted(d for d in days[symbol] if d > date)[:after]
            if len(following) == after and expiry is not None and following[-1] <= expiry and not set(following) & set(dates):
                found.add((symbol, contract, date, expiry, following[-1], min((d for d in dates if d > date), default=None)))
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_chain(spark, name):
    folder = os.path.join(data_root(), name)
    clean = jobs.clean_chain(spark, folder, ["contract_symbol", "expiry"]).select("symbol", "contract_symbol", "snapshot_date", "ingest_seq", "expiry")
    expected = plain_way(sorted(clean.collect(), key=lambda r: r.ingest_seq))
    found = [tuple(r) for r in replay.silent_contracts(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_late_rows_withdraw_and_move_reports(spark):
    rng, start = random.Random(5), dt.date(2024, 1, 20)
    rows = []
    for symbol in "AB":
        for contract in ("c1", "c2", "c3", ""):
            day = 0
            while day < 60:  # made up: contracts come and go for days
                rows += [(symbol, contract, start + dt.timedelta(days=d), start + dt.timedelta(days=rng.choice((40, 90)))) for d in range(day, day + rng.randrange(1, 6))]
                day += rng.randrange(2, 16)
    rows.sort(key=lambda r: r[2])
    late = [r for i, r in enumerate(rows) if i % 6 == 0]
    rows = [r for i, r in enumerate(rows) if i % 6]
    rows = [(*r[:3], i, None if i % 23 == 0 else r[3]) for i, r in enumerate(rows[:60] + late[:9] + rows[60:] + late[9:])]
    watch, done = SilenceWatch(spark, work_dir(spark, "silences")), []
    for n, at in enumerate(range(0, len(rows), 35)):
        part = spark.createDataFrame(rows[at:at + 35], CHAIN)
        done += rows[at:at + 35]
        watch.process_batch(part, n)
        if n == 2:  # as after a failure before Spark has noted the batch
            watch.process_batch(part, n)
        found = [tuple(r) for r in watch.silences().collect()]
        assert set(found) == plain_way(done) and len(found) == len(set(found))
    assert found
    watch.process_batch(spark.createDataFrame([], CHAIN), n + 1)
    assert watch.silences().count() == len(found)
