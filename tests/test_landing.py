"""The history from a stream of vendor rows, with restarts, against one collection of all fetches."""

from __future__ import annotations

import os

import pytest
from frames import assert_same_rows, data_root
from pyspark.sql import functions as F

from voltide.plans import jobs
from voltide.schemas import RAW_COLUMNS
from voltide.session import work_dir
from voltide.sources import tables
from voltide.streaming.landing import LandingUpsert


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_older_fetches_that_become_known_after_a_restart_stay_older(spark, name):
    folder = os.path.join(data_root(), name)
    attempts, rows = tables.fetch_attempts(spark, folder), tables.vendor_chain_rows(spark, folder)
    universe, chain = tables.universe_lines(spark, folder), tables.chain_snapshots(spark, folder)
    # Every fetch is known and delivered in one of three starts, whatever its time.
    start_of = F.pmod(F.xxhash64("fetch_id"), F.lit(3))
    root = work_dir(spark, "landing-restarts")
    for n in range(3):
        upsert = LandingUpsert(spark, root, attempts.filter(start_of <= n), universe, chain)
        upsert.process_batch(rows.filter(start_of == n), n)
    upsert.process_batch(rows.filter(start_of == 1), n + 1)  # delivered again
    found, expected = upsert.history(), jobs.snapshot_collect(spark, folder)
    columns = [c for c in RAW_COLUMNS if c != "ingest_seq"]
    assert_same_rows(found.toPandas(), expected.toPandas(), columns)
    # The rows of a day are in the same order too.
    order = lambda df: [tuple(r) for r in df.orderBy("symbol", "snapshot_date", "ingest_seq")
                        .select("symbol", "snapshot_date", "contract_symbol", "expiry", "strike", "option_type").collect()]
    assert order(found) == order(expected)
