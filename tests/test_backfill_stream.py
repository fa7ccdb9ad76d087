"""Late rows that stream in leave the factor table as if all rows had come in time."""

from __future__ import annotations

import os

from frames import assert_same_rows, data_root

from voltide.operators.factors import derive_factors
from voltide.operators.reports import late_arrival_days
from voltide.schemas import FACTOR_COLUMNS
from voltide.sources.tables import chain_snapshots
from voltide.streaming.replay import factor_backfill_stream


def test_equals_a_full_recompute(spark):
    folder = os.path.join(data_root(), "odd")
    chain = chain_snapshots(spark, folder)
    found = factor_backfill_stream(spark, folder).toPandas()
    assert_same_rows(found, derive_factors(chain).toPandas(), FACTOR_COLUMNS)
    late = {r.date for r in late_arrival_days(chain).select("date").distinct().collect()}
    assert late and (found["date"].isin(late) == found["backfilled"]).all()
