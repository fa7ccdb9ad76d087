"""Hand-worked cases of the volatility premium and stale quotes."""

from __future__ import annotations

import datetime as dt
import math

from voltide.operators.analytics import volatility_premium
from voltide.operators.reports import stale_quotes


def day(n):
    return dt.date(2024, 3, n)


def test_premium_never_bridges_a_gap(spark):
    # Returns of ln 2 on day 5 and -ln 2 on day 6; day 7 has no spot, so days 7 and 8 have no return.
    spots = spark.createDataFrame([("A", day(4), 10.0), ("A", day(5), 20.0), ("A", day(6), 10.0), ("A", day(8), 30.0)], "symbol string, date date, spot double")
    aligned = spark.createDataFrame([("A", day(n), 20.0 if n != 8 else None) for n in (4, 5, 6, 7, 8)], "symbol string, date date, atm_iv_30d double")
    found = {r.date.day: (r.n_returns, r.realized_20, r.premium) for r in volatility_premium(aligned, spots).collect()}
    realized = math.log(2) * math.sqrt(2) * math.sqrt(252)
    both = (2, round(realized, 9), round(20 - realized, 9))
    assert found == {4: (0, None, None), 5: (1, None, None), 6: both, 7: both, 8: (2, round(realized, 9), None)}


def test_stale_share(spark):
    rows = [("A", day(1), "k1", 1.0, 2.0, 1), ("A", day(1), "k2", 1.0, 2.0, 2), ("A", day(1), "k3", 5.0, 6.0, 3),
            ("A", day(4), "k1", 1.0, 2.0, 4), ("A", day(4), "k2", 1.0, 2.5, 5), ("A", day(4), "", 1.0, 2.0, 6),
            ("A", day(5), "k3", 5.0, 6.0, 7), ("A", day(5), "k1", None, 2.0, 8), ("B", day(1), "k1", 1.0, 2.0, 9)]
    clean = spark.createDataFrame(rows, "symbol string, snapshot_date date, contract_symbol string, bid double, ask double, ingest_seq long")
    found = {r.date.day: (r.symbol, r.prev_date.day, r.compared, r.unchanged, r.stale_share) for r in stale_quotes(clean).collect()}
    assert found == {4: ("A", 1, 2, 1, 0.5), 5: ("A", 4, 0, 0, None)}
