"""Hand-worked cases of the surface, carry, gamma, return and reconciliation measures, on chains made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from voltide.operators import returns, surface
from voltide.schemas import FACTORS

CHAIN = ("symbol string, snapshot_date date, ingest_seq long, spot_price double, expiry date, strike double, option_type string, "
         "implied_volatility double, bid double, ask double, open_interest double")
START = dt.date(2024, 3, 1)


def chain(spark, rows):
    """Rows of (dte, strike, type, iv, bid, ask, open interest) for one symbol-day with spot 100."""
    return spark.createDataFrame(
        [("A", START, i, 100.0, START + dt.timedelta(days=r[0]), *r[1:]) for i, r in enumerate(rows)], CHAIN)


def test_surface_interpolates_in_strike_then_in_time(spark):
    rows = [(20, 95.0, "C", 0.3, None, None, None), (20, 105.0, "P", 0.5, None, None, None), (20, 100.0, "P", 0.0, None, None, None),
            (40, 100.0, "C", 0.6, None, None, None), (40, 100.0, "P", 0.8, None, None, None), (0, 97.0, "C", 9.0, None, None, None),
            (100, None, "C", 0.5, None, None, None)]
    found = {(r.tenor, r.moneyness): r.iv for r in surface.vol_surface(chain(spark, rows)).collect()}
    assert len(found) == 20
    assert found[30, 94] is None and found[30, 106] is None
    assert found[30, 97] == pytest.approx(0.34)
    assert found[30, 100] == pytest.approx(0.4 + 0.5 * (0.7 - 0.4))
    assert found[60, 100] == pytest.approx(0.7) and found[90, 100] == pytest.approx(0.7)
    assert found[60, 97] is None and found[180, 100] is None


def test_carry_recovers_the_forward_behind_the_quotes(spark):
    rows = []
    for strike in (90.0, 100.0, 120.0):
        gap = 0.9 * (110 - strike)
        rows += [(73, strike, "C", None, 30 + gap - 1, 30 + gap + 1, None), (73, strike, "P", None, 29.0, 31.0, None)]
    rows += [(73, 130.0, "C", None, 5.0, 4.0, None), (73, 130.0, "P", None, 1.0, 2.0, None), (10, 100.0, "C", None, 1.0, 2.0, None)]
    found = surface.implied_carry(chain(spark, rows)).collect()
    assert [(r.dte, r.strikes, r.discount) for r in found] == [(73, 3, 0.9)]
    assert found[0].forward == pytest.approx(110)
    assert found[0].carry == pytest.approx(math.log(1.1) * 5)


def test_carry_without_a_slope_has_no_forward(spark):
    rows = [(10, k, t, None, 1.0, 1.0, None) for k in (90.0, 100.0) for t in "CP"]
    assert [(r.discount, r.forward, r.carry) for r in surface.implied_carry(chain(spark, rows)).collect()] == [(0.0, None, None)]


def test_gamma_exposure(spark):
    rows = [(365, 100.0, "C", 0.2, None, None, 3.0), (365, 100.0, "C", 0.2, None, None, None), (365, 100.0, "X", 0.2, None, None, 1.0)]
    found = surface.gamma_exposure(chain(spark, rows)).first()
    expected = math.exp(-0.1 ** 2 / 2) / math.sqrt(2 * math.pi) / (100 * 0.2) * 3 * 100 * 100 ** 2 * 0.01
    assert (found.contracts, found.put_gamma) == (1, 0.0)
    assert found.call_gamma == pytest.approx(expected) and found.net_gamma == pytest.approx(expected)


def days_of(spark, values, spots):
    """Aligned rows whose volatility factor is ``values[symbol][day]``, and spots laid out alike."""
    day = lambda i: START + dt.timedelta(days=i)
    aligned = [(s, day(i), v, None, None, None, None) for s, line in values.items() for i, v in enumerate(line)]
    priced = [(s, day(i), v) for s, line in spots.items() for i, v in enumerate(line) if v is not None]
    return spark.createDataFrame(aligned, FACTORS), spark.createDataFrame(priced, "symbol string, date date, spot double")


def test_backtest_compounds_the_spread(spark):
    values = {s: [float(i), float(i), 1.0 if i else None] for i, s in enumerate("ABCDE")}
    spots = {"A": [10.0, 11.0, 11.0], "B": [1.0] * 3, "C": [1.0] * 3, "D": [1.0] * 3, "E": [10.0, 15.0, 7.5]}
    found = returns.quantile_backtest(*days_of(spark, values, spots)).orderBy("date").collect()
    assert [r.n for r in found] == [5, 5]
    assert [r.spread for r in found] == pytest.approx([0.4, -0.5])
    assert [r.growth for r in found] == pytest.approx([1.4, 0.7])


def test_rank_correlation_shares_ranks_between_ties(spark):
    values = {"A": [1.0, 1.0], "B": [2.0, 1.0], "C": [2.0, 1.0], "D": [9.0, 1.0]}
    spots = {"A": [10.0, 11.0], "B": [10.0, 12.0], "C": [10.0, 13.0], "D": [10.0, None]}
    found = returns.factor_ic(*days_of(spark, values, spots), horizon=1).collect()
    assert [(r.factor, r.n, r.ic) for r in found] == [("atm_iv_30d", 3, round(1.5 / math.sqrt(3), 8))]
    flat = returns.factor_ic(*days_of(spark, {"A": [1.0, 1.0], "B": [1.0, 1.0]}, spots), horizon=1).collect()
    assert [(r.n, r.ic) for r in flat] == [(2, None)]


def test_reconcile(spark):
    day = lambda i: START + dt.timedelta(days=i)
    rows = lambda values: spark.createDataFrame([("A", day(i), v, None, None, None, None) for i, v in values.items()], FACTORS)
    found = returns.factor_reconcile(rows({0: 1.0, 1: 2.0, 2: None, 3: 5.0, 4: 4.0}), rows({1: 2.000001, 2: 3.0, 3: 5.5, 4: 4.0, 6: 1.0, 7: None}))
    by_factor = {r.factor: tuple(r)[2:] for r in found.collect()}
    assert by_factor["atm_iv_30d"] == (1, 2, 2, 2, day(2), 0.5)
    assert by_factor["total_oi"] == (1, 2, 4, 0, None, None)
