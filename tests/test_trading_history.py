"""Straddle sales and volatility forecasts against plain loops over the clean chain and the aligned factors."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from frames import data_root

from voltide.operators import forecast, straddles
from voltide.plans import jobs
from voltide.schemas import FACTORS


def sales_one_by_one(clean, spots) -> dict:
    """Walk through each symbol's days in order and sell the first straddle of every month."""
    rows, prices, found = defaultdict(list), defaultdict(dict), {}
    for r in clean:
        rows[r.symbol, r.snapshot_date].append(r)
    for r in spots:
        if r.spot_price > 0:
            prices[r.symbol][r.date] = r.spot_price
    for symbol, day in sorted(rows):
        spot = prices[symbol].get(day)
        later = [r.expiry for r in rows[symbol, day] if r.expiry is not None and (r.expiry - day).days > 30]
        if spot is None or not later or (symbol, day.year, day.month) in found:
            continue
        bids = defaultdict(dict)
        for r in rows[symbol, day]:
            if r.expiry == min(later) and r.strike is not None and r.bid is not None and r.bid > 0:
                bids[r.strike][r.option_type] = max(r.bid, bids[r.strike].get(r.option_type, 0))
        both = [k for k, b in bids.items() if "C" in b and "P" in b]
        if not both:
            continue
        strike = min(both, key=lambda k: (abs(k - spot), k))
        premium, settled = bids[strike]["C"] + bids[strike]["P"], None
        if max(prices[symbol]) >= min(later):
            settled = max(d for d in prices[symbol] if d <= min(later))
        price = prices[symbol].get(settled)
        found[symbol, day.year, day.month] = (symbol, day, spot, min(later), strike, premium, settled, price,
                                              None if settled is None else premium - abs(price - strike))
    return {(v[0], v[1]): v for v in found.values()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_straddle_sales(spark, name):
    folder = os.path.join(data_root(), name)
    expected = sales_one_by_one(jobs.clean_chain(spark, folder).collect(), jobs.daily_spot(spark, folder).collect())
    found = {(r.symbol, r.date): tuple(r) for r in jobs.straddle_backtest(spark, folder).collect()}
    assert found.keys() == expected.keys() and found
    for key, row in found.items():
        assert row[:5] == expected[key][:5] and row[6:8] == expected[key][6:8]
        assert row[5::3] == pytest.approx(expected[key][5::3], abs=2e-6)


def test_straddle_summary_counts_settled_sales(spark):
    sales = spark.createDataFrame([(2.0, 100.0), (-1.0, 50.0), (None, 10.0)], "profit double, spot double")
    assert tuple(straddles.straddle_summary(sales).first()) == (2, 0.5, pytest.approx(0.0))


def test_forecasts_beat_an_unchanged_volatility(spark):
    folder = os.path.join(data_root(), "sf0.01")
    aligned = [r for r in jobs.aligned_from_chain(spark, folder).collect()]
    rows = defaultdict(list)
    for r in sorted(aligned, key=lambda r: r.date):
        rows[r.symbol].append(r)
    actual = {(s, r.date): line[i + 5].atm_iv_30d if i + 5 < len(line) else None for s, line in rows.items() for i, r in enumerate(line)}
    found = jobs.iv_forecast(spark, folder).collect()
    assert {(r.symbol, r.date) for r in found} == {(r.symbol, r.date) for r in aligned if r.atm_iv_30d is not None}
    assert all(r.actual == actual[r.symbol, r.date] for r in found)
    scored = [r for r in found if r.forecast is not None and r.actual is not None]
    assert len(scored) >= 500
    assert np.mean([abs(r.forecast - r.actual) for r in scored]) < 0.95 * np.mean([abs(r.atm_iv_30d - r.actual) for r in scored])


def test_later_rows_never_change_a_forecast(spark):
    rng, start = np.random.default_rng(1), dt.date(2024, 1, 1)
    rows = [(s, start + dt.timedelta(days=i), None if i % 17 == 5 else float(0.3 + 0.1 * rng.standard_normal()), None, None, None, None)
            for s in "AB" for i in range(150)]  # made up: noise around a level, so that gaps to the mean close
    cut = dt.date(2024, 4, 10)

    def forecasts(part) -> dict:
        examples = forecast.forecast_examples(spark.createDataFrame(part, FACTORS))
        return {(r.symbol, r.date): r.forecast for r in forecast.iv_forecast(examples).collect()}

    whole, known = forecasts(rows), forecasts([r for r in rows if r[1] <= cut])
    assert all(whole[key] == pytest.approx(value) for key, value in known.items())
    # A month is forecast once enough outcomes were known before it.
    known_before = lambda first: sum(1 for s in "AB" for i in range(145) if rows[i][2] is not None and rows[i + 5][2] is not None and rows[i + 5][1] < first)
    for (_, date), value in whole.items():
        assert (value is not None) == (known_before(date.replace(day=1)) >= forecast.LEAST_ROWS)
    assert forecasts([]) == {}
