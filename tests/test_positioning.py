"""Factors of callers, quotes, positions and summaries against plain loops over the clean chain."""

from __future__ import annotations

import datetime as dt
import math
import os
from bisect import bisect_right
from collections import defaultdict

import pytest
from frames import data_root

from voltide.operators import positioning, quotes
from voltide.operators.factors import Factor, derive_factors
from voltide.plans import jobs
from voltide.sources import tables


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def clean(spark, folder) -> list:
    return jobs.clean_chain(spark, folder).collect()


@pytest.fixture(scope="module")
def days(clean) -> dict:
    """Rows of each (symbol, date) in order of arrival."""
    found = defaultdict(list)
    for r in sorted(clean, key=lambda r: r.ingest_seq):
        found[r.symbol, r.snapshot_date].append(r)
    return dict(found)


def live(rows, most: int = 10**6):
    return [r for r in rows if r.expiry is not None and 0 < (r.expiry - r.snapshot_date).days <= most]


def total(rows, name: str) -> float:
    return math.fsum(getattr(r, name) or 0.0 for r in rows)


def close(a, b) -> bool:
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9))


def test_own_factors_stand_beside_the_built_in_ones(spark, folder, days):
    found = {(r.symbol, r.date): r for r in jobs.custom_factors(spark, folder).collect()}
    built_in = {(r.symbol, r.date): r for r in jobs.aligned_from_chain(spark, folder).collect()}
    assert set(found) == set(built_in)
    bracket = {(r.symbol, r.date): r for r in jobs.tenor_bracket(spark, folder).collect()}
    atm = {(r.symbol, r.date, r.dte): r.atm_iv for r in jobs.atm_iv_by_expiry(spark, folder).collect()}
    for key, row in found.items():
        assert all(close(row[c], built_in[key][c]) for c in ("atm_iv_30d", "pcr_volume", "pcr_oi", "total_oi", "total_volume"))
        rows = live(days.get(key, []))
        if not rows or days[key][0].spot_price is None:
            assert row.max_oi_strike is row.mean_dte is row.term_slope is None
            continue
        by_strike = defaultdict(float)
        for r in rows:
            by_strike[r.strike] += r.open_interest or 0.0
        top = max((oi, -k) for k, oi in {**by_strike, 0.0: 0.0}.items() if k is not None)
        assert row.max_oi_strike == (-top[1] if top[0] > 0 else None)
        oi = total(rows, "open_interest")
        assert close(row.mean_dte, sum((r.expiry - r.snapshot_date).days * (r.open_interest or 0) for r in rows) / oi if oi else None)
        lo, hi = (atm.get((*key, d)) for d in (bracket[key].lo, bracket[key].hi))
        assert close(row.term_slope, None if lo is None or hi is None else hi - lo)


def test_own_factors_add_no_exchange_and_never_hide_others(spark, folder, capsys):
    raw = tables.chain_snapshots(spark, folder)

    def exchanges(own) -> int:
        derive_factors(raw, own=own).explain()
        return capsys.readouterr().out.count("Exchange")

    assert exchanges(()) == exchanges(positioning.POSITION_FACTORS) == 1
    for own in ((Factor("a", "x", day={"x": "sum(oi)"}), Factor("b", "x", day={"x": "sum(vol)"})),
                (Factor("a", "live_oi", day={"live_oi": "1 + sum(oi)"}),), (Factor("pcr_oi", "1"),)):
        with pytest.raises(ValueError):
            derive_factors(raw, own=own)


def test_every_row_gets_the_latest_value_known(spark):
    day = lambda n, hour=12: dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)
    # One key with most rows, equal times, rows before any value, unknown keys, NULL keys and times.
    rows = [("busy", day(n, h), n) for n in range(40) for h in (0, 9, 12, 23)] + [
        ("rare", day(0), 1), ("rare", day(30), 2), ("none", day(3), 3), (None, day(3), 4), ("busy", None, 5), ("busy", day(2, 9), 2)]
    values = [("busy", day(n, h), float(n * 100 + h)) for n in (1, 2, 9, 30) for h in (9, 15)] + [
        ("rare", day(5), 7.0), (None, day(1), 8.0), ("busy", None, 9.0)]
    found = quotes.with_latest(spark.createDataFrame(rows, "key string, at timestamp_ntz, value int"),
                               spark.createDataFrame(values, "key string, since timestamp_ntz, value double"), "key", "at", "since", "known").collect()

    def plain(key, at):
        usable = [(s, v) for k, s, v in values if None not in (k, s, at) and k == key and s <= at]
        return max(usable, default=None)

    order = lambda r: tuple(map(str, r))
    assert sorted(((r.key, r.at, r.value, r.known and tuple(r.known)) for r in found), key=order) == \
        sorted(((k, a, n, plain(k, a)) for k, a, n in rows), key=order)


def test_days_may_be_read_from_a_table_with_more_of_them(spark):
    day = lambda n: dt.datetime(2024, 1, n, 12)
    times = spark.createDataFrame([("a", day(n), n) for n in range(1, 9)] + [("b", day(3), 0)], "key string, at timestamp_ntz, value int")
    values = spark.createDataFrame([("a", day(2), 2.0), ("a", day(5), 5.0), ("b", day(1), 1.0)], "key string, since timestamp_ntz, price double")
    rows = times.filter("value in (1, 4, 8)")
    found = quotes.with_latest(rows, values, "key", "at", "since", "known", times).collect()
    assert sorted((r.key, r.value, r.known and r.known.price) for r in found) == [("a", 1, None), ("a", 4, 2.0), ("a", 8, 5.0)]


def test_factors_at_quotes_deal_rows_out_once(spark, folder):
    priced = tables.chain_snapshots(spark, folder).selectExpr("*", "snapshot_ts as quote_ts")
    assert quotes.factors_at_quotes(priced)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_factors_at_known_quotes(spark, folder):
    found = {(r.symbol, r.date): r for r in jobs.factors_from_quotes(spark, folder).collect()}
    known = defaultdict(list)
    for r in quotes.spot_quotes(tables.chain_snapshots(spark, folder), tables.fetch_attempts(spark, folder)).collect():
        known[r.symbol].append((r.quote_ts, r.price))
    history = defaultdict(list)
    for r in jobs.snapshot_collect(spark, folder).collect():
        history[r.symbol, r.snapshot_date].append(r)
    assert set(found) == set(history)
    for (symbol, date), rows in history.items():
        first = min(rows, key=lambda r: r.ingest_seq)
        quote = sorted(known[symbol])[:bisect_right(sorted(t for t, _ in known[symbol]), first.snapshot_ts)][-1:]
        row = found[symbol, date]
        assert [(row.quote_ts, row.spot_price)] == (quote or [(None, None)])
        if quote and live(rows):
            assert close(row.total_oi, total(live(rows), "open_interest"))
        else:
            assert row.total_oi is row.total_volume is row.atm_iv_30d is row.pcr_oi is row.pcr_volume is None


def test_missing_price_of_the_caller_gives_missing_factors(spark, folder):
    none = spark.createDataFrame([], "symbol string, quote_ts timestamp_ntz, price double")
    priced = quotes.priced_chain(jobs.clean_chain(spark, folder), none)
    rows = quotes.factors_at_quotes(priced).drop("symbol", "date").distinct().collect()
    assert [set(r) for r in rows] == [{None}]


def test_ratio_over_calendar_days(spark, folder, days):
    sums = defaultdict(dict)
    for (symbol, date), rows in days.items():
        if rows[0].spot_price is not None:
            near = live(rows, 180)
            sums[symbol][date] = [total([r for r in near if r.option_type == t], "volume") for t in "PC"]
    expected = {}
    for symbol, found in sums.items():
        for date in found:
            window = [v for d, v in found.items() if 0 <= (date - d).days < 14]
            puts, calls = (sum(v[i] for v in window) for i in (0, 1))
            expected[symbol, date] = (len(window), puts / calls if calls else None)
    got = {(r.symbol, r.date): r for r in jobs.pcr_volume_14d(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(got[k].days == n and close(got[k].pcr_14d, v) for k, (n, v) in expected.items())


def test_unusual_volume(spark, folder, clean):
    traded = defaultdict(list)
    for r in clean:
        if r.contract_symbol and r.volume is not None:
            traded[r.symbol, r.contract_symbol].append(r)
    expected = set()
    for (symbol, contract), rows in traded.items():
        for r in rows:
            before = [x.volume for x in rows if 1 <= (r.snapshot_date - x.snapshot_date).days <= 14]
            if len(before) >= 3 and sum(before) > 0 and r.volume * len(before) >= 5 * sum(before):
                expected.add((symbol, contract, r.snapshot_date, len(before), None if r.open_interest is None else r.volume > r.open_interest))
    assert expected == {(r.symbol, r.contract_symbol, r.date, r.n, r.opening) for r in jobs.unusual_volume(spark, folder).collect()}


def test_listed_contracts(spark, folder, clean):
    seen = defaultdict(lambda: defaultdict(set))
    for r in clean:
        if r.contract_symbol:
            seen[r.symbol][r.contract_symbol].add(r.snapshot_date)
    sessions = [r.date for r in jobs.trading_sessions(spark, folder).collect()]
    expected = {}
    for symbol, contracts in seen.items():
        every = set().union(*contracts.values())
        for s in sessions:
            if min(every) <= s <= max(every):
                expected[symbol, s] = (sum(min(d) <= s <= max(d) for d in contracts.values()), sum(s in d for d in contracts.values()))
    assert {(r.symbol, r.date): (r.listed, r.seen) for r in jobs.listed_contracts(spark, folder).collect()} == expected


def test_open_interest_with_all_subtotals(spark, folder, days):
    expected = defaultdict(lambda: [0, 0.0])
    for (symbol, date), rows in days.items():
        spot = rows[0].spot_price
        for r in live(rows) if spot is not None else []:
            side = None if r.strike is None or r.option_type not in ("C", "P") else \
                "at" if r.strike == spot else "in" if (r.strike < spot) == (r.option_type == "C") else "out"
            parts = (r.expiry.strftime("%Y-%m"), r.option_type, side)
            for chosen in range(8):
                entry = expected[(symbol, date, *(p if chosen >> i & 1 else None for i, p in enumerate(parts)), *(not chosen >> i & 1 for i in range(3)))]
                entry[0] += 1
                entry[1] += r.open_interest or 0.0
    got = {tuple(r)[:8]: (r.contracts, r.open_interest) for r in jobs.open_interest_breakdown(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(got[k][0] == n and close(got[k][1], oi) for k, (n, oi) in expected.items())


def test_summaries_of_ranges_are_near_exact(spark, folder, clean):
    found = jobs.range_summaries(spark, folder).collect()
    dates = {r.snapshot_date for r in clean}
    months = {(d.replace(day=1), (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)) for d in dates}
    ranges = months | {(min(dates), max(dates))}
    rows = {(s, a, b): [r for r in clean if r.symbol == s and a <= r.snapshot_date <= b] for s in {r.symbol for r in clean} for a, b in ranges}
    assert {(r.symbol, r.start_date, r.end_date) for r in found} == {k for k, v in rows.items() if v}
    for r in found:
        exact = rows[r.symbol, r.start_date, r.end_date]
        contracts = len({x.contract_symbol for x in exact if x.contract_symbol})
        values = sorted(x.implied_volatility for x in exact if (x.implied_volatility or 0) > 0)
        assert r.rows == len(exact) and r.n == len(values) and abs(r.contracts - contracts) <= math.ceil(0.05 * contracts)
        for q, v in ((0.1, r.iv_p10), (0.5, r.iv_p50), (0.9, r.iv_p90)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert (v is None and not values) or min(abs(i - q * len(values)) for i in ranks) <= math.ceil(0.02 * len(values))


def test_switched_factors(spark, folder):
    old = {(r.symbol, r.date): r for r in jobs.factor_dedup(spark, folder).collect()}
    new = {(r.symbol, r.date): r for r in jobs.derive_factors(spark, folder).collect()}
    sessions = [r.date for r in jobs.trading_sessions(spark, folder).collect()]
    spans = defaultdict(list)
    for symbol, date in {**old, **new}:
        spans[symbol].append(date)
    expected = {(s, d): ("new", new[s, d]) if (s, d) in new else ("old", old[s, d]) if (s, d) in old else ("gap", None)
                for s, span in spans.items() for d in sessions if min(span) <= d <= max(span)}
    got = {(r.symbol, r.date): r for r in jobs.factor_switch(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (source, row) in expected.items():
        assert got[key].source == source
        assert all(close(got[key][c], row and row[c]) for c in ("atm_iv_30d", "pcr_volume", "pcr_oi", "total_oi", "total_volume"))
