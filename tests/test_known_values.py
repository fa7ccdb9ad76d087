"""Hand-computed factor values on small made-up chains, including the boundary cases.

Every chain here is invented for the test: one symbol on one day, spot 100 unless stated.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltide.operators.factors import derive_factors
from voltide.schemas import RAW_CHAIN

DAY = dt.date(2025, 5, 6)
TS = dt.datetime(2025, 5, 6, 18, 45)


def chain(spark, legs, spot=100.0, symbol="VLT", day=DAY, first_seq=1):
    """legs: (dte, strike, type, iv, volume, oi[, contract])."""
    rows = []
    for i, leg in enumerate(legs):
        dte, strike, kind, iv, vol, oi = leg[:6]
        contract = leg[6] if len(leg) > 6 else f"{symbol}{dte}{kind}{strike}"
        expiry = None if dte is None else day + dt.timedelta(days=dte)
        rows.append((day, TS, symbol, spot, expiry, strike, kind, 1.0, 1.1, 1.05, vol, oi, iv,
                     False, contract, first_seq + i))
    return spark.createDataFrame(rows, RAW_CHAIN)


def one(spark, legs, **kw):
    out = derive_factors(chain(spark, legs, **kw)).collect()
    assert len(out) <= 1
    return out[0].asDict() if out else None


def close(a, b, places=9):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=10 ** -places))


def test_nearest_strike_mean_of_both_sides(spark):
    # Spot 61: the nearest strike is 60 at 14 days and 62.5 at 46 days.  Means .52 and .44; 30 days is halfway.
    legs = [(14, 60.0, "C", .50, 3.0, 3.0), (14, 60.0, "P", .54, 3.0, 3.0), (14, 65.0, "C", .90, 3.0, 3.0),
            (46, 62.5, "C", .43, 3.0, 3.0), (46, 62.5, "P", .45, 3.0, 3.0), (46, 55.0, "P", .10, 3.0, 3.0)]
    assert close(one(spark, legs, spot=61.0)["atm_iv_30d"], .48)


def test_interpolation_off_the_midpoint(spark):
    # 25 and 50 days: a fifth of the way, .35 + .2 * (.60 - .35); swapped weights would give .55.
    legs = [(25, 100.0, "P", .35, 1.0, 1.0), (50, 100.0, "P", .60, 1.0, 1.0)]
    assert close(one(spark, legs)["atm_iv_30d"], .40)


def test_single_expiry_and_exact_thirty(spark):
    assert close(one(spark, [(7, 104.0, "P", .71, 1.0, 1.0)])["atm_iv_30d"], .71)
    legs = [(9, 100.0, "C", .90, 1.0, 1.0), (30, 97.0, "P", .37, 1.0, 1.0), (33, 100.0, "C", .80, 1.0, 1.0)]
    assert close(one(spark, legs)["atm_iv_30d"], .37)


def test_bracket_expiry_without_usable_iv_falls_back_to_other_side(spark):
    legs = [(20, 100.0, "C", 0.0, 1.0, 1.0), (20, 100.0, "P", None, 1.0, 1.0),
            (40, 100.0, "C", .33, 1.0, 1.0), (10, 100.0, "C", .50, 1.0, 1.0)]
    # lo is 20 (chosen before IV is looked at) and has no usable IV, so hi's .33 is the answer.
    assert close(one(spark, legs)["atm_iv_30d"], .33)


def test_nearest_strike_skips_unusable_iv_and_ties_go_to_earlier_row(spark):
    legs = [(20, 100.0, "C", 0.0, 1.0, 1.0),     # nearest, IV 0: not usable
            (20, 102.0, "C", .40, 1.0, 1.0),     # distance 2, earlier arrival: wins the tie
            (20, 98.0, "C", .10, 1.0, 1.0)]      # distance 2, later arrival
    assert close(one(spark, legs)["atm_iv_30d"], .40)


def test_ratios_and_totals(spark):
    # Two expiries: puts 12 + 30 = 42, calls 24 + 60 = 84 by volume; 9 to 36 by open interest.
    legs = [(11, 90.0, "C", .2, 24.0, 20.0), (11, 90.0, "P", .2, 12.0, 4.0),
            (74, 120.0, "C", .2, 60.0, 16.0), (74, 120.0, "P", .2, 30.0, 5.0)]
    r = one(spark, legs)
    assert close(r["pcr_volume"], .5) and close(r["pcr_oi"], .25)
    assert r["total_volume"] == 126.0 and r["total_oi"] == 45.0


def test_long_dated_contracts_count_in_totals_not_ratios(spark):
    legs = [(180, 100.0, "C", .2, 8.0, 2.0), (180, 100.0, "P", .2, 6.0, 1.0),   # the last day that counts
            (181, 100.0, "P", .2, 64.0, 32.0), (700, 100.0, "C", .2, 16.0, 128.0)]
    r = one(spark, legs)
    assert close(r["pcr_volume"], .75) and close(r["pcr_oi"], .5)
    assert r["total_volume"] == 94.0 and r["total_oi"] == 163.0


def test_ratio_without_calls_is_null_and_without_puts_zero(spark):
    r = one(spark, [(12, 80.0, "C", .2, None, 7.0), (12, 80.0, "P", .2, 11.0, None)])
    assert r["pcr_volume"] is None and close(r["pcr_oi"], 0.0)


def test_expired_and_same_day_contracts_are_not_live(spark):
    legs = [(-20, 100.0, "P", .2, 31.0, 1.0), (0, 100.0, "C", .2, 17.0, 1.0), (None, 100.0, "C", .2, 13.0, 1.0),
            (1, 100.0, "P", .2, 5.0, 4.0)]
    r = one(spark, legs)
    assert r["total_volume"] == 5.0 and r["total_oi"] == 4.0


def test_no_live_contract_gives_a_row_of_nulls(spark):
    r = one(spark, [(0, 100.0, "C", .2, 1.0, 1.0), (-3, 100.0, "P", .2, 1.0, 1.0)])
    assert r is not None and all(r[k] is None for k in
                                 ("atm_iv_30d", "pcr_volume", "pcr_oi", "total_oi", "total_volume"))


def test_all_volumes_missing_gives_zero_total(spark):
    r = one(spark, [(30, 100.0, "C", .2, None, 1.0), (30, 100.0, "P", .2, None, 1.0)])
    assert r["total_volume"] == 0.0 and r["pcr_volume"] is None


def test_missing_first_spot_drops_the_day(spark):
    assert one(spark, [(30, 100.0, "C", .2, 1.0, 1.0)], spot=None) is None
    nan_spot = one(spark, [(30, 100.0, "C", .2, 1.0, 1.0)], spot=float("nan"))
    assert nan_spot is None


def test_keep_last_replaces_a_contract(spark):
    first = chain(spark, [(30, 100.0, "C", .2, 100.0, 1.0, "K1"), (30, 100.0, "P", .2, 50.0, 1.0, "K2")])
    later = chain(spark, [(30, 100.0, "C", .2, 200.0, 1.0, "K1")], first_seq=10)
    r = derive_factors(first.unionByName(later).unionByName(first)).collect()[0]
    assert r["total_volume"] == 250.0 and close(r["pcr_volume"], 0.25)


@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_rows_change_nothing(spark, copies):
    base = chain(spark, [(20, 100.0, "C", .3, 10.0, 5.0), (40, 100.0, "P", .2, 20.0, 6.0)])
    df = base
    for _ in range(copies - 1):
        df = df.unionByName(base)
    assert derive_factors(df).collect() == derive_factors(base).collect()


def test_side_ivs_and_their_spread(spark):
    from voltide.operators.factors import side_atm_iv

    legs = [(20, 100.0, "C", .20, 1.0, 1.0), (20, 100.0, "P", .25, 1.0, 1.0),
            (40, 100.0, "C", .22, 1.0, 1.0), (40, 100.0, "P", .27, 1.0, 1.0),
            (40, 101.0, "P", .90, 1.0, 1.0),     # farther from the spot: not the put's ATM strike
            (20, 99.5, "C", 0.0, 1.0, 1.0)]      # nearer, but no usable IV
    r = side_atm_iv(chain(spark, legs)).collect()[0]
    assert close(r["call_iv_30d"], .21) and close(r["put_iv_30d"], .26) and close(r["iv_spread"], .05)


def test_quotes_that_are_no_json_object_or_no_number(spark):
    from voltide.functions.clean import quoted_spot

    # Made-up payloads.
    cases = {'{"A":{"regularMarketPrice":5}}': 5.0, ' {"A":{"regularMarketPrice":5e-1},"B":{"x":NaN}} ': 0.5, '{"A":{"regularMarketPrice":5}} trailing': None,
             '{"A":{"regularMarketPrice":5}}]': None, '{"A":{"regularMarketPrice":5}},{"A":{}}': None, '{"A":{"regularMarketPrice":1e400}}': None,
             '{"A":{"regularMarketPrice":-1e400}}': None, '{"A":{"regularMarketPrice":NaN}}': None, '{"A":{"regularMarketPrice":"5"}}': None,
             '{"A":"not found"}': None, '{"B":{"regularMarketPrice":5}}': None, "[]": None, "": None}
    rows = spark.createDataFrame([(q,) for q in cases], "q string")
    assert {r.q: r.spot for r in rows.select("q", quoted_spot("q", F.lit("A")).alias("spot")).collect()} == cases
