"""Implied volatility solved from each live contract's bid/ask mid, to audit the vendor's IV.

European Black-Scholes without dividends, at a flat rate, with time to expiry dte / 365.
The spot is the symbol-day's spot (its earliest-arrived row).  Prices outside the no-arbitrage
band (below intrinsic value or above the underlying / discounted strike) have no solution and
give NULL.  Bisection over a bracket that is widened until it holds the price is vectorised with NumPy inside an Arrow-batched pandas
UDF: Spark has no normal-distribution function, and the loop needs no per-row Python.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Tasks receive this module's functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The first bracket; each end moves until the bracket holds the price.
VOL_LOW = 1e-2
VOL_HIGH = 1.0
WIDENINGS = 60
ITERATIONS = 64
DAYS_PER_YEAR = 365.0


def _erfc(x: np.ndarray) -> np.ndarray:
    # Chebyshev-fitted complementary error function, fractional error below 1.2e-7.
    z = np.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = -z * z - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (
        -0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (
            -0.82215223 + t * 0.17087277))))))))
    ans = t * np.exp(poly)
    return np.where(x >= 0, ans, 2.0 - ans)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-x / np.sqrt(2.0))


def black_scholes(is_call: np.ndarray, s: np.ndarray, k: np.ndarray, t: np.ndarray,
                  r: float, vol: np.ndarray) -> np.ndarray:
    sq = vol * np.sqrt(t)
    d1 = (np.log(s / k) + (r + 0.5 * vol * vol) * t) / sq
    d2 = d1 - sq
    disc = k * np.exp(-r * t)
    call = s * _norm_cdf(d1) - disc * _norm_cdf(d2)
    put = disc * _norm_cdf(-d2) - s * _norm_cdf(-d1)
    return np.where(is_call, call, put)


def solve_vol(is_call: np.ndarray, s: np.ndarray, k: np.ndarray, t: np.ndarray, price: np.ndarray,
              r: float = 0.0) -> np.ndarray:
    """Vectorised bisection; NaN where the price lies outside the no-arbitrage band."""
    disc = k * np.exp(-r * t)
    lower = np.where(is_call, np.maximum(s - disc, 0.0), np.maximum(disc - s, 0.0))
    upper = np.where(is_call, s, disc)
    ok = (s > 0) & (k > 0) & (t > 0) & (price > lower) & (price < upper)
    lo = np.full(price.shape, VOL_LOW)
    hi = np.full(price.shape, VOL_HIGH)
    s_, k_, t_, p_ = (np.where(ok, a, 1.0) for a in (s, k, t, price))
    for _ in range(WIDENINGS):
        below = ok & (black_scholes(is_call, s_, k_, t_, r, lo) > p_)
        above = ok & (black_scholes(is_call, s_, k_, t_, r, hi) < p_)
        if not (below.any() or above.any()):
            break
        lo, hi = np.where(below, lo / 2, lo), np.where(above, hi * 2, hi)
    for _ in range(ITERATIONS):
        mid = 0.5 * (lo + hi)
        too_high = black_scholes(is_call, s_, k_, t_, r, mid) > p_
        hi = np.where(too_high, mid, hi)
        lo = np.where(too_high, lo, mid)
    return np.where(ok, 0.5 * (lo + hi), np.nan)


def _solver(rate: float):
    @F.pandas_udf(T.DoubleType())
    def solved(option_type: pd.Series, spot: pd.Series, strike: pd.Series, years: pd.Series,
               price: pd.Series) -> pd.Series:
        out = solve_vol((option_type == "C").to_numpy(), spot.to_numpy(float), strike.to_numpy(float),
                        years.to_numpy(float), price.to_numpy(float), rate)
        return pd.Series(out).where(~np.isnan(out), None)
    return solved


def implied_vol_solve(clean: DataFrame, rate: float = 0.0) -> DataFrame:
    """Per live clean-chain row with a usable mid: the solved IV next to the vendor's."""
    # The day's spot from its earliest row, over all rows of the day (one chain per window).
    day = Window.partitionBy("symbol", "snapshot_date")
    rows = (
        clean.withColumn("spot", F.min_by("spot_price", "ingest_seq").over(day))
        .withColumn("dte", F.datediff("expiry", "snapshot_date").cast("int"))
        .filter(F.col("spot").isNotNull() & (F.col("dte") > 0) & F.col("bid").isNotNull()
                & F.col("ask").isNotNull() & (F.col("ask") >= F.col("bid")) & (F.col("bid") >= 0)
                & F.col("strike").isNotNull() & F.col("option_type").isin("C", "P"))
        .withColumnRenamed("snapshot_date", "date")
        .withColumn("mid", (F.col("bid") + F.col("ask")) / 2)
    )
    solved = _solver(rate)(F.col("option_type"), F.col("spot"), F.col("strike"),
                           F.col("dte") / F.lit(DAYS_PER_YEAR), F.col("mid"))
    return rows.select(
        "symbol", "date", "contract_symbol", "expiry", "strike", "option_type", "dte", "spot", "mid",
        F.col("implied_volatility").alias("vendor_iv"),
        solved.alias("solved_iv"),
    ).withColumn("iv_error", F.col("solved_iv") - F.col("vendor_iv"))
