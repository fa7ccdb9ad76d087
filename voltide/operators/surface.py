"""What one day's chain says about volatility, carry and hedging: surface, forwards, gamma exposure.

All of them use the live rows of the clean chain (expiry after the snapshot day) on days whose
earliest-arrived row has a spot above zero.  Rows are first averaged per strike, so later steps
see one chain's width per symbol-day at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.operators.factors import TERM_HORIZONS

MONEYNESS = (94, 97, 100, 103, 106)
DAYS_PER_YEAR = 365.0
SHARES_PER_CONTRACT = 100
#: Below this slope quotes don't depend on the strike and imply no forward.
LEAST_DISCOUNT = 1e-6

EXPIRY = ["symbol", "date", "spot", "dte"]


def live_rows(clean: DataFrame) -> DataFrame:
    """Live rows with their day's ``spot`` and days to expiry ``dte``."""
    day = Window.partitionBy("symbol", "snapshot_date")
    return (
        clean.withColumn("spot", F.min_by("spot_price", "ingest_seq").over(day))
        .withColumnRenamed("snapshot_date", "date")
        .withColumn("dte", F.datediff("expiry", "date"))
        .filter("spot > 0 and dte > 0")
    )


def _smile_at(target: float):
    """Implied volatility at one moneyness: linear between the strikes on either side, NULL outside them."""
    point = F.struct("ratio", "iv")
    below = F.max_by(point, F.when(F.col("iv").isNotNull() & (F.col("ratio") <= target), F.col("ratio")))
    above = F.min_by(point, F.when(F.col("iv").isNotNull() & (F.col("ratio") >= target), F.col("ratio")))
    share = F.try_divide(F.lit(target) - below["ratio"], above["ratio"] - below["ratio"])
    return F.when(below["ratio"] == above["ratio"], below["iv"]).otherwise(below["iv"] + share * (above["iv"] - below["iv"]))


def vol_surface(clean: DataFrame, tenors: tuple[int, ...] = TERM_HORIZONS, moneyness: tuple[int, ...] = MONEYNESS) -> DataFrame:
    """Implied volatility on a fixed grid of tenor (days) and moneyness (strike in percent of the spot).

    Between the expiries on either side of a tenor the value is linear in days to expiry.  These are
    the nearest live ones even if they have no value; then the other one's value is taken.
    """
    usable = F.when((F.col("strike") > 0) & (F.col("implied_volatility") > 0), F.col("implied_volatility"))
    strikes = live_rows(clean).groupBy(*EXPIRY, "strike").agg(F.avg(usable).alias("iv")) \
        .withColumn("ratio", F.col("strike") / F.col("spot"))
    smiles = strikes.groupBy(*EXPIRY).agg(F.array(*[_smile_at(m / 100) for m in moneyness]).alias("smile"))
    sides = []
    for t in tenors:
        near, far = F.when(F.col("dte") <= t, F.col("dte")), F.when(F.col("dte") > t, F.col("dte"))
        sides += [F.max(near).alias(f"lo_{t}"), F.max_by("smile", near).alias(f"lo_smile_{t}"),
                  F.min(far).alias(f"hi_{t}"), F.min_by("smile", far).alias(f"hi_smile_{t}")]
    grid = []
    for t in tenors:
        lo, hi = F.col(f"lo_{t}"), F.col(f"hi_{t}")
        for i, m in enumerate(moneyness):
            first, second = F.col(f"lo_smile_{t}")[i], F.col(f"hi_smile_{t}")[i]
            between = first + (F.lit(float(t)) - lo) / (hi - lo) * (second - first)
            grid.append(F.struct(F.lit(t).alias("tenor"), F.lit(m).alias("moneyness"), F.coalesce(between, first, second).alias("iv")))
    return smiles.groupBy("symbol", "date").agg(*sides).select("symbol", "date", F.inline(F.array(*grid)))


def implied_carry(clean: DataFrame) -> DataFrame:
    """Forward, discount factor and yearly net carry of each expiry, from put-call parity.

    Call less put mid price falls linearly with the strike: the slope is the discount factor, and the
    line is zero at the forward.  An expiry needs two strikes with both sides quoted.
    """
    mid = F.when((F.col("ask") > 0) & (F.col("ask") >= F.col("bid")), (F.col("bid") + F.col("ask")) / 2)
    sides = [F.avg(F.when(F.col("option_type") == side, mid)) for side in ("C", "P")]
    gaps = live_rows(clean).groupBy(*EXPIRY, "strike").agg((sides[0] - sides[1]).alias("gap")) \
        .filter("gap is not null and strike is not null")
    lines = gaps.groupBy(*EXPIRY).agg(
        F.count(F.lit(1)).alias("strikes"), F.avg("strike").alias("_strike"), F.avg("gap").alias("_gap"),
        F.covar_pop("strike", "gap").alias("_covariance"), F.var_pop("strike").alias("_variance"))
    forward = F.when(F.col("_discount") >= LEAST_DISCOUNT, F.col("_strike") + F.try_divide("_gap", "_discount"))
    return (
        lines.filter("strikes >= 2")
        .withColumn("_discount", F.lit(0.0) - F.try_divide("_covariance", "_variance"))
        .withColumn("forward", forward)
        .withColumn("_carry", F.when(F.col("forward") > 0, F.log(F.col("forward") / F.col("spot")) * DAYS_PER_YEAR / F.col("dte")))
        .select("symbol", "date", "dte", "strikes", F.round("_discount", 9).alias("discount"), "forward", F.round("_carry", 9).alias("carry"))
    )


def gamma_exposure(clean: DataFrame) -> DataFrame:
    """Dollars of the underlying that hedgers trade per one percent move, for calls and for puts.

    Black-Scholes gamma at the vendor's implied volatility, without rates and dividends, times open interest.
    """
    deviation = F.col("implied_volatility") * F.sqrt(F.col("dte") / DAYS_PER_YEAR)
    d1 = F.try_divide(F.log(F.col("spot") / F.col("strike")), deviation) + deviation / 2
    gamma = F.try_divide(F.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi), F.col("spot") * deviation)
    used = live_rows(clean).filter("option_type in ('C', 'P') and strike > 0 and implied_volatility > 0 and open_interest is not null") \
        .withColumn("exposure", gamma * F.col("open_interest") * SHARES_PER_CONTRACT * F.col("spot") * F.col("spot") * 0.01)
    sides = {name: F.coalesce(F.sum(F.when(F.col("option_type") == side, F.col("exposure"))), F.lit(0.0)).alias(name)
             for name, side in (("call_gamma", "C"), ("put_gamma", "P"))}
    return (
        used.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("contracts"), *sides.values())
        .withColumn("net_gamma", F.col("call_gamma") - F.col("put_gamma"))
    )
