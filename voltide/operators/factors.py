"""Daily option factors of each (symbol, snapshot day).

For one symbol-day with spot S (the spot of its earliest-arrived row):

* live rows have dte = expiry - snapshot_date > 0 calendar days;
* atm(d): among rows at dte d with IV > 0 and a strike, the strike nearest S (earliest usable
  arrival on a tie); the mean IV of those rows at that strike;
* lo / hi: the largest live dte <= horizon and the smallest live dte > horizon, chosen from
  all live rows whatever their IV;
* atm_iv_30d = atm(lo) + (horizon - lo) / (hi - lo) * (atm(hi) - atm(lo)), else whichever
  side exists, else NULL;
* pcr_volume / pcr_oi: put over call sums over 0 < dte <= near_days;
* total_oi / total_volume: sums over all live rows, 0.0 when every value is missing.

The work is three partial aggregations, coarsest last: per (day, dte, strike), per (day, dte)
and per day.  The earliest-arrival spot is taken by a window over the per-strike level, whose
size per day is bounded by the chain width, so no raw-row join is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.operators.chain import chain_upsert, clean_nan
from voltide.schemas import FACTOR_COLUMNS

HORIZON_DAYS = 30
NEAR_DAYS = 180

DAY = ["symbol", "date"]

# Raw columns the factors read.
FACTOR_INPUT_COLUMNS = ["symbol", "snapshot_date", "ingest_seq", "spot_price", "expiry", "strike",
                        "option_type", "implied_volatility", "volume", "open_interest"]


@dataclass(frozen=True)
class Factor:
    """A daily factor of the caller's own, worked out at the levels of the built-in ones.

    Every level maps names to SQL aggregates over the level before, ``value`` is SQL over the day's:

    * ``strike``, over the rows of a (day, dte, strike): dte, strike, option_type, iv, volume, open_interest,
      seq (arrival), and all other columns of the chain by their names;
    * ``chain``, over those strikes of all expiries together: each row of the level keeps the result;
    * ``expiry``, over the strikes of a (day, dte), with the day's ``spot``;
    * ``day``, over the expiries.

    The built-in aggregates of each level, such as ``oi``, ``atm_iv`` or ``live_oi``, may be used as well.  A row
    is live when its dte is above 0.  No level needs an exchange of its own.
    """

    name: str
    value: str
    strike: dict[str, str] = field(default_factory=dict)
    chain: dict[str, str] = field(default_factory=dict)
    expiry: dict[str, str] = field(default_factory=dict)
    day: dict[str, str] = field(default_factory=dict)


def _own(factors: tuple[Factor, ...], level: str) -> dict[str, Column]:
    """The callers' aggregates of a level; two factors may share one, but not give one name to two."""
    found: dict[str, str] = {}
    for factor in factors:
        for name, sql in getattr(factor, level).items():
            if found.setdefault(name, sql) != sql:
                raise ValueError(f"two factors give the name {name!r} to different aggregates")
    return {name: F.expr(sql) for name, sql in found.items()}


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _distinct(level: DataFrame) -> DataFrame:
    """Refuse a caller's aggregate that has the name of a built-in one."""
    if repeated := sorted({c for c in level.columns if level.columns.count(c) > 1}):
        raise ValueError(f"names of built-in aggregates: {repeated}")
    return level


def _rows(chain: DataFrame) -> DataFrame:
    """Project the columns the factors read; Catalyst prunes the scan to these."""
    read = {*FACTOR_INPUT_COLUMNS} - {"strike", "option_type", "volume", "open_interest"}
    return chain.select(
        "symbol",
        F.col("snapshot_date").alias("date"),
        F.col("ingest_seq").alias("seq"),
        F.col("spot_price").alias("spot"),
        F.datediff("expiry", "snapshot_date").cast("int").alias("dte"),
        F.col("implied_volatility").alias("iv"),
        *[c for c in chain.columns if c not in read],
    )


def strike_level(chain: DataFrame, own: tuple[Factor, ...] = (), keep_unpriced: bool = False) -> DataFrame:
    """Per (symbol, date, dte, strike): arrival order, usable IV and size sums.

    ``chain`` must already have NaN as NULL.  The day's first spot is attached as ``spot``
    from the per-strike minima; days whose first spot is missing are dropped unless ``keep_unpriced``.
    """
    usable = (F.col("iv") > 0) & F.col("strike").isNotNull()
    is_call = F.col("option_type") == "C"
    is_put = F.col("option_type") == "P"
    level = _rows(chain).groupBy("symbol", "date", "dte", "strike").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("spot", "seq").alias("first_spot"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(usable, F.col("iv"))).alias("iv_sum"),
        F.count(F.when(usable, F.col("iv"))).alias("iv_n"),
        F.min(F.when(usable, F.col("seq"))).alias("iv_seq"),
        F.sum("volume").alias("vol"),
        F.sum("open_interest").alias("oi"),
        F.sum(F.when(is_call, F.col("volume"))).alias("call_vol"),
        F.sum(F.when(is_put, F.col("volume"))).alias("put_vol"),
        F.sum(F.when(is_call, F.col("open_interest"))).alias("call_oi"),
        F.sum(F.when(is_put, F.col("open_interest"))).alias("put_oi"),
        *_named(_own(own, "strike")),
    )
    day = Window.partitionBy(*DAY)
    priced = _distinct(level).withColumn("spot", F.min_by("first_spot", "first_seq").over(day)).drop("first_spot")
    if not keep_unpriced:
        priced = priced.filter(F.col("spot").isNotNull())
    # The window before has gathered each day, so these need no exchange.
    across = Window.partitionBy(*DAY, "strike")
    totals = _named({name: column.over(across) for name, column in _own(own, "chain").items()})
    return _distinct(priced.select("*", *totals)) if totals else priced


def expiry_level(strikes: DataFrame, own: tuple[Factor, ...] = ()) -> DataFrame:
    """Per (symbol, date, dte): the at-the-money strike and IV, and the size sums."""
    has_iv = F.col("iv_n") > 0
    nearest = F.min_by(
        F.when(has_iv, F.struct(F.col("strike").alias("atm_strike"),
                                (F.col("iv_sum") / F.col("iv_n")).alias("atm_iv"))),
        F.when(has_iv, F.struct(F.abs(F.col("strike") - F.col("spot")), F.col("iv_seq"))),
    )
    extra = _own(own, "expiry")
    return _distinct(
        strikes.groupBy("symbol", "date", "dte", "spot")
        .agg(
            nearest.alias("_atm"),
            F.sum("n").alias("n"),
            F.sum("vol").alias("vol"),
            F.sum("oi").alias("oi"),
            F.sum("call_vol").alias("call_vol"),
            F.sum("put_vol").alias("put_vol"),
            F.sum("call_oi").alias("call_oi"),
            F.sum("put_oi").alias("put_oi"),
            *_named(extra),
        )
        .withColumns({"atm_strike": F.col("_atm.atm_strike"), "atm_iv": F.col("_atm.atm_iv")})
        .select("symbol", "date", "dte", "spot", "atm_strike", "atm_iv",
                "n", "vol", "oi", "call_vol", "put_vol", "call_oi", "put_oi", *extra)
    )


def day_level(expiries: DataFrame, horizon: int = HORIZON_DAYS, near_days: int = NEAR_DAYS,
              own: tuple[Factor, ...] = ()) -> DataFrame:
    """Per (symbol, date): tenor bracket, bracket IVs, ratio sums and live totals."""
    live = F.col("dte") > 0
    lo_side = live & (F.col("dte") <= horizon)
    hi_side = F.col("dte") > horizon
    near = live & (F.col("dte") <= near_days)
    return _distinct(expiries.groupBy("symbol", "date", "spot").agg(
        F.sum(F.when(live, F.col("n"))).alias("live_n"),
        F.max(F.when(lo_side, F.col("dte"))).alias("lo"),
        F.min(F.when(hi_side, F.col("dte"))).alias("hi"),
        F.max_by("atm_iv", F.when(lo_side, F.col("dte"))).alias("atm_lo"),
        F.min_by("atm_iv", F.when(hi_side, F.col("dte"))).alias("atm_hi"),
        F.sum(F.when(near, F.col("call_vol"))).alias("near_call_vol"),
        F.sum(F.when(near, F.col("put_vol"))).alias("near_put_vol"),
        F.sum(F.when(near, F.col("call_oi"))).alias("near_call_oi"),
        F.sum(F.when(near, F.col("put_oi"))).alias("near_put_oi"),
        F.sum(F.when(live, F.col("vol"))).alias("live_vol"),
        F.sum(F.when(live, F.col("oi"))).alias("live_oi"),
        *_named(_own(own, "day")),
    ))


def _ratio(put_sum: str, call_sum: str):
    # NULL without call sizes or with a zero call sum; 0.0 with calls but no put sizes.
    return F.try_divide(F.coalesce(F.col(put_sum), F.lit(0.0)), F.col(call_sum))


def factor_columns(days: DataFrame, horizon: int = HORIZON_DAYS, own: tuple[Factor, ...] = ()) -> DataFrame:
    """The five factors from the per-day aggregates, all NULL when no row is live or no spot known; then the callers'."""
    any_live = (F.coalesce(F.col("live_n"), F.lit(0)) > 0) & F.col("spot").isNotNull()
    weight = (F.lit(float(horizon)) - F.col("lo")) / (F.col("hi") - F.col("lo"))
    interpolated = F.col("atm_lo") + weight * (F.col("atm_hi") - F.col("atm_lo"))
    atm_iv_30d = F.coalesce(interpolated, F.col("atm_lo"), F.col("atm_hi"))
    return days.select(
        "symbol",
        "date",
        F.when(any_live, atm_iv_30d).alias("atm_iv_30d"),
        F.when(any_live, _ratio("near_put_vol", "near_call_vol")).alias("pcr_volume"),
        F.when(any_live, _ratio("near_put_oi", "near_call_oi")).alias("pcr_oi"),
        F.when(any_live, F.coalesce(F.col("live_oi"), F.lit(0.0))).alias("total_oi"),
        F.when(any_live, F.coalesce(F.col("live_vol"), F.lit(0.0))).alias("total_volume"),
        *[F.expr(f.value).alias(f.name) for f in own],
    )


def factors_from_chain(chain: DataFrame, horizon: int = HORIZON_DAYS, near_days: int = NEAR_DAYS,
                       own: tuple[Factor, ...] = (), keep_unpriced: bool = False) -> DataFrame:
    """Five factors per symbol-day of a chain whose NaN are already NULL (no de-duplication), and the callers' own.

    With ``keep_unpriced``, a day whose first row has no spot gives a row with five missing factors.
    """
    days = day_level(expiry_level(strike_level(chain, own, keep_unpriced), own), horizon, near_days, own)
    return _distinct(factor_columns(days, horizon, own)).select(*FACTOR_COLUMNS, *[f.name for f in own])


def derive_factors(raw_chain: DataFrame, horizon: int = HORIZON_DAYS, near_days: int = NEAR_DAYS,
                   own: tuple[Factor, ...] = ()) -> DataFrame:
    """Daily factors of the clean chain: keep-last per contract, then the five factors and the callers' own.

    Rows are dealt out once, by symbol and day, for all of it.
    """
    columns = None if own else FACTOR_INPUT_COLUMNS  # callers may read any column
    return factors_from_chain(chain_upsert(raw_chain, columns, whole_days=True), horizon, near_days, own)


def daily_factors_as_stored(raw_chain: DataFrame, horizon: int = HORIZON_DAYS,
                            near_days: int = NEAR_DAYS) -> DataFrame:
    """Factors on the chain exactly as stored: repeated and superseded rows all count."""
    return factors_from_chain(clean_nan(raw_chain), horizon, near_days)


# --- single-factor views ---------------------------------------------------------------


def daily_spot(clean: DataFrame) -> DataFrame:
    """Spot of each symbol-day from its earliest-arrived row; days where it is missing drop."""
    return (
        clean.groupBy("symbol", F.col("snapshot_date").alias("date"))
        .agg(F.min_by("spot_price", "ingest_seq").alias("spot_price"))
        .filter(F.col("spot_price").isNotNull())
    )


def atm_iv_by_expiry(clean: DataFrame) -> DataFrame:
    """ATM strike and IV of each live expiry of each symbol-day with a spot."""
    return (
        expiry_level(strike_level(clean))
        .filter(F.col("dte") > 0)
        .select("symbol", "date", "dte", "atm_strike", "atm_iv")
    )


def _days(clean: DataFrame, horizon: int = HORIZON_DAYS, near_days: int = NEAR_DAYS) -> DataFrame:
    return day_level(expiry_level(strike_level(clean)), horizon, near_days)


def tenor_bracket(clean: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """lo = longest live dte <= horizon, hi = shortest live dte > horizon, per live symbol-day."""
    return (
        _days(clean, horizon)
        .filter(F.coalesce(F.col("live_n"), F.lit(0)) > 0)
        .select("symbol", "date", F.col("lo").cast("int"), F.col("hi").cast("int"))
    )


# Horizons, in calendar days, of the ATM implied-volatility term structure.
TERM_HORIZONS = (30, 60, 90, 180)


def atm_iv_term_structure(clean: DataFrame, horizons: tuple[int, ...] = TERM_HORIZONS) -> DataFrame:
    """ATM IV at each horizon per symbol-day, by the same bracket rule as the 30-day factor.

    For each horizon h: lo = longest live dte <= h, hi = shortest dte > h, chosen before IV
    validity is looked at, and the IV is interpolated linearly between their ATM IVs, else the
    usable side, else NULL.  All horizons come out of one aggregate over the per-expiry level.
    """
    expiries = expiry_level(strike_level(clean))
    live = F.col("dte") > 0
    aggs = [F.sum(F.when(live, F.col("n"))).alias("live_n")]
    for h in horizons:
        lo_side = live & (F.col("dte") <= h)
        hi_side = F.col("dte") > h
        aggs += [
            F.max(F.when(lo_side, F.col("dte"))).alias(f"lo_{h}"),
            F.min(F.when(hi_side, F.col("dte"))).alias(f"hi_{h}"),
            F.max_by("atm_iv", F.when(lo_side, F.col("dte"))).alias(f"atm_lo_{h}"),
            F.min_by("atm_iv", F.when(hi_side, F.col("dte"))).alias(f"atm_hi_{h}"),
        ]
    days = expiries.groupBy("symbol", "date", "spot").agg(*aggs)
    any_live = F.coalesce(F.col("live_n"), F.lit(0)) > 0
    columns = []
    for h in horizons:
        lo, hi, iv_lo, iv_hi = (F.col(f"{p}_{h}") for p in ("lo", "hi", "atm_lo", "atm_hi"))
        interpolated = iv_lo + (F.lit(float(h)) - lo) / (hi - lo) * (iv_hi - iv_lo)
        columns.append(F.when(any_live, F.coalesce(interpolated, iv_lo, iv_hi)).alias(f"atm_iv_{h}d"))
    return days.select("symbol", "date", *columns)


SIDES = {"call": "C", "put": "P"}


def side_atm_iv(clean: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Call and put ATM IV at the horizon per symbol-day, each side on its own, and their spread.

    The bracket (lo, hi) is the one of the 30-day factor, chosen from all live rows.  Within an
    expiry each side takes its own nearest strike with a usable IV (earliest arrival on a tie)
    and the mean IV of that side's rows there; each side is then interpolated like the factor.
    ``iv_spread`` is put minus call: a simple skew measure from the same chain.
    """
    rows = _rows(clean)
    level_aggs = [F.min("seq").alias("first_seq"), F.min_by("spot", "seq").alias("first_spot"),
                  F.count(F.lit(1)).alias("n")]
    for name, code in SIDES.items():
        usable = (F.col("iv") > 0) & F.col("strike").isNotNull() & (F.col("option_type") == code)
        level_aggs += [F.sum(F.when(usable, F.col("iv"))).alias(f"{name}_sum"),
                       F.count(F.when(usable, F.col("iv"))).alias(f"{name}_n"),
                       F.min(F.when(usable, F.col("seq"))).alias(f"{name}_seq")]
    strikes = rows.groupBy("symbol", "date", "dte", "strike").agg(*level_aggs)
    day = Window.partitionBy(*DAY)
    strikes = strikes.withColumn("spot", F.min_by("first_spot", "first_seq").over(day)) \
        .filter(F.col("spot").isNotNull())
    expiry_aggs = [F.sum("n").alias("n")]
    for name in SIDES:
        has = F.col(f"{name}_n") > 0
        expiry_aggs.append(F.min_by(
            F.when(has, F.col(f"{name}_sum") / F.col(f"{name}_n")),
            F.when(has, F.struct(F.abs(F.col("strike") - F.col("spot")), F.col(f"{name}_seq"))),
        ).alias(f"{name}_atm"))
    expiries = strikes.groupBy("symbol", "date", "dte", "spot").agg(*expiry_aggs)
    live = F.col("dte") > 0
    lo_side = live & (F.col("dte") <= horizon)
    hi_side = F.col("dte") > horizon
    day_aggs = [F.sum(F.when(live, F.col("n"))).alias("live_n"),
                F.max(F.when(lo_side, F.col("dte"))).alias("lo"),
                F.min(F.when(hi_side, F.col("dte"))).alias("hi")]
    for name in SIDES:
        day_aggs += [F.max_by(f"{name}_atm", F.when(lo_side, F.col("dte"))).alias(f"{name}_lo"),
                     F.min_by(f"{name}_atm", F.when(hi_side, F.col("dte"))).alias(f"{name}_hi")]
    days = expiries.groupBy("symbol", "date", "spot").agg(*day_aggs)
    any_live = F.coalesce(F.col("live_n"), F.lit(0)) > 0
    weight = (F.lit(float(horizon)) - F.col("lo")) / (F.col("hi") - F.col("lo"))
    sides = {}
    for name in SIDES:
        lo_iv, hi_iv = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        sides[name] = F.when(any_live, F.coalesce(lo_iv + weight * (hi_iv - lo_iv), lo_iv, hi_iv))
    return days.select(
        "symbol", "date",
        sides["call"].alias(f"call_iv_{horizon}d"),
        sides["put"].alias(f"put_iv_{horizon}d"),
        (sides["put"] - sides["call"]).alias("iv_spread"),
    )


def single_factor(clean: DataFrame, name: str) -> DataFrame:
    """One of the five factors per symbol-day, from the full derivation."""
    return factors_from_chain(clean).select("symbol", "date", name)
