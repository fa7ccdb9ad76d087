"""Where positions and trading sit in the chains: factors of strikes and tenors, subtotals, activity over calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.operators.factors import Factor, day_level, expiry_level, factor_columns, strike_level

#: Where open interest is largest, how long it has to run on average, and how volatility changes with the tenor.
POSITION_FACTORS = (
    Factor("max_oi_strike", "day_top.strike",
           strike={"live_strike_oi": "sum(if(dte > 0, open_interest, null))"},
           chain={"whole_strike_oi": "sum(live_strike_oi)"},
           expiry={"expiry_top": "max(if(strike is not null and whole_strike_oi > 0, "
                                 "struct(whole_strike_oi as oi, -strike as low, strike as strike), null))"},
           day={"day_top": "max(expiry_top)"}),
    Factor("mean_dte", "oi_days / nullif(live_oi, 0)", day={"oi_days": "sum(if(dte > 0, dte * oi, null))"}),
    Factor("term_slope", "round(atm_hi - atm_lo, 9)"),
)


def _day_number(column: str = "date"):
    return F.datediff(column, F.lit("1970-01-01").cast("date"))


def put_call_ratio_over_days(clean: DataFrame, days: int = 14) -> DataFrame:
    """Put/call volume ratio over each symbol-day's last ``days`` calendar days, and how many symbol-days they hold.

    Sums are divided, not ratios averaged.  The window counts calendar days, whatever days are missing.  It sorts one
    row per symbol and day.
    """
    volumes = (Factor("puts", "coalesce(near_put_vol, 0)"), Factor("calls", "coalesce(near_call_vol, 0)"))
    daily = factor_columns(day_level(expiry_level(strike_level(clean))), own=volumes)
    recent = Window.partitionBy("symbol").orderBy(_day_number()).rangeBetween(1 - days, 0)
    return daily.select("symbol", "date", F.count(F.lit(1)).over(recent).alias("days"),
                        F.try_divide(F.sum("puts").over(recent), F.sum("calls").over(recent)).alias(f"pcr_{days}d"))


def unusual_volume(clean: DataFrame, days: int = 14, least_rows: int = 3, times: float = 5.0) -> DataFrame:
    """Days on which a contract trades at least ``times`` its mean volume of the ``days`` calendar days before.

    At least ``least_rows`` earlier rows with some volume must be there to compare with.  ``opening`` says whether
    more was traded than the open interest, so that new positions were opened.  The window sorts one contract's days.
    """
    traded = clean.filter((F.coalesce("contract_symbol", F.lit("")) != "") & F.col("volume").isNotNull()) \
        .select("symbol", "contract_symbol", F.col("snapshot_date").alias("date"), "volume", "open_interest")
    before = Window.partitionBy("symbol", "contract_symbol").orderBy(_day_number()).rangeBetween(-days, -1)
    found = traded.withColumns({"n": F.count(F.lit(1)).over(before), "total": F.sum("volume").over(before)})
    return (
        found.filter((F.col("n") >= least_rows) & (F.col("total") > 0) & (F.col("volume") * F.col("n") >= times * F.col("total")))
        .select("symbol", "contract_symbol", "date", "volume", "n", (F.col("total") / F.col("n")).alias("usual"),
                (F.col("volume") > F.col("open_interest")).alias("opening"))
    )


def listed_contracts(clean: DataFrame, sessions: DataFrame) -> DataFrame:
    """How many of a symbol's contracts were listed on each session, and how many the snapshot has.

    A contract counts as listed from its first to its last snapshot day.  Starts and ends are added up per day and
    summed in date order, one row per symbol and day, so no range of dates is joined with another.
    """
    rows = clean.filter(F.coalesce("contract_symbol", F.lit("")) != "").select("symbol", "contract_symbol", F.col("snapshot_date").alias("date"))
    lives = rows.groupBy("symbol", "contract_symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"), F.collect_set("date").alias("dates"))
    changes = lives.select("symbol", F.inline(F.concat(
        F.array(F.struct(F.col("first").alias("date"), F.lit(1).alias("change"), F.lit(0).alias("seen")),
                F.struct(F.date_add("last", 1).alias("date"), F.lit(-1).alias("change"), F.lit(0).alias("seen"))),
        F.transform("dates", lambda d: F.struct(d.alias("date"), F.lit(0).alias("change"), F.lit(1).alias("seen"))))))
    days = changes.groupBy("symbol", "date").agg(F.sum("change").alias("change"), F.sum("seen").alias("seen"))
    in_order = Window.partitionBy("symbol").orderBy("date")
    # Nothing changes between a day of this table and the next one; the last one ends the last listing.
    steps = days.select("symbol", "date", "seen", F.sum("change").over(in_order).alias("listed"), F.lead("date").over(in_order).alias("next"))
    spread = steps.filter(F.col("next").isNotNull()).select(
        "symbol", "listed", "seen", F.col("date").alias("from"), F.explode(F.sequence("date", F.date_sub("next", 1))).alias("date"))
    return spread.join(F.broadcast(sessions.select("date")), "date").select(  # a session table has some 261 rows a year
        "symbol", "date", "listed", F.when(F.col("date") == F.col("from"), F.col("seen")).otherwise(0).alias("seen"))


_PARTS = {"expiry_month": "all_months", "option_type": "all_types", "moneyness": "all_moneyness"}


def open_interest_breakdown(clean: DataFrame) -> DataFrame:
    """Open interest of live contracts by expiry month, type and moneyness, with every subtotal of a symbol-day.

    A column that a subtotal adds up is NULL and its flag true, so that it differs from a group whose value is
    missing.  Rows are first added up by all three, so subtotals are made from few rows.
    """
    day = Window.partitionBy("symbol", "snapshot_date")
    priced = clean.select(
        "symbol", F.col("snapshot_date").alias("date"), "snapshot_date", "expiry", "strike", "option_type", "open_interest",
        F.min_by("spot_price", "ingest_seq").over(day).alias("spot"))
    inside = ((F.col("option_type") == "C") & (F.col("strike") < F.col("spot"))) | ((F.col("option_type") == "P") & (F.col("strike") > F.col("spot")))
    moneyness = F.when(F.col("option_type").isin("C", "P") & F.col("strike").isNotNull(),
                       F.when(F.col("strike") == F.col("spot"), "at").when(inside, "in").otherwise("out"))
    parts = (
        priced.filter(F.col("spot").isNotNull() & (F.col("expiry") > F.col("date")))
        .withColumns({"expiry_month": F.date_format("expiry", "yyyy-MM"), "moneyness": moneyness})
        .groupBy("symbol", "date", *_PARTS).agg(F.count(F.lit(1)).alias("n"), F.sum("open_interest").alias("oi"))
    )
    names = list(_PARTS)
    subsets = [["symbol", "date", *(c for i, c in enumerate(names) if chosen >> i & 1)] for chosen in range(1 << len(names))]
    return parts.groupingSets(subsets, "symbol", "date", *names).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in _PARTS.items()],
        F.sum("n").alias("contracts"), F.coalesce(F.sum("oi"), F.lit(0.0)).alias("open_interest"),
    ).select("symbol", "date", *names, *_PARTS.values(), "contracts", "open_interest")
