"""Summaries of a symbol's day that can be merged: contracts and implied volatilities of any range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^13 registers: the standard error of a count is 0.9%.
CONTRACT_BITS = 13
#: Items kept per level: the rank of a quantile is off by less than 0.5% of all values, with 99% confidence.
VOLATILITY_ITEMS = 600
QUANTILES = {"iv_p10": 0.1, "iv_p50": 0.5, "iv_p90": 0.9}


def daily_summaries(clean: DataFrame) -> DataFrame:
    """One summary per symbol and snapshot day: its number of rows, and sketches of its contracts and volatilities.

    Sketches have a bounded size however many rows a day has, and partial ones are merged before they are
    exchanged.  A day without contract ids or volatilities has NULL instead.
    """
    has_id = F.coalesce("contract_symbol", F.lit("")) != ""
    volatility = F.when(F.col("implied_volatility") > 0, F.col("implied_volatility"))
    rows = clean.select("symbol", F.col("snapshot_date").alias("date"), F.when(has_id, F.col("contract_symbol")).alias("id"), volatility.alias("iv"))
    return rows.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.count("id") > 0, F.hll_sketch_agg("id", CONTRACT_BITS)).alias("contract_sketch"),
        F.count("iv").alias("n"),
        F.when(F.count("iv") > 0, F.kll_sketch_agg_double("iv", VOLATILITY_ITEMS)).alias("iv_sketch"),
    )


def monthly_ranges(summaries: DataFrame) -> DataFrame:
    """Every calendar month with a summary, and the range from the first to the last day; equal ranges once."""
    months = summaries.select(F.trunc("date", "month").alias("start_date"), F.last_day("date").alias("end_date"))
    whole = summaries.agg(F.min("date").alias("start_date"), F.max("date").alias("end_date")).filter(F.col("start_date").isNotNull())
    return months.unionByName(whole).distinct()


def range_summaries(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """What the stored summaries say about each range (start_date, end_date; both inclusive) and symbol.

    ``ranges`` are the questions asked, a small table; each is turned into its days, which meet the summaries' dates.
    """
    asked = ranges.select("start_date", "end_date").distinct().filter(F.col("start_date") <= F.col("end_date"))
    days = asked.select("*", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    merged = summaries.join(days, "date").groupBy("symbol", "start_date", "end_date").agg(
        F.sum("rows").alias("rows"),
        F.when(F.count("contract_sketch") > 0, F.hll_sketch_estimate(F.hll_union_agg("contract_sketch"))).otherwise(0).alias("contracts"),
        F.sum("n").alias("n"),
        F.when(F.count("iv_sketch") > 0, F.kll_merge_agg_double("iv_sketch", VOLATILITY_ITEMS)).alias("_iv"),
    )
    return merged.select("symbol", "start_date", "end_date", "rows", "contracts", "n",
                         *[F.kll_sketch_get_quantile_double("_iv", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
