"""Did selling options pay?  One at-the-money straddle per symbol and month, held until it expires."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.operators.factors import HORIZON_DAYS, Factor, day_level, expiry_level, strike_level

#: The strike nearest the spot, the lower on a tie, at which a call and a put can both be sold, and what they bring.
_SALE = Factor(
    "sale", "day_sale",
    strike={f"{name}_bid": f"max(if(option_type = '{code}' and bid > 0, bid, null))" for name, code in (("call", "C"), ("put", "P"))},
    expiry={"expiry_sale": "min_by(struct(strike, call_bid + put_bid as premium), "
                           "if(call_bid + put_bid is not null and strike is not null, struct(abs(strike - spot), strike), null))"},
    day={"day_sale": f"min_by(expiry_sale, if(dte > {HORIZON_DAYS}, dte, null))"},
)


def straddle_days(clean: DataFrame) -> DataFrame:
    """Spot of each symbol-day and the straddle that can be sold at the first expiry over 30 days away, NULL if none."""
    days = day_level(expiry_level(strike_level(clean, (_SALE,)), (_SALE,)), own=(_SALE,))
    return days.filter("spot > 0").select("symbol", "date", "spot", F.date_add("date", F.col("hi")).alias("expiry"), "day_sale.*")


def straddle_backtest(days: DataFrame) -> DataFrame:
    """Sell the first straddle of every calendar month and settle it at the last spot known up to its expiry.

    ``days`` are those of ``straddle_days``.  A sale is settled once the symbol has a spot on or after the expiry.  So
    later days settle sales but never change what was sold.  The window sorts one row per symbol-day and sale.
    """
    sale = F.struct("date", "spot", "expiry", "strike", "premium")
    sales = days.filter("premium is not null").groupBy("symbol", F.trunc("date", "month").alias("month")).agg(F.min_by(sale, "date").alias("sale"))
    known = F.struct("date", "spot")
    events = days.select("symbol", F.col("date").alias("at"), known.alias("known")).unionByName(
        sales.select("symbol", F.col("sale.expiry").alias("at"), "sale"), allowMissingColumns=True)
    symbol = Window.partitionBy("symbol")
    so_far = symbol.orderBy("at", F.col("sale").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    settled = events.withColumns({"last": F.last("known", ignorenulls=True).over(so_far), "newest": F.max("known.date").over(symbol)}) \
        .filter("sale is not null").withColumn("last", F.when(F.col("newest") >= F.col("at"), F.col("last")))
    profit = F.col("premium") - F.abs(F.col("settle_spot") - F.col("strike"))
    return settled.select("symbol", "sale.*", F.col("last.date").alias("settle_date"), F.col("last.spot").alias("settle_spot")) \
        .withColumn("profit", F.round(profit, 6))


def straddle_summary(sales: DataFrame) -> DataFrame:
    """How many sales are settled, the share of them with a profit, and the mean profit as a share of the spot."""
    return sales.filter("profit is not null").agg(
        F.count(F.lit(1)).alias("settled"), F.avg((F.col("profit") > 0).cast("double")).alias("profitable"),
        F.avg(F.col("profit") / F.col("spot")).alias("mean_return"))
