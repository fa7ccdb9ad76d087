"""How well the daily factors tell coming returns apart, and how two factor tables compare.

Returns come from the daily spots along each symbol's aligned sessions.  Cross-sections hold one row
per symbol, so a window over one date and factor is as large as the symbol list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.schemas import FACTOR_NAMES

GROUPS = 5
HORIZON = 5
#: Two factor values are the same within this share of the larger one.
TOLERANCE = 1e-6


def factors_and_returns(aligned: DataFrame, spots: DataFrame, sessions_ahead: int) -> DataFrame:
    """(symbol, date, factor, value, return) for every non-NULL factor value.

    ``return`` is the spot ``sessions_ahead`` rows later over the row's own, less one; NULL unless both are
    above zero.  ``spots`` has one row (symbol, date, spot) per day.
    """
    ahead = F.lead("spot", sessions_ahead).over(Window.partitionBy("symbol").orderBy("date"))
    gain = F.when((F.col("spot") > 0) & (ahead > 0), ahead / F.col("spot") - 1)
    rows = aligned.join(spots.select("symbol", "date", "spot"), ["symbol", "date"], "left").withColumn("return", gain)
    return rows.unpivot(["symbol", "date", "return"], FACTOR_NAMES, "factor", "value").filter("value is not null")


def quantile_backtest(aligned: DataFrame, spots: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Next-session return of each factor's highest group of symbols less that of its lowest, compounded.

    Symbols are dealt into ``groups`` groups by factor value, ties by symbol; dates with fewer symbols than
    groups are left out.
    """
    section = Window.partitionBy("factor", "date")
    ranked = (
        factors_and_returns(aligned, spots, 1)
        .withColumn("n", F.count(F.lit(1)).over(section))
        .withColumn("_place", F.row_number().over(section.orderBy("value", "symbol")) - 1)
        .filter(F.col("n") >= groups)
        .withColumn("_group", F.floor(F.col("_place") * groups / F.col("n")))
    )
    days = ranked.groupBy("factor", "date", "n").agg(
        F.avg(F.when(F.col("_group") == 0, F.col("return"))).alias("low_return"),
        F.avg(F.when(F.col("_group") == groups - 1, F.col("return"))).alias("high_return"),
    ).withColumn("spread", F.col("high_return") - F.col("low_return"))
    so_far = Window.partitionBy("factor").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("growth", F.product(1 + F.coalesce("spread", F.lit(0.0))).over(so_far))


def factor_ic(aligned: DataFrame, spots: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Spearman correlation of each factor with the return over the next ``horizon`` sessions, per date.

    Tied values share the mean of their ranks.  NULL when all values or all returns are equal.
    """
    section = ["factor", "date"]

    def mean_rank(column: str):
        ties = F.count(F.lit(1)).over(Window.partitionBy(*section, column))
        return F.rank().over(Window.partitionBy(*section).orderBy(column)) + (ties - 1) / 2

    ranks = factors_and_returns(aligned, spots, horizon).filter("return is not null") \
        .select(*section, mean_rank("value").alias("_value"), mean_rank("return").alias("_return"))
    deviations = F.sqrt(F.var_pop("_value")) * F.sqrt(F.var_pop("_return"))
    return (
        ranks.groupBy(*section)
        .agg(F.count(F.lit(1)).alias("n"), F.round(F.try_divide(F.covar_pop("_value", "_return"), deviations), 8).alias("ic"))
        .filter("n >= 2")
    )


def ic_summary(correlations: DataFrame) -> DataFrame:
    """Mean and standard deviation of each factor's daily rank correlations."""
    return correlations.groupBy("factor").agg(F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("std_ic"))


def factor_reconcile(old: DataFrame, new: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per symbol and factor, on how many dates two daily factor tables agree, differ or have no partner.

    Both tables have one row per symbol and date.  Two NULLs agree; a NULL and a number differ.
    """
    sides = [table.select("symbol", "date", F.struct(*FACTOR_NAMES).alias(name)) for name, table in (("old", old), ("new", new))]
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col("old")[f].alias("a"), F.col("new")[f].alias("b")) for f in FACTOR_NAMES]))
    gap = F.abs(F.col("a") - F.col("b"))
    agree = F.when(gap.isNotNull(), gap <= tolerance * F.greatest(F.abs("a"), F.abs("b"))).otherwise(F.col("a").isNull() & F.col("b").isNull())
    both = F.col("in_old") & F.col("in_new")
    return (
        sides[0].join(sides[1], ["symbol", "date"], "full_outer")
        .select("symbol", "date", F.col("old").isNotNull().alias("in_old"), F.col("new").isNotNull().alias("in_new"), values)
        .withColumn("_same", both & agree)
        .withColumn("_different", both & ~agree)
        .groupBy("symbol", "factor")
        .agg(F.count_if(~F.col("in_new")).alias("old_only"), F.count_if(~F.col("in_old")).alias("new_only"),
             F.count_if("_same").alias("same"), F.count_if("_different").alias("different"),
             F.min(F.when(F.col("_different"), F.col("date"))).alias("first_different"),
             F.max(F.when(F.col("_different"), gap)).alias("max_diff"))
    )
