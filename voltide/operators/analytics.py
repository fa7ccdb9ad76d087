"""Analytics over the session-aligned factor table, as a downstream model would read it.

Time-series windows are partitioned by symbol and ordered by date; a symbol holds at most one
row per session, so each window partition is bounded by the calendar.  Cross-sections are
grouped by date and use partial aggregation (counts, approximate percentiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_ROWS = 20


def _trailing(rows: int = WINDOW_ROWS):
    return Window.partitionBy("symbol").orderBy("date").rowsBetween(-(rows - 1), 0)


def feature_select(aligned: DataFrame, universe: DataFrame,
                   factors: tuple[str, ...] = ("atm_iv_30d", "pcr_volume")) -> DataFrame:
    """Chosen factors of the universe's symbols by session date (gap sessions as NULL)."""
    return aligned.join(universe.select("symbol"), "symbol", "left_semi") \
        .select("symbol", "date", *factors)


def rolling_mean(aligned: DataFrame, column: str = "atm_iv_30d", rows: int = WINDOW_ROWS) -> DataFrame:
    """Mean of the non-NULL values among the current and up to rows-1 previous sessions."""
    w = _trailing(rows)
    return aligned.select(
        "symbol", "date",
        F.avg(column).over(w).alias(f"mean_{rows}"),
        F.count(column).over(w).cast("int").alias("n_obs"),
    )


def rolling_std(aligned: DataFrame, column: str = "atm_iv_30d", rows: int = WINDOW_ROWS) -> DataFrame:
    """Sample standard deviation over the same trailing window; NULL under two values."""
    return aligned.select("symbol", "date", F.stddev_samp(column).over(_trailing(rows)).alias(f"std_{rows}"))


def factor_zscore(aligned: DataFrame, column: str = "atm_iv_30d", rows: int = WINDOW_ROWS) -> DataFrame:
    """(value - trailing mean) / trailing sample std, NULL on a NULL value or a zero std."""
    w = _trailing(rows)
    mean = F.avg(column).over(w)
    std = F.stddev_samp(column).over(w)
    return aligned.select(
        "symbol", "date",
        F.when(F.col(column).isNotNull(), F.try_divide(F.col(column) - mean, std)).alias("z"),
    )


def factor_change(aligned: DataFrame) -> DataFrame:
    """Session-over-session change of ATM IV and total open interest (gaps not skipped)."""
    prev = Window.partitionBy("symbol").orderBy("date")
    return aligned.select(
        "symbol", "date",
        (F.col("atm_iv_30d") - F.lag("atm_iv_30d").over(prev)).alias("iv_change"),
        (F.col("total_oi") - F.lag("total_oi").over(prev)).alias("oi_change"),
    )


def factor_ratio(aligned: DataFrame) -> DataFrame:
    """pcr_volume / pcr_oi per symbol and session; NULL on a NULL side or a zero divisor."""
    return aligned.select("symbol", "date", F.try_divide("pcr_volume", "pcr_oi").alias("ratio"))


def model_features(rows: DataFrame, window: int = WINDOW_ROWS) -> DataFrame:
    """A model's factor requests: three stored factors, the moving average of one, the ratio of two."""
    return rows.select("symbol", "date", "atm_iv_30d", "pcr_volume", "pcr_oi",
                       F.avg("atm_iv_30d").over(_trailing(window)).alias(f"atm_iv_mean_{window}"),
                       F.try_divide("pcr_volume", "pcr_oi").alias("pcr_ratio"))


def cross_sectional_rank(aligned: DataFrame, column: str = "atm_iv_30d") -> DataFrame:
    """Per date, rank of each symbol's value, highest first; ties share a rank."""
    valued = aligned.filter(F.col(column).isNotNull()).select("symbol", "date", column)
    by_date = Window.partitionBy("date")
    return valued.select(
        "symbol", "date",
        F.rank().over(by_date.orderBy(F.col(column).desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_date).cast("int").alias("n"),
    )


def factor_percentiles(aligned: DataFrame, column: str = "atm_iv_30d",
                       accuracy: int = 10000) -> DataFrame:
    """Per date, approximate 10th, 50th and 90th percentiles across symbols (a mergeable sketch).

    With accuracy 10000 the rank error is at most n / 10000, so small cross-sections are exact.
    """
    q = F.percentile_approx(column, [0.1, 0.5, 0.9], accuracy)
    return (
        aligned.filter(F.col(column).isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("date", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )


def volatility_premium(aligned: DataFrame, spots: DataFrame, returns: int = 20, sessions_per_year: int = 252) -> DataFrame:
    """30-day implied volatility less the realised one, per symbol and session.

    Realised volatility is the annualised sample deviation of the log returns on this row and the
    ``returns`` - 1 before it.  A return needs a spot on its session and on the one before, so gaps are
    never bridged.  ``spots`` has one row (symbol, date, spot) per day.
    """
    in_order = Window.partitionBy("symbol").orderBy("date")
    last = in_order.rowsBetween(1 - returns, 0)
    before = F.lag("spot").over(in_order)
    rows = aligned.select("symbol", "date", "atm_iv_30d").join(spots.select("symbol", "date", "spot"), ["symbol", "date"], "left") \
        .withColumn("_return", F.when((F.col("spot") > 0) & (before > 0), F.log(F.col("spot") / before)))
    realized = F.when(F.count("_return").over(last) > 1, F.stddev_samp("_return").over(last) * F.sqrt(F.lit(float(sessions_per_year))))
    return rows.withColumn("_realized", realized).select(
        "symbol", "date", F.count("_return").over(last).cast("int").alias("n_returns"),
        F.round("_realized", 9).alias("realized_20"), F.round(F.col("atm_iv_30d") - F.col("_realized"), 9).alias("premium"))
