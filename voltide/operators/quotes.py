"""Prices known at the time: each chain row with the latest quote before it, and factors at those prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.clean import quoted_spot
from voltide.functions.ordering import dealt
from voltide.operators.factors import FACTOR_INPUT_COLUMNS, Factor, factors_from_chain


def with_latest(rows: DataFrame, values: DataFrame, key: str, at: str, since: str, name: str, times: DataFrame | None = None) -> DataFrame:
    """Every row with the latest of ``values`` for its key at or before its own time.

    ``values`` has the column ``key``, times ``since``, and at most one row for both; the struct ``name`` that is
    added holds its other columns, and is NULL where nothing is known yet or key or time are NULL.

    Work is split by key and calendar day.  For each of those days, the latest value of the days before is
    carried over first: that takes one row per key and day.  Then one sort of the day's values and rows gives the
    answers.  So a key with very many rows is spread over its days, and no row is compared with all values.

    Where ``rows`` take long to work out, ``times`` may be a table that has their keys and times, or more, under the same names:
    the days are then read from there.
    """
    day = F.to_date(at).alias("_day")
    known = values.filter(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        key, F.col(since).alias(at), F.to_date(since).alias("_day"), F.struct(*[c for c in values.columns if c != key]).alias("_value"))
    days = (rows if times is None else times).select(key, day).distinct().unionByName(
        known.groupBy(key, "_day").agg(F.max_by("_value", at).alias("_value")), allowMissingColumns=True)
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        days.groupBy(key, "_day").agg(F.any_value("_value", True).alias("_value"))
        .select(key, "_day", F.last("_value", True).over(earlier).alias("_value"))
        .filter(F.col("_value").isNotNull())
    )
    # At equal times values come before rows; what is carried over has no time and comes first.
    both = rows.select("*", day, F.lit(2).alias("_order")).unionByName(known.withColumn("_order", F.lit(1)), allowMissingColumns=True) \
        .unionByName(carried.withColumn("_order", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_day").orderBy(at, "_order").rowsBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn(name, F.when(F.col("_day").isNotNull(), F.last("_value", True).over(so_far)))
        .filter(F.col("_order") == 2)
        .select(*rows.columns, name)
    )


def spot_quotes(chain: DataFrame, attempts: DataFrame) -> DataFrame:
    """All known spot quotes (symbol, quote_ts, price): those stored with chain rows and those of fetch attempts.

    Only finite prices above 0 count, and the highest of several at one time.
    """
    stored = chain.select("symbol", F.col("snapshot_ts").alias("quote_ts"), F.col("spot_price").alias("price"))
    fetched = attempts.select(F.upper("symbol").alias("symbol"), F.col("requested_at").alias("quote_ts"),
                              quoted_spot("quote_json", "symbol").alias("price"))
    usable = (F.col("price") > 0) & (F.col("price") < float("inf"))  # NaN is above infinity
    return stored.unionByName(fetched).filter(usable).groupBy("symbol", "quote_ts").agg(F.max("price").alias("price"))


def priced_chain(clean: DataFrame, quotes: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """The clean chain with the latest quote at each row's time as ``spot_price``, and the quote's time as ``quote_ts``.

    ``quotes`` has (symbol, quote_ts, price), from any source.  ``times`` may be the chain before it was cleaned; see ``with_latest``.
    """
    found = with_latest(clean, quotes, "symbol", "snapshot_ts", "quote_ts", "_quote", times)
    return found.withColumns({"spot_price": F.col("_quote.price"), "quote_ts": F.col("_quote.quote_ts")}).drop("_quote")


#: The quote behind a day's factors: that of its first row.
QUOTE_USED = (
    Factor("spot_price", "spot"),
    Factor("quote_ts", "day_quote.ts",
           strike={"first_quote": "min_by(quote_ts, seq)"},
           expiry={"expiry_quote": "min(struct(first_seq as seq, first_quote as ts))"},
           day={"day_quote": "min(expiry_quote)"}),
)


def factors_at_quotes(priced: DataFrame) -> DataFrame:
    """Daily factors of a priced chain, with the quote they use.

    A day without any earlier quote stays, with all of these missing.  Rows are dealt out once, by symbol and day, for all of it.
    """
    read = [*FACTOR_INPUT_COLUMNS, "quote_ts"]
    days = dealt(priced.select(*read), priced.count(), "symbol", "snapshot_date")
    return factors_from_chain(days, own=QUOTE_USED, keep_unpriced=True)
