"""Quality and history reports over the stored raw chain.

All of them are partial (map-side) aggregations keyed by symbol-day, contract or symbol;
the only windows run over per-day aggregates or over one contract's days, both bounded by
the calendar rather than by the number of stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.clean import legacy_file_key
from voltide.operators.chain import CONTRACT_KEY, clean_nan, dealt_by_contract, has_contract_id

DAY = ["symbol", "date"]


def _day(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("snapshot_date", "date")


def chain_profile(clean: DataFrame) -> DataFrame:
    """Per symbol-day of the clean chain: rows, live rows, live expiries, calls, puts, IV gaps."""
    live = F.datediff("expiry", "date") > 0
    return _day(clean).groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(live).alias("live"),
        F.count_distinct(F.when(live, F.col("expiry"))).alias("expiries"),
        F.count_if(F.col("option_type") == "C").alias("calls"),
        F.count_if(F.col("option_type") == "P").alias("puts"),
        F.count_if(F.coalesce(F.col("implied_volatility") <= 0, F.lit(True))).alias("no_iv"),
        F.min_by("spot_price", "ingest_seq").isNull().alias("first_spot_null"),
    )


def missing_spot_days(clean: DataFrame) -> DataFrame:
    """Symbol-days whose earliest-arrived row lacks a spot, and whether a later row has one."""
    return (
        _day(clean).groupBy(*DAY).agg(
            F.min_by("spot_price", "ingest_seq").isNull().alias("_first_null"),
            (F.count("spot_price") > 0).alias("later_spot"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter("_first_null")
        .select("symbol", "date", "later_spot", "rows")
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per symbol-day: stored rows, kept rows, exact copies and superseded versions.

    Rows are dealt out by contract and sorted once.  The first row of a (day, contract key) stands for the one
    that keep-last keeps, and a row whose ingest_seq differs from the one before it is an arrival of its own
    (copies share their ingest_seq, so they never span two keys).
    """
    keys = clean_nan(raw.select("symbol", "snapshot_date", "ingest_seq", "contract_symbol", "expiry",
                                "strike", "option_type"))
    keyed = dealt_by_contract(keys, ["symbol", "snapshot_date", "ingest_seq"])
    versions = Window.partitionBy(*CONTRACT_KEY).orderBy("ingest_seq")
    tagged = _day(keyed.withColumns({
        "_first": F.row_number().over(versions) == 1,
        "_arrival": F.col("ingest_seq").isNotNull() & ~F.col("ingest_seq").eqNullSafe(F.lag("ingest_seq").over(versions)),
    }))
    per_day = tagged.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("_arrival").alias("_distinct_seq"),
        F.count_if("_first").alias("kept_rows"),
    )
    return per_day.select(
        "symbol", "date", "raw_rows", "kept_rows",
        (F.col("raw_rows") - F.col("_distinct_seq")).alias("exact_copies"),
        (F.col("_distinct_seq") - F.col("kept_rows")).alias("superseded"),
    )


def _first_later_arrivals(days: DataFrame) -> DataFrame:
    """The smallest arrival number on the symbol's later days, from days (symbol, date, _day_min)."""
    later = Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("_later_min", F.min("_day_min").over(later)) \
        .filter(F.col("_later_min").isNotNull()).select("symbol", "date", "_later_min")


def with_lateness(raw: DataFrame) -> DataFrame:
    """``raw`` with a column ``late``: whether a row of a later day of its symbol arrived before it."""
    days = _day(raw).groupBy(*DAY).agg(F.min("ingest_seq").alias("_day_min"))
    first = _first_later_arrivals(days).withColumnRenamed("date", "snapshot_date")
    return raw.join(first, ["symbol", "snapshot_date"], "left") \
        .select(*raw.columns, F.coalesce(F.col("ingest_seq") > F.col("_later_min"), F.lit(False)).alias("late"))


def late_arrival_days(raw: DataFrame) -> DataFrame:
    """Symbol-days that received rows after a later day of the same symbol had arrived.

    A row r is late when some row of the same symbol on a later snapshot date has a smaller
    ingest_seq.  Rows are first counted per (symbol, day, ingest_seq), which collapses copies
    map-side.  The per-day minimum's suffix minimum over the symbol's days (one row per day)
    gives each day its threshold, joined back on the day; a hot day can be split by adaptive
    skew-join handling because the threshold side has one row per day.
    """
    arrivals = _day(raw).groupBy(*DAY, "ingest_seq").agg(F.count(F.lit(1)).alias("_copies"))
    days = arrivals.groupBy(*DAY).agg(F.min("ingest_seq").alias("_day_min"))
    thresholds = _first_later_arrivals(days)
    return (
        arrivals.join(thresholds, DAY)
        .filter(F.col("ingest_seq") > F.col("_later_min"))
        .groupBy(*DAY)
        .agg(F.sum("_copies").alias("late_rows"), F.min("ingest_seq").alias("first_late_seq"))
    )


def contract_history(clean: DataFrame) -> DataFrame:
    """Lifetime of each listed contract: first/last day, days seen, state on the last day."""
    last = F.max_by(F.struct("open_interest", "expiry", "strike", "option_type"), "snapshot_date")
    return (
        clean.filter(has_contract_id())
        .groupBy("symbol", "contract_symbol")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count_distinct("snapshot_date").alias("days"),
            last.alias("_last"),
        )
        .select("symbol", "contract_symbol", "first_date", "last_date", "days",
                F.col("_last.open_interest").alias("last_open_interest"),
                F.col("_last.expiry").alias("expiry"), F.col("_last.strike").alias("strike"),
                F.col("_last.option_type").alias("option_type"))
    )


def open_interest_change(clean: DataFrame) -> DataFrame:
    """Change in each contract's open interest since its previous snapshot day."""
    contract = Window.partitionBy("symbol", "contract_symbol").orderBy("snapshot_date")
    return (
        clean.filter(has_contract_id())
        .select("symbol", "contract_symbol", "snapshot_date", "open_interest")
        .withColumn("prev_date", F.lag("snapshot_date").over(contract))
        .withColumn("_prev_oi", F.lag("open_interest").over(contract))
        .select("symbol", "contract_symbol", F.col("snapshot_date").alias("date"), "prev_date",
                (F.col("open_interest") - F.col("_prev_oi")).alias("oi_change"))
    )


def approx_distinct_contracts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct contract ids per symbol over the whole history."""
    return (
        raw.filter(has_contract_id())
        .groupBy("symbol")
        .agg(F.approx_count_distinct("contract_symbol", rsd).cast("long").alias("contracts"))
    )


def file_key_collisions(raw: DataFrame) -> DataFrame:
    """Distinct symbols that would share one stage file under the legacy file-name rule."""
    symbols = raw.select("symbol").distinct().withColumn("file_key", legacy_file_key("symbol"))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("file_key"))
    return symbols.withColumn("n_symbols", sharing).filter(F.col("n_symbols") > 1) \
        .select("symbol", "file_key", "n_symbols")


def stale_quotes(clean: DataFrame) -> DataFrame:
    """Per symbol-day, how many contracts repeat the bid and ask of the symbol's previous snapshot day.

    Only contracts quoted on both days are compared; a symbol's first day has no row.
    """
    quotes = (
        clean.filter("contract_symbol <> '' and bid is not null and ask is not null")
        .groupBy("symbol", F.col("snapshot_date").alias("date"), "contract_symbol")
        .agg(F.max_by(F.struct("bid", "ask"), "ingest_seq").alias("quote"))
    )
    days = quotes.select("symbol", "date").distinct() \
        .withColumn("prev_date", F.lag("date").over(Window.partitionBy("symbol").orderBy("date")))
    by_contract = Window.partitionBy("symbol", "contract_symbol").orderBy("date")
    compared = F.col("last_date") == F.col("prev_date")
    return (
        quotes.withColumn("last_date", F.lag("date").over(by_contract)).withColumn("last_quote", F.lag("quote").over(by_contract))
        .join(days.filter(F.col("prev_date").isNotNull()), ["symbol", "date"])
        .groupBy("symbol", "date", "prev_date")
        .agg(F.count_if(compared).alias("compared"), F.count_if(compared & (F.col("quote") == F.col("last_quote"))).alias("unchanged"))
        .withColumn("stale_share", F.when(F.col("compared") > 0, F.col("unchanged") / F.col("compared")))
    )
