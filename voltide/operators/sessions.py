"""Exchange sessions and alignment of daily factors to them.

Sessions are Monday-to-Friday dates that are not listed closures.  The session table is
bounded by the calendar (about 261 rows per covered year), never by the data, so it is the
one side that is broadcast.  A closure table states which years it covers; bounds or factor
dates outside those years raise instead of silently shrinking the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.clean import leading_date, nan_to_null
from voltide.schemas import FACTOR_COLUMNS, FACTOR_NAMES

WEEKEND = (1, 7)  # dayofweek: Sunday = 1, Saturday = 7


def coverage_bounds(closures: DataFrame) -> DataFrame:
    """One row: first and last day of the calendar years the closure table spans."""
    return closures.agg(
        F.make_date(F.min(F.year("closure_date")), F.lit(1), F.lit(1)).alias("cover_start"),
        F.make_date(F.max(F.year("closure_date")), F.lit(12), F.lit(31)).alias("cover_end"),
    )


def _as_date(value: str | dt.date | None) -> Column | None:
    if value is None:
        return None
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def is_weekday(date_col: Column) -> Column:
    return ~F.dayofweek(date_col).isin(*WEEKEND)


def trading_sessions(closures: DataFrame, start: str | dt.date | None = None,
                     end: str | dt.date | None = None) -> DataFrame:
    """Session dates in [start, end]; defaults cover the closure table's whole years.

    Bounds outside the covered years raise an error when the plan runs.
    """
    bounds = coverage_bounds(closures)
    lo = _as_date(start)
    hi = _as_date(end)
    lo = F.col("cover_start") if lo is None else lo
    hi = F.col("cover_end") if hi is None else hi
    outside = (lo < F.col("cover_start")) | (lo > F.col("cover_end")) \
        | (hi < F.col("cover_start")) | (hi > F.col("cover_end"))
    checked = bounds.select(
        F.when(outside, F.raise_error(F.lit("session bounds fall outside the closure table's years")))
        .otherwise(lo).alias("lo"),
        hi.alias("hi"),
    )
    days = checked.select(
        F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))
                  .otherwise(F.array().cast("array<date>"))).alias("date")
    )
    closed = closures.select(F.col("closure_date").alias("date")).distinct()
    return days.filter(is_weekday(F.col("date"))).join(F.broadcast(closed), "date", "left_anti")


def checked_dates(df: DataFrame, closures: DataFrame, date_col: str = "date") -> DataFrame:
    """Pass rows through, raising when a date lies outside the closure table's years.

    The bounds are scalar subqueries over the closure table, evaluated once per query.
    """
    bounds = coverage_bounds(closures)
    cover_start = bounds.select("cover_start").scalar()
    cover_end = bounds.select("cover_end").scalar()
    outside = (F.col(date_col) < cover_start) | (F.col(date_col) > cover_end)
    return df.withColumn(
        date_col,
        F.when(outside, F.raise_error(F.lit("factor date outside the session calendar's range")))
        .otherwise(F.col(date_col)),
    )


def factor_dedup(factor_rows: DataFrame) -> DataFrame:
    """Loaded factor rows: parsed dates, filled symbols, last row per (symbol, date).

    The date is the leading wall-clock day of the text (zone offsets ignored); rows whose date
    does not parse are dropped.  A missing symbol takes the first symbol of its file by row
    number, else the file name without '.csv', upper-cased.  Per (symbol, date) the row that
    comes last by (file_name, row_num) wins.
    """
    # One row per file, joined only to rows that lack a symbol.
    first = factor_rows.filter(F.col("symbol").isNotNull()).groupBy(F.col("file_name").alias("_unnamed")) \
        .agg(F.min_by("symbol", "row_num").alias("_file_symbol"))
    stem = F.upper(F.regexp_replace("file_name", r"\.csv$", ""))
    rows = (
        factor_rows.withColumn("_unnamed", F.when(F.col("symbol").isNull(), F.col("file_name")))
        .join(first, "_unnamed", "left")
        .withColumn("_date", leading_date("date"))
        .filter(F.col("_date").isNotNull())
        .withColumn("_symbol", F.coalesce("symbol", "_file_symbol", stem))
    )
    latest = F.max_by(F.struct(*[nan_to_null(c).alias(c) for c in FACTOR_NAMES]),
                      F.struct("file_name", "row_num")).alias("_row")
    return (
        rows.groupBy(F.col("_symbol").alias("symbol"), F.col("_date").alias("date"))
        .agg(latest)
        .select("symbol", "date", *[F.col("_row").getField(c).alias(c) for c in FACTOR_NAMES])
    )


def session_grid(spans: DataFrame, sessions: DataFrame) -> DataFrame:
    """(symbol, date) for every session between each symbol's first and last date.

    ``spans`` has (symbol, first, last).  The grid is an equi-join on date against the
    broadcast session table, which plans a hash join rather than a range join.
    """
    days = spans.select(
        "symbol",
        F.explode(F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))
                  .otherwise(F.array().cast("array<date>"))).alias("date"),
    )
    return days.join(F.broadcast(sessions.select("date")), "date").select("symbol", "date")


def factor_spans(factors: DataFrame) -> DataFrame:
    """Each symbol's first and last factor date, taken before non-session dates are dropped."""
    return factors.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))


def calendar_align(factors: DataFrame, sessions: DataFrame, flag_gaps: bool = False,
                   names: list[str] = FACTOR_NAMES) -> DataFrame:
    """One row per symbol and session of its own span; missing sessions get NULL factors.

    Never forward-filled.  Factor rows on non-session dates are dropped, but still bound the
    span; ``symbol`` is always filled.  With ``flag_gaps`` a boolean ``is_gap`` marks the
    inserted sessions.  ``factors`` holds at most one row per (symbol, date), and ``names`` are its factors.

    One pass, no self-join: each factor row expands to the days from its own date up to the
    day before the symbol's next factor date (a ``lead`` over the symbol's rows, whose number
    is bounded by the calendar), the days are kept where they are sessions (an equi-join on
    the broadcast session table), and only the row's own date carries its values.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    rows = factors.select("symbol", "date", *names).filter(F.col("date").isNotNull()) \
        .withColumn("_next", F.lead("date").over(by_symbol))
    last_day = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    days = rows.withColumn(
        "_day", F.explode(F.when(last_day >= F.col("date"), F.sequence(F.col("date"), last_day))
                          .otherwise(F.array(F.col("date")))))
    on_sessions = days.join(F.broadcast(sessions.select(F.col("date").alias("_day"))), "_day")
    own = F.col("_day") == F.col("date")
    aligned = on_sessions.select(
        "symbol", F.col("_day").alias("date"),
        *[F.when(own, F.col(c)).alias(c) for c in names],
        *([(~own).alias("is_gap")] if flag_gaps else []),
    )
    return aligned


def normalize_factors(factor_rows: DataFrame, closures: DataFrame, flag_gaps: bool = False) -> DataFrame:
    """Loaded factor rows de-duplicated and aligned to sessions over each symbol's span."""
    deduped = checked_dates(factor_dedup(factor_rows), closures)
    return calendar_align(deduped, trading_sessions(closures), flag_gaps)


def switched_factors(old: DataFrame, new: DataFrame, closures: DataFrame) -> DataFrame:
    """One aligned history from two factor tables; where both have a symbol's date, the new row is taken whole.

    ``source`` is new or old, by the row taken, or gap for a session that neither has.
    """
    both = old.select(*FACTOR_COLUMNS, F.lit("old").alias("source")).unionByName(new.select(*FACTOR_COLUMNS, F.lit("new").alias("source")))
    taken = both.groupBy("symbol", "date").agg(F.min_by(F.struct(*FACTOR_NAMES, "source"), "source").alias("_row")).select("symbol", "date", "_row.*")
    aligned = calendar_align(checked_dates(taken, closures), trading_sessions(closures), names=[*FACTOR_NAMES, "source"])
    return aligned.fillna("gap", ["source"])


def gap_report(factor_rows: DataFrame, closures: DataFrame) -> DataFrame:
    """Sessions that alignment inserts as gaps in each symbol's loaded history."""
    return (
        normalize_factors(factor_rows, closures, flag_gaps=True)
        .filter("is_gap")
        .select("symbol", "date")
    )


def all_factors_null() -> Column:
    """True when none of the five factors holds a value."""
    return ~F.greatest(*[F.col(c).isNotNull() for c in FACTOR_NAMES])


def factor_coverage(factor_rows: DataFrame, closures: DataFrame) -> DataFrame:
    """Per symbol of the loaded history: span, session count, filled, gaps, off-session, all-NULL."""
    deduped = checked_dates(factor_dedup(factor_rows), closures)
    sessions = trading_sessions(closures)
    aligned = calendar_align(deduped, sessions, flag_gaps=True)
    per_symbol = deduped.join(F.broadcast(sessions.withColumn("_session", F.lit(True))), "date", "left") \
        .groupBy("symbol").agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if(F.col("_session").isNull()).alias("off_session"),
        )
    per_session = aligned.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(~F.col("is_gap")).alias("filled"),
        F.count_if(all_factors_null()).alias("all_null"),
    )
    return (
        per_symbol.join(per_session, "symbol", "left")
        .select(
            "symbol", "first_date", "last_date",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("filled", F.lit(0)).cast("long").alias("filled"),
            (F.coalesce("sessions", F.lit(0)) - F.coalesce("filled", F.lit(0))).cast("long").alias("gaps"),
            F.col("off_session").cast("long"),
            F.coalesce("all_null", F.lit(0)).cast("long").alias("all_null"),
        )
    )


def unpivot_factors(aligned: DataFrame) -> DataFrame:
    """(symbol, date, factor, value) with one row per factor; NULL values are kept."""
    return aligned.unpivot(["symbol", "date"], FACTOR_NAMES, "factor", "value")


def factor_null_report(aligned: DataFrame) -> DataFrame:
    """Per symbol and factor: aligned sessions, and those holding no value."""
    return unpivot_factors(aligned).groupBy("symbol", "factor").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )


def off_session_snapshots(clean: DataFrame, closures: DataFrame) -> DataFrame:
    """Symbol-days whose snapshot date is a weekend day or a listed closure."""
    days = clean.groupBy("symbol", F.col("snapshot_date").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"))
    reasons = closures.groupBy(F.col("closure_date").alias("date")).agg(F.min("reason").alias("reason"))
    weekday_name = F.when(F.dayofweek("date") == 7, F.lit("Sat")).when(F.dayofweek("date") == 1, F.lit("Sun"))
    return (
        days.join(F.broadcast(reasons), "date", "left")
        .withColumn("weekday", F.coalesce(weekday_name, F.col("reason")))
        .filter(F.col("weekday").isNotNull())
        .select("symbol", "date", "rows", "weekday")
    )


def snapshot_coverage(chain: DataFrame, closures: DataFrame) -> DataFrame:
    """Per symbol: snapshot span, distinct days, sessions inside the span, sessions missed.

    One aggregate per symbol over its distinct snapshot days (flagged as session or not)
    feeds both the span figures and the session grid, so the chain is scanned once.
    """
    sessions = trading_sessions(closures)
    days = checked_dates(chain.select("symbol", F.col("snapshot_date").alias("date")).distinct(), closures)
    flagged = days.join(F.broadcast(sessions.withColumn("_session", F.lit(True))), "date", "left")
    spans = flagged.groupBy("symbol").agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count(F.lit(1)).alias("days"),
        F.count("_session").alias("seen"))
    in_span = session_grid(spans, sessions).groupBy("symbol").agg(F.count(F.lit(1)).alias("sessions"))
    return (
        spans.join(in_span, "symbol", "left")
        .select(
            "symbol", F.col("first").alias("first_date"), F.col("last").alias("last_date"),
            F.col("days").cast("long"),
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            (F.coalesce("sessions", F.lit(0)) - F.col("seen")).cast("long").alias("missed"),
        )
    )
