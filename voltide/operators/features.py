"""Feature-store layout: per (symbol, factor) float32 vectors and the two manifests.

A dataset holds ``features/<lower-case symbol>/<factor>.day.bin`` (little-endian float32, no
header), ``calendars/day.txt`` (one YYYY-MM-DD per line) and ``instruments/all.txt``
(``SYMBOL<TAB>start<TAB>end`` per line).  A vector has one value per session of its symbol's
span, so its length is bounded by the calendar, not by the data volume; the manifests hold
one line per date and per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.floatbytes import float32_bytes, float32_values
from voltide.functions.ordering import number_rows
from voltide.operators.sessions import unpivot_factors

CALENDAR_PATH = "calendars/day.txt"
INSTRUMENTS_PATH = "instruments/all.txt"
EXPORT_MODES = ("create", "overlay")



def float_nan() -> Column:
    return F.lit(float("nan")).cast("float")


def feature_path(symbol: Column, factor: Column) -> Column:
    return F.concat(F.lit("features/"), F.lower(symbol), F.lit("/"), factor, F.lit(".day.bin"))


def feature_series(aligned: DataFrame) -> DataFrame:
    """One float32 vector per (upper-cased symbol, factor) in date order, NULL as NaN."""
    cells = unpivot_factors(aligned).select(
        F.upper("symbol").alias("symbol"), "factor", "date",
        F.col("value").cast("float").alias("value"))
    return (
        cells.groupBy("symbol", "factor")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sort_array(F.collect_list(F.struct("date", "value"))).alias("_cells"),
        )
        .select("symbol", "factor", "start_date", "end_date",
                F.transform("_cells", lambda c: F.coalesce(c.getField("value"), float_nan())).alias("values"))
    )


def feature_bins(series: DataFrame) -> DataFrame:
    """Each vector's file path and bytes (``content``), with the bytes as lower-case hex."""
    return series.select(
        "symbol", "factor", "start_date",
        feature_path(F.col("symbol"), F.col("factor")).alias("path"),
        float32_bytes("values").alias("content"),
    ).withColumn("content_hex", F.lower(F.hex("content")))


def export_path_check(aligned: DataFrame) -> DataFrame:
    """Symbols whose feature directory would be unsafe: separators, dot names, collisions."""
    symbols = aligned.select(F.upper("symbol").alias("symbol")).distinct() \
        .withColumn("dir", F.lower("symbol"))
    same_dir = symbols.groupBy("dir").agg(F.count(F.lit(1)).alias("_n"))
    problem = (
        F.when(F.col("dir").contains("/") | F.col("dir").contains("\\"), F.lit("separator"))
        .when(F.col("dir").isin(".", "..", ""), F.lit("dots"))
        .when(F.col("_n") > 1, F.lit("collision"))
    )
    return symbols.join(same_dir, "dir").select("symbol", "dir", problem.alias("problem")) \
        .filter(F.col("problem").isNotNull())


def without_flagged(aligned: DataFrame, flagged: DataFrame) -> DataFrame:
    """Aligned rows of symbols that export can write safely."""
    bad = flagged.select(F.col("symbol").alias("_bad"))
    return aligned.join(bad, F.upper(aligned["symbol"]) == bad["_bad"], "left_anti")


def instrument_spans(aligned: DataFrame) -> DataFrame:
    """First and last date per upper-cased symbol, gap rows included."""
    return aligned.groupBy(F.upper("symbol").alias("symbol")).agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"))


def manifest_text(lines: DataFrame, manifest: str) -> DataFrame:
    """Lines of one manifest, in file order: (line_id, line)."""
    return lines.filter(F.col("manifest") == manifest).select("line_id", "line")


def instrument_manifest_read(lines: DataFrame) -> DataFrame:
    """Existing instrument lines as spans; under three TAB fields dropped, later line wins."""
    fields = F.split("line", "\t")
    return (
        manifest_text(lines, "instruments")
        .withColumn("_f", fields)
        .filter(F.size("_f") >= 3)
        .groupBy(F.col("_f").getItem(0).alias("symbol"))
        .agg(F.max_by(F.struct(F.col("_f").getItem(1).alias("start_text"),
                               F.col("_f").getItem(2).alias("end_text"),
                               F.col("line_id")), "line_id").alias("_last"))
        .select("symbol", "_last.start_text", "_last.end_text", "_last.line_id")
    )


def _positions(df: DataFrame, order: str) -> DataFrame:
    """1-based position in ascending ``order``, numbered without a single-task window."""
    return number_rows(df, [order], "position", start=1)


def calendar_union(aligned: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Dataset calendar lines: the input's dates as YYYY-MM-DD plus existing calendar text."""
    lines = aligned.select(F.date_format("date", "yyyy-MM-dd").alias("line"))
    if existing is not None:
        lines = lines.unionByName(manifest_text(existing, "calendar").select("line"))
    return _positions(lines.distinct(), "line").select("position", "line")


def instrument_merge(spans: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Instrument lines: existing spans widened by the new ones (compared as text), sorted."""
    new = spans.select("symbol",
                       F.date_format("start_date", "yyyy-MM-dd").alias("_ns"),
                       F.date_format("end_date", "yyyy-MM-dd").alias("_ne"))
    if existing is None:
        merged = new.select("symbol", F.col("_ns").alias("start"), F.col("_ne").alias("end"))
    else:
        old = instrument_manifest_read(existing).select(
            "symbol", F.col("start_text").alias("_os"), F.col("end_text").alias("_oe"))
        merged = old.join(new, "symbol", "full_outer").select(
            "symbol",
            F.least("_os", "_ns").alias("start"),
            F.greatest("_oe", "_ne").alias("end"),
        )
    merged = merged.withColumn("line", F.concat_ws("\t", "symbol", "start", "end"))
    return _positions(merged, "symbol").select("position", "symbol", "start", "end", "line")


def manifest_file(lines: DataFrame, path: str) -> DataFrame:
    """One (path, content) row: the lines in position order, newline-terminated.

    A manifest is one file by definition; its size is one line per calendar date or per
    symbol, so building it in one aggregate is bounded.
    """
    ordered = F.sort_array(F.collect_list(F.struct("position", "line")))
    body = F.concat(F.concat_ws("\n", F.transform(ordered, lambda x: x.getField("line"))), F.lit("\n"))
    return lines.agg(body.alias("_text")).select(
        F.lit(path).alias("path"), F.encode("_text", "UTF-8").alias("content"))


def session_index(sessions: DataFrame) -> DataFrame:
    """Sessions numbered 0, 1, ... in date order (a calendar-sized table)."""
    return sessions.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("idx"))


def feature_readback(files: DataFrame, index: DataFrame, sessions: DataFrame) -> DataFrame:
    """Decode feature files back into (symbol, factor, date, value).

    ``files`` has (path, content); ``index`` has (path, symbol, factor, start_date).  The
    i-th value belongs to the i-th session on or after start_date; NaN reads back as NULL.
    """
    numbered = F.broadcast(session_index(sessions))
    vectors = files.join(index, "path").select(
        "symbol", "factor", "start_date", F.posexplode(float32_values("content")).alias("pos", "v"))
    starts = numbered.select(F.col("date").alias("start_date"), F.col("idx").alias("_base"))
    return (
        vectors.join(starts, "start_date")
        .withColumn("idx", F.col("_base") + F.col("pos"))
        .join(numbered, "idx")
        .select("symbol", "factor", "date",
                F.when(~F.isnan("v"), F.col("v").cast("double")).alias("value"))
    )
