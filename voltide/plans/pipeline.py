"""Whole jobs: collect, derive, normalize, export, backfill, and the scheduled daily run.

Each job is a chain of DataFrame transformations that ends in a write of a stored table; the
returned DataFrame reads that table back, so downstream work starts from stored data rather
than recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators.chain import chain_upsert
from voltide.operators.factors import derive_factors
from voltide.operators.ingest import chain_conform, collect_status, status_counts, symbol_universe
from voltide.operators.sessions import calendar_align, checked_dates, normalize_factors, trading_sessions
from voltide.operators.features import EXPORT_MODES
from voltide.plans.export import ExportResult, export_dataset
from voltide.plans.store import (
    ALIGNED_STORED,
    months_of,
    read_aligned_table,
    read_chain_days,
    read_chain_history,
    read_factor_months,
    read_factor_table,
    read_partitions,
    replace_factor_days,
    replace_partitions,
    symbol_bucket,
    write_aligned_table,
    write_chain_history,
    write_factor_table,
)
from voltide.schemas import FACTOR_NAMES, RAW_CHAIN, RAW_COLUMNS
from voltide.session import files_under, path_exists, stored as written
from voltide.sources.collect import Fetch, collect_snapshot
from voltide.sources.legacy import read_raw_files


@dataclass
class CollectResult:
    history: DataFrame   # merged raw chain history
    status: DataFrame    # one row per fetch: fetch_id, run_id, symbol, status, rows
    counts: DataFrame    # per run: success, failed, skipped
    touched_dates: list  # snapshot days the run added rows to
    touched_days: DataFrame  # (symbol, snapshot_date) keys the run added rows to


def next_ingest_seq(history: DataFrame) -> int:
    """First arrival number after everything in ``history`` (one scalar aggregate)."""
    top = history.agg(F.max("ingest_seq")).first()[0]
    return 1 if top is None else int(top) + 1


# Beside the day partitions of a stored history, the largest arrival number it holds; Spark's
# partition discovery skips folders whose names start with '_'.
LAST_SEQ = "_last_ingest_seq"


def record_last_seq(spark: SparkSession, history_path: str, last_seq: int) -> None:
    """Note the largest arrival number that a stored history holds."""
    spark.createDataFrame([(int(last_seq),)], "last_seq long").coalesce(1) \
        .write.mode("overwrite").parquet(f"{history_path}/{LAST_SEQ}")


def next_stored_seq(spark: SparkSession, history_path: str) -> int:
    """First arrival number after a stored history, from its one-row record.

    Collection runs keep the record, so a run does not scan the arrival numbers of the whole
    history; a history without one is scanned once.  A run that failed after merging but
    before recording is numbered the same when re-run, so its rows collapse as copies.
    """
    if path_exists(spark, f"{history_path}/{LAST_SEQ}"):
        top = spark.read.schema("last_seq long").parquet(f"{history_path}/{LAST_SEQ}").first()
        if top is not None:
            return int(top[0]) + 1
    return next_ingest_seq(read_chain_history(spark, history_path))


def usable_attempts(universe_lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Fetch attempts a collection run merges: no error, upper-cased symbol in the universe."""
    universe = symbol_universe(universe_lines)
    return attempts.filter(F.col("error_text").isNull()).join(
        universe, F.upper(attempts["symbol"]) == universe["symbol"], "left_semi")


def store_history(history: DataFrame, path: str) -> DataFrame:
    """Write a raw chain, cleaned by keep-last, as a stored history partitioned by day."""
    spark = history.sparkSession
    write_chain_history(history, path)
    record_last_seq(spark, path, next_ingest_seq(read_chain_history(spark, path)) - 1)
    return read_chain_history(spark, path)


def import_folder(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Take over a folder of per-symbol chain CSV files as a stored history at ``path``.

    A folder without CSV files gives a warning and no rows, and nothing is written.
    """
    if not files_under(spark, folder, ".csv"):
        warnings.warn(f"no CSV files in {folder}", stacklevel=2)
        return spark.createDataFrame([], RAW_CHAIN)
    # Dealing rows out in ranges reads them twice, so the files are read once before.
    return store_history(written(read_raw_files(spark, folder), "imported-rows"), path)


def merge_arrivals(arrivals: DataFrame, history_path: str) -> tuple[list, DataFrame]:
    """Merge numbered raw chain rows into a stored history.

    Returns the calendar days touched and the (symbol, snapshot_date) keys that got rows.

    Only the day partitions the arrivals touch are read and rewritten, by keep-last over their
    stored rows plus the arrivals, so a collection run costs its own days, not the history.
    """
    spark = arrivals.sparkSession
    fresh = arrivals.select(*RAW_COLUMNS).checkpoint(eager=True)
    # One value per calendar day the arrivals touch: bounded by the calendar.
    touched_days = fresh.select("symbol", "snapshot_date").distinct().checkpoint(eager=True)
    dates = sorted(r[0] for r in touched_days.select("snapshot_date").distinct().collect() if r[0] is not None)
    if dates:
        stored = read_chain_days(spark, history_path, dates)
        merged = chain_upsert(stored.unionByName(fresh))
        replace_partitions(merged, history_path, RAW_CHAIN, "snapshot_date",
                           [d.isoformat() for d in dates], ["symbol", "ingest_seq"])
        top = fresh.agg(F.max("ingest_seq")).first()[0]
        if top is not None:
            record_last_seq(spark, history_path, max(int(top), next_stored_seq(spark, history_path) - 1))
    return dates, touched_days


def snapshot_collect(universe_lines: DataFrame, attempts: DataFrame, vendor_rows: DataFrame,
                     history_path: str) -> CollectResult:
    """Conform the landed fetches of the universe's symbols and merge them into the history.

    ``history_path`` holds the stored history (see ``store_history``).  Failed or empty
    fetches only affect their own symbol; attempts outside the universe are ignored.  New rows
    are numbered after every stored arrival, in (requested_at, fetch_id, row_pos) order, and
    keep-last per contract key decides what the history holds.
    """
    spark = attempts.sparkSession
    status = collect_status(attempts, vendor_rows)
    usable = usable_attempts(universe_lines, attempts)
    conformed = chain_conform(vendor_rows, usable, next_stored_seq(spark, history_path))
    dates, touched_days = merge_arrivals(conformed, history_path)
    return CollectResult(history=read_chain_history(spark, history_path), status=status,
                         counts=status_counts(status), touched_dates=dates, touched_days=touched_days)


def derive_and_store(history: DataFrame, factors_path: str) -> DataFrame:
    """Derive daily factors over all stored history and write the daily factor table.

    Dealing them out in ranges reads them twice, so they are stored once before.
    """
    write_factor_table(written(derive_factors(history), "derived-factors"), factors_path)
    return read_factor_table(history.sparkSession, factors_path)


def normalize_and_store(factor_rows: DataFrame, closures: DataFrame, aligned_path: str) -> DataFrame:
    """Align loaded factor rows to sessions and write the aligned table (date order per symbol)."""
    write_aligned_table(normalize_factors(factor_rows, closures), aligned_path)
    return read_aligned_table(factor_rows.sparkSession, aligned_path)


def align_to_sessions(factors: DataFrame, closures: DataFrame, names: list[str] = FACTOR_NAMES) -> DataFrame:
    """Daily factors aligned to exchange sessions over each symbol's span."""
    return calendar_align(checked_dates(factors, closures), trading_sessions(closures), names=names)


def backfill_days(history: DataFrame, factors_path: str, days: list[dt.date]) -> DataFrame:
    """Recompute the factors of some snapshot days from every row that ``history`` has of them.

    Exactly the rows of those days in the stored factor table are replaced; a symbol-day that now
    yields no row loses its stored one.  Re-running gives the same table.  Returns the recomputed rows.
    """
    spark = history.sparkSession
    fresh = derive_factors(history.filter(F.col("snapshot_date").isin(days))).checkpoint(eager=True)
    stored = read_factor_months(spark, factors_path, months_of(days))
    replaced = stored.filter(F.col("date").isin(days)).select("symbol", "date").unionByName(fresh.select("symbol", "date"))
    replace_factor_days(spark, factors_path, fresh, replaced, days)
    return fresh


def factor_backfill(history: DataFrame, factors_path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Recompute and replace the factors of all days from ``start`` to ``end``."""
    return backfill_days(history, factors_path, [start + dt.timedelta(days=i) for i in range((end - start).days + 1)])


@dataclass
class DailyRunResult:
    aligned: DataFrame
    collect: CollectResult
    export: ExportResult | None


def refresh_factor_days(history: DataFrame, touched_days: DataFrame, dates: list, factors_path: str) -> None:
    """Re-derive the touched (symbol, snapshot_date) keys from ``history`` into the factor table."""
    rows = history.filter(F.col("snapshot_date").isin(dates)).join(
        touched_days, ["symbol", "snapshot_date"], "left_semi")
    keys = touched_days.select("symbol", F.col("snapshot_date").alias("date"))
    replace_factor_days(history.sparkSession, factors_path, derive_factors(rows), keys, dates)


def realign_symbols(spark: SparkSession, touched_symbols: DataFrame, factors_path: str, aligned_path: str,
                    closures: DataFrame) -> None:
    """Rebuild the aligned rows of the touched symbols from the daily factor table."""
    tagged = touched_symbols.withColumn("bucket", symbol_bucket())
    # At most one value per symbol bucket: a fixed, small bound.
    buckets = sorted({r[0] for r in tagged.select("bucket").distinct().collect()})
    daily = read_factor_table(spark, factors_path).join(touched_symbols, "symbol", "left_semi")
    fresh = align_to_sessions(daily, closures)
    kept = read_partitions(spark, aligned_path, ALIGNED_STORED, "bucket", [str(b) for b in buckets]) \
        .drop("bucket").join(touched_symbols, "symbol", "left_anti")
    content = kept.unionByName(fresh.select(*kept.columns)).withColumn("bucket", symbol_bucket())
    replace_partitions(content, aligned_path, ALIGNED_STORED, "bucket", [str(b) for b in buckets],
                       ["symbol", "date"])


def daily_run(spark: SparkSession, universe_lines: DataFrame, attempts: DataFrame,
              vendor_rows: DataFrame, closures: DataFrame, work: str,
              export_root: str | None = None, existing_manifests: DataFrame | None = None,
              mode: str = "overlay") -> DailyRunResult:
    """Collect, bring the factors of all history up to date, align to sessions, optionally export.

    Stored tables live under ``work``: ``raw`` (the history, which must exist; see
    ``store_history``), ``derived`` and ``normalized``.  On the first run the factors of the
    whole history are derived; later runs re-derive only the symbol-days the collection
    touched and re-align only their symbols, which gives the same tables as a full recompute.
    Failed fetches do not stop later stages.

    The last arrival number whose factors are aligned is recorded when a run ends.  A run that
    finds an older one, because an earlier run stopped halfway, also takes the symbol-days that
    arrived since; a run that finds none derives everything.
    """
    raw, derived, normalized = f"{work}/raw", f"{work}/derived", f"{work}/normalized"
    record = f"{work}/aligned_through"
    done = spark.read.parquet(record).first()[0] if path_exists(spark, f"{record}/_SUCCESS") else None
    before = next_stored_seq(spark, raw) - 1
    collected = snapshot_collect(universe_lines, attempts, vendor_rows, raw)
    history, dates, touched_days = collected.history, collected.touched_dates, collected.touched_days
    if done is not None and done < before:
        touched_days = history.filter(F.col("ingest_seq") > done).select("symbol", "snapshot_date").distinct() \
            .union(touched_days).distinct().checkpoint(eager=True)
        # One value per calendar day.
        dates = sorted(r[0] for r in touched_days.select("snapshot_date").distinct().collect() if r[0] is not None)
    if done is None:
        derive_and_store(history, derived)
        write_aligned_table(align_to_sessions(read_factor_table(spark, derived), closures), normalized)
    elif dates:
        refresh_factor_days(history, touched_days, dates, derived)
        realign_symbols(spark, touched_days.select("symbol").distinct(), derived, normalized, closures)
    spark.createDataFrame([(next_stored_seq(spark, raw) - 1,)], "seq long").coalesce(1).write.mode("overwrite").parquet(record)
    aligned = read_aligned_table(spark, normalized)
    exported = None
    if export_root is not None:
        exported = export_dataset(aligned, export_root, mode, existing_manifests)
    return DailyRunResult(aligned=aligned, collect=collected, export=exported)


def symbols_to_dataset(symbols: DataFrame, fetch: Fetch, run_id: int, closures: DataFrame, work: str,
                       export_root: str | None = None, mode: str = "overlay", existing_manifests: DataFrame | None = None,
                       partitions: int = 1, pause_seconds: float = 1.0) -> DailyRunResult:
    """From a list of symbols to an exported dataset: fetch each one once, then do a daily run.

    ``work`` holds the stored tables as in ``daily_run``; the answers are landed there too, and the
    counts of successful, failed and skipped symbols are written to ``status_counts``.
    ``fetch``, ``partitions`` and ``pause_seconds`` are those of ``collect_snapshot``.
    Without ``export_root`` nothing is exported.
    """
    if mode not in EXPORT_MODES:
        raise ValueError(f"export mode must be one of {EXPORT_MODES}, not {mode!r}")
    attempts, rows = collect_snapshot(symbols, fetch, run_id, f"{work}/landed/run-{run_id}", partitions, pause_seconds)
    result = daily_run(symbols.sparkSession, symbols.select(F.col("symbol").alias("line")), attempts, rows, closures, work,
                       export_root, existing_manifests, mode)
    result.collect.counts.write.mode("overwrite").parquet(f"{work}/status_counts")
    return result
