"""Build the stored tables by replaying stored arrivals through the streaming jobs.

A replay lands a table's rows in a fresh landing folder, in slices, and lets the streaming job catch
up after each one from its checkpoint.  So the job runs as it does day by day, with stops and restarts
between deliveries.  One slice is delivered twice, as happens when a landing file is sent again.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.functions.ordering import TASK_ROWS, number_rows
from voltide.operators.reports import with_lateness
from voltide.session import stored, work_dir
from voltide.sources import tables
from voltide.streaming.backfill import FactorBackfill
from voltide.streaming.landing import LandingUpsert, read_vendor_arrivals
from voltide.streaming.outages import OutageWatch
from voltide.streaming.silences import SilenceWatch
from voltide.streaming.status import StatusCounts, read_attempt_arrivals, read_vendor_row_arrivals
from voltide.streaming.upkeep import FactorUpkeep, exported_files, read_chain_arrivals

SLICES = 4


def _land(df: DataFrame, landing: str) -> None:
    """Append arrival files to a landing folder, written in parallel."""
    df.write.mode("append").parquet(landing)


def _slices_by_rank(df: DataFrame, order: list[str], n: int = SLICES) -> list[DataFrame]:
    """``df`` cut into ``n`` consecutive slices of its arrival order."""
    total = df.count()
    numbered = number_rows(df, order, "_arrival", partitions=max(SLICES, math.ceil(total / TASK_ROWS)))
    bounds = [round(total * i / n) for i in range(n + 1)]
    return [numbered.filter((F.col("_arrival") > lo) & (F.col("_arrival") <= hi)).drop("_arrival")
            for lo, hi in zip(bounds, bounds[1:])]


def _drain(start, *args) -> None:
    query = start(*args)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _chain_upkeep(spark: SparkSession, folder: str, export: bool) -> tuple[FactorUpkeep, str | None]:
    work = work_dir(spark, "chain-stream")
    landing = os.path.join(work, "arrivals")
    checkpoint = os.path.join(work, "checkpoint")
    export_root = os.path.join(work, "dataset") if export else None
    chain = tables.chain_snapshots(spark, folder)
    slices = _slices_by_rank(chain, ["ingest_seq"])
    upkeep = FactorUpkeep(spark, os.path.join(work, "tables"), tables.exchange_closures(spark, folder),
                          export_root=export_root,
                          existing_manifests=tables.manifest_lines(spark, folder) if export else None)
    for part in slices + [slices[1]]:
        _land(part, landing)
        _drain(upkeep.start, read_chain_arrivals(spark, landing), checkpoint)
    return upkeep, export_root


def daily_increment(spark: SparkSession, folder: str) -> DataFrame:
    upkeep, _ = _chain_upkeep(spark, folder, export=False)
    return upkeep.factors()


def streaming_aligned_factors(spark: SparkSession, folder: str) -> DataFrame:
    upkeep, _ = _chain_upkeep(spark, folder, export=False)
    return upkeep.aligned()


def streaming_export_overlay(spark: SparkSession, folder: str) -> DataFrame:
    upkeep, export_root = _chain_upkeep(spark, folder, export=True)
    return exported_files(spark, export_root, upkeep.aligned())


def factor_backfill_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily factors first without the late rows, then backfilled as those are delivered, out of order."""
    work = work_dir(spark, "backfill-stream")
    landing, checkpoint = os.path.join(work, "arrivals"), os.path.join(work, "checkpoint")
    chain = stored(with_lateness(tables.chain_snapshots(spark, folder)), "lateness")
    backfill = FactorBackfill(spark, os.path.join(work, "tables"))
    backfill.begin(chain.filter("not late"))
    slices = _slices_by_rank(chain.filter("late").drop("late"), ["ingest_seq"])
    for i in (1, 0, 3, 2, 0):
        _land(slices[i], landing)
        _drain(backfill.start, read_chain_arrivals(spark, landing), checkpoint)
    return backfill.factors()


def landing_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    work = work_dir(spark, "landing-stream")
    landing = os.path.join(work, "arrivals")
    checkpoint = os.path.join(work, "checkpoint")
    attempts = tables.fetch_attempts(spark, folder)
    rows = tables.vendor_chain_rows(spark, folder)
    timed = rows.join(attempts.select("fetch_id", "requested_at"), "fetch_id", "left")
    slices = [s.select(*rows.columns) for s in
              _slices_by_rank(timed, ["requested_at", "fetch_id", "row_pos"])]
    upsert = LandingUpsert(spark, os.path.join(work, "tables"), attempts,
                           tables.universe_lines(spark, folder), tables.chain_snapshots(spark, folder))
    # Late and repeated deliveries included.
    for i in (1, 0, 3, 2, 0):
        _land(slices[i], landing)
        _drain(upsert.start, read_vendor_arrivals(spark, landing), checkpoint)
    return upsert.history()


def streaming_collect_status(spark: SparkSession, folder: str) -> DataFrame:
    work = work_dir(spark, "status-stream")
    attempt_landing = os.path.join(work, "attempts")
    row_landing = os.path.join(work, "vendor_rows")
    checkpoint = os.path.join(work, "checkpoint")
    attempts = tables.fetch_attempts(spark, folder)
    rows = tables.vendor_chain_rows(spark, folder)
    attempt_slices = _slices_by_rank(attempts, ["requested_at", "fetch_id"])
    # Vendor rows land one slice before, with, or after their attempt's slice.
    ranks = number_rows(attempts.select("fetch_id", "requested_at"), ["requested_at", "fetch_id"], "_arrival")
    total = attempts.count()
    shift = F.pmod(F.xxhash64("fetch_id"), F.lit(3)) - 1
    slot = F.least(F.greatest(F.floor((F.col("_arrival") - 1) * SLICES / F.lit(total)) + shift, F.lit(0)),
                   F.lit(SLICES - 1))
    row_slot = rows.join(ranks.select("fetch_id", slot.alias("_slot")), "fetch_id", "left") \
        .withColumn("_slot", F.coalesce("_slot", F.lit(SLICES - 1)))
    row_slices = [row_slot.filter(F.col("_slot") == i).drop("_slot") for i in range(SLICES)]
    counts = StatusCounts(spark, os.path.join(work, "tables"))
    for attempt_slice, row_slice in zip(attempt_slices, row_slices):
        _land(attempt_slice, attempt_landing)
        _land(row_slice, row_landing)
        _drain(counts.start, read_attempt_arrivals(spark, attempt_landing), read_vendor_row_arrivals(spark, row_landing), checkpoint)
    return counts.counts()


def vendor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of the vendor, watched while fetch attempts arrive in order of their time."""
    work = work_dir(spark, "outage-stream")
    landing, checkpoint = os.path.join(work, "attempts"), os.path.join(work, "checkpoint")
    watch = OutageWatch(spark, os.path.join(work, "tables"))
    for part in _slices_by_rank(tables.fetch_attempts(spark, folder), ["requested_at", "fetch_id"]):
        _land(part, landing)
        _drain(watch.start, read_attempt_arrivals(spark, landing), checkpoint)
    return watch.outages()


def silent_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts that vanished while still live, watched while chain rows arrive, late ones included."""
    work = work_dir(spark, "silence-stream")
    landing, checkpoint = os.path.join(work, "arrivals"), os.path.join(work, "checkpoint")
    watch = SilenceWatch(spark, os.path.join(work, "tables"))
    for part in _slices_by_rank(tables.chain_snapshots(spark, folder), ["ingest_seq"]):
        _land(part, landing)
        _drain(watch.start, read_chain_arrivals(spark, landing), checkpoint)
    return watch.silences()
