"""Keep stored factor tables equal to a full recompute while raw chain rows stream in.

Each micro-batch of raw chain rows is handled in four steps, all of them idempotent for a
given batch id, so a batch that Spark re-runs after a failure or a restart changes nothing:

1. **Land.** The batch is appended to the landing table, partitioned by
   ``(snapshot_date, batch_id)``.  The write replaces exactly the partitions of this batch id,
   so a replayed batch overwrites its own earlier copy instead of adding a second one.
2. **Derive.** Only the symbol-days the batch touches are recomputed: every landed row of
   those days (partition pruning on ``snapshot_date``, then a semi-join on the touched keys)
   goes through the same keep-last clean-up and factor derivation as a batch run.
3. **Replace daily rows.** In the month partitions of the daily factor table that hold a touched
   day, every other row is kept and the touched symbol-days are replaced by the fresh rows.
4. **Re-align.** The touched symbols' spans may have moved, so their session-aligned rows are
   rebuilt from the daily table and the symbol-bucket partitions holding them are replaced.

Optionally an overlay export follows: the touched symbols' feature files are rewritten, then
both manifests are rewritten from the manifests the dataset had before the stream started
and the whole aligned table, so the dataset always equals one overlay export of it.

Arrival order does not matter: keep-last and first-spot use ``ingest_seq`` values, not the
order of batches, so late rows for old days are handled like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltide.operators.features import (
    CALENDAR_PATH,
    INSTRUMENTS_PATH,
    calendar_union,
    export_path_check,
    feature_bins,
    feature_series,
    instrument_merge,
    instrument_spans,
    manifest_file,
    without_flagged,
)
from voltide.plans.pipeline import realign_symbols, refresh_factor_days
from voltide.plans.store import (
    ALIGNED_STORED,
    FACTORS_STORED,
    ensure_table,
    read_aligned_table,
    read_factor_table,
    read_partitions,
)
from voltide.schemas import MANIFEST_LINES, RAW_CHAIN, RAW_COLUMNS
from voltide.session import checkpoint_root
from voltide.sources.featurefiles import write_files

LANDED = T.StructType(RAW_CHAIN.fields + [T.StructField("batch_id", T.LongType())])


class FactorUpkeep:
    """Stored tables under ``root`` kept current from a stream of raw chain rows.

    * ``landed``:  every arrival, append-only, partitioned by snapshot_date and batch id;
    * ``factors``: daily factors, partitioned by month;
    * ``aligned``: session-aligned factors, partitioned by symbol bucket;
    * ``manifests_before``: the export dataset's manifest lines when the upkeep was set up.

    ``root`` must be shared storage on a cluster (for example under the session's
    ``spark.checkpoint.dir``).
    """

    def __init__(self, spark: SparkSession, root: str, closures: DataFrame,
                 export_root: str | None = None, existing_manifests: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.closures = closures
        self.landed_path = os.path.join(root, "landed")
        self.factors_path = os.path.join(root, "factors")
        self.aligned_path = os.path.join(root, "aligned")
        self.manifests_path = os.path.join(root, "manifests_before")
        self.export_root = export_root
        checkpoint_root(spark)
        ensure_table(spark, self.landed_path, LANDED, "snapshot_date")
        ensure_table(spark, self.factors_path, FACTORS_STORED, "month")
        ensure_table(spark, self.aligned_path, ALIGNED_STORED, "bucket")
        if export_root is not None:
            before = existing_manifests if existing_manifests is not None else \
                spark.createDataFrame([], MANIFEST_LINES)
            # Taken once: a restarted upkeep keeps the manifests it started from.
            before.select(*MANIFEST_LINES.fieldNames()).write.mode("ignore").parquet(self.manifests_path)

    # --- stored tables ----------------------------------------------------------------

    def landed(self) -> DataFrame:
        return self.spark.read.schema(LANDED).parquet(self.landed_path)

    def factors(self) -> DataFrame:
        return read_factor_table(self.spark, self.factors_path)

    def aligned(self) -> DataFrame:
        return read_aligned_table(self.spark, self.aligned_path)

    def manifests_before(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_LINES).parquet(self.manifests_path)

    # --- one micro-batch --------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one batch of raw chain rows and bring every stored table up to date."""
        rows = batch.select(*RAW_COLUMNS).persist()
        try:
            self._process(rows, batch_id)
        finally:
            rows.unpersist()

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic") \
            .partitionBy("snapshot_date", "batch_id").parquet(self.landed_path)
        # Recomputable from the persisted batch, so kept in memory rather than checkpointed.
        touched_days = rows.select("symbol", "snapshot_date").distinct().persist()
        try:
            self._refresh(touched_days)
        finally:
            touched_days.unpersist()

    def _refresh(self, touched_days: DataFrame) -> None:
        # One value per calendar day the batch touches: bounded by the calendar.
        dates = sorted(r[0] for r in touched_days.select("snapshot_date").distinct().collect()
                       if r[0] is not None)
        if not dates:
            return

        # Every landed row of the touched days, whichever batch brought it.
        history = read_partitions(self.spark, self.landed_path, LANDED, "snapshot_date",
                                  [d.isoformat() for d in dates]).select(*RAW_COLUMNS)
        refresh_factor_days(history, touched_days, dates, self.factors_path)

        touched_symbols = touched_days.select("symbol").distinct()
        realign_symbols(self.spark, touched_symbols, self.factors_path, self.aligned_path, self.closures)
        if self.export_root is not None:
            self._export(touched_symbols)

    def _export(self, touched_symbols: DataFrame) -> None:
        """Overlay the touched symbols' vectors, then rewrite both manifests."""
        aligned = self.aligned()
        flagged = export_path_check(aligned)
        safe = without_flagged(aligned, flagged)
        touched = safe.join(touched_symbols, "symbol", "left_semi")
        vectors = feature_bins(feature_series(touched)).select("path", "content")
        write_files(vectors.checkpoint(eager=True), self.export_root)
        before = self.manifests_before()
        calendar = manifest_file(calendar_union(safe, before), CALENDAR_PATH)
        instruments = manifest_file(instrument_merge(instrument_spans(safe), before), INSTRUMENTS_PATH)
        write_files(calendar.unionByName(instruments).select("path", "content").checkpoint(eager=True),
                    self.export_root)

    # --- the stream ---------------------------------------------------------------------

    def start(self, arrivals: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Run ``process_batch`` on every micro-batch of a streaming raw chain DataFrame.

        Progress is kept in ``checkpoint``; a restarted query resumes after the last
        committed batch and re-runs an uncommitted one, which is harmless.
        """
        writer = arrivals.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if processing_time is not None:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def read_chain_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw chain arrival files in a landing folder, as a stream with the declared schema."""
    reader = spark.readStream.schema(RAW_CHAIN)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def exported_files(spark: SparkSession, export_root: str, aligned: DataFrame) -> DataFrame:
    """Files under an export root as (path, content_hex, start_date), read back from storage.

    ``start_date`` is the first aligned date of a feature file's symbol; manifests get NULL.
    """
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(export_root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(hroot).toString().rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root) \
        .select(F.col("path").alias("_abs"), "content")
    rel = F.expr(f"substring(_abs, {len(root) + 2})")
    starts = feature_bins(feature_series(aligned)).select("path", "start_date")
    return (
        files.select(rel.alias("path"), F.lower(F.hex("content")).alias("content_hex"))
        .join(starts, "path", "left")
        .select("path", "content_hex", "start_date")
    )
