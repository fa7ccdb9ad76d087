"""Running per-run fetch status counts over fetch attempts and vendor rows read as streams.

The two streams are unioned into one stream of per-fetch events and aggregated by
``fetch_id`` in Spark's state store (checkpointed, so a restart resumes without counting a
fetch twice).  The aggregate says, per fetch, whether its attempt has arrived, its run, whether
it failed and how many vendor rows it has.  In update mode each micro-batch delivers the
fetches whose state changed; their status replaces the stored one in the per-run status table
and the counts of the runs they belong to are recomputed.  A fetch first seen as ``skipped``
becomes ``success`` when its rows arrive in a later batch; vendor rows that arrive before their
attempt wait in the state until it does.

The state holds one small row per fetch (symbols times collection runs), not per vendor row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltide.plans.store import ensure_table, replace_partitions
from voltide.schemas import FETCH_ATTEMPTS, VENDOR_CHAIN_ROWS

FETCH_STATUS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.LongType()),
])

RUN_COUNTS = T.StructType([
    T.StructField("success", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("run_id", T.LongType()),
])


def fetch_events(attempts: DataFrame, vendor_rows: DataFrame) -> DataFrame:
    """One event per attempt and per vendor row, in a common shape."""
    from_attempts = attempts.select(
        "fetch_id", "run_id", F.lit(True).alias("attempted"),
        F.col("error_text").isNotNull().alias("failed"), F.lit(0).cast("long").alias("rows"))
    from_rows = vendor_rows.select(
        "fetch_id", F.lit(None).cast("long").alias("run_id"), F.lit(False).alias("attempted"),
        F.lit(False).alias("failed"), F.lit(1).cast("long").alias("rows"))
    return from_attempts.unionByName(from_rows)


def fetch_state(events: DataFrame) -> DataFrame:
    """Per fetch: run, whether its attempt arrived, whether it failed, vendor rows so far."""
    return events.groupBy("fetch_id").agg(
        F.max("run_id").alias("run_id"),
        F.max("attempted").alias("attempted"),
        F.max("failed").alias("failed"),
        F.sum("rows").alias("rows"),
    )


def status_of_state(state: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("failed"), F.lit("failed"))
        .when(F.col("rows") > 0, F.lit("success"))
        .otherwise(F.lit("skipped"))
    )
    return state.filter("attempted").select("fetch_id", status.alias("status"),
                                            F.col("rows").cast("long").alias("rows"), "run_id")


class StatusCounts:
    """Per-fetch status and per-run counts under ``root``, both partitioned by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.status_path = os.path.join(root, "fetch_status")
        self.counts_path = os.path.join(root, "run_counts")
        ensure_table(spark, self.status_path, FETCH_STATUS, "run_id")
        ensure_table(spark, self.counts_path, RUN_COUNTS, "run_id")

    def status(self) -> DataFrame:
        return self.spark.read.schema(FETCH_STATUS).parquet(self.status_path)

    def counts(self) -> DataFrame:
        return self.spark.read.schema(RUN_COUNTS).parquet(self.counts_path) \
            .select("run_id", "success", "failed", "skipped")

    def process_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Replace the status of the fetches whose state changed, then their runs' counts."""
        updated = status_of_state(changed).checkpoint(eager=True)
        # One value per collection run in the batch: a handful per day.
        runs = sorted({r[0] for r in updated.select("run_id").distinct().collect()})
        if not runs:
            return
        kept = self.status().filter(F.col("run_id").isin(runs)) \
            .join(updated.select("fetch_id"), "fetch_id", "left_anti")
        statuses = kept.unionByName(updated)
        replace_partitions(statuses, self.status_path, FETCH_STATUS, "run_id",
                           [str(r) for r in runs], ["fetch_id"])
        counts = self.status().filter(F.col("run_id").isin(runs)).groupBy("run_id").agg(
            F.count_if(F.col("status") == "success").alias("success"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.count_if(F.col("status") == "skipped").alias("skipped"),
        )
        replace_partitions(counts, self.counts_path, RUN_COUNTS, "run_id", [str(r) for r in runs], [])

    def start(self, attempts_stream: DataFrame, vendor_stream: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        state = fetch_state(fetch_events(attempts_stream, vendor_stream))
        writer = state.writeStream.outputMode("update").foreachBatch(self.process_batch) \
            .option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def read_attempt_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FETCH_ATTEMPTS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def read_vendor_row_arrivals(spark: SparkSession, landing_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(VENDOR_CHAIN_ROWS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
