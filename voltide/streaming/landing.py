"""Streaming ingest: landed vendor fetches conformed and merged into the raw chain history.

Vendor chain rows arrive as a stream.  Each micro-batch is joined to the static table of
usable fetch attempts (no error, symbol in the universe) and conformed to the raw schema.
The history is partitioned by snapshot date; the dates a batch touches are rebuilt by
keep-last over their stored rows plus the batch's rows, and only those partitions are
replaced.

Arrival numbers follow (requested_at, fetch_id, row_pos), not the order of delivery: the day gives the upper
bits, a fetch's place among the attempts of its day the middle ones, and the row's position the lowest.  The stored
rows also name their fetch.  When a restart knows of more attempts, the places of a day may have changed: a batch that
touches the day then numbers its stored rows anew.  So batches may be delivered twice, late or in any order, fetches
may be split or become known later, with the same history at the end.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltide.operators.chain import latest_versions
from voltide.operators.ingest import conform_columns
from voltide.plans.pipeline import next_stored_seq, record_last_seq, store_history, usable_attempts
from voltide.plans.store import read_chain_history, read_partitions, replace_partitions
from voltide.schemas import RAW_CHAIN, RAW_COLUMNS, VENDOR_CHAIN_ROWS, require_vendor_columns
from voltide.session import checkpoint_root, path_exists

#: Bits of an arrival number for a row's position in its fetch, and for the fetch's place in its day.
ROW_BITS, FETCH_BITS = 22, 20

#: The history as stored here; readers of the plain schema don't see the fetch.  Rows from before the stream have none.
_STORED = T.StructType(RAW_CHAIN.fields + [T.StructField("fetch_id", T.LongType())])


def _fits(number: Column, bits: int, what: str) -> Column:
    return F.when(number >= 1 << bits, F.raise_error(F.lit(f"more than {1 << bits} {what}")).cast("long")).otherwise(number)


class LandingUpsert:
    """Raw chain history under ``root`` kept current from a stream of vendor chain rows.

    ``history`` is the stored raw chain the stream starts from; it is cleaned (keep-last) and
    written once, when ``root`` holds no history yet.  ``attempts`` must list every fetch whose rows
    the stream brings before the next start, and those before; stored rows of others keep their numbers.
    """

    def __init__(self, spark: SparkSession, root: str, attempts: DataFrame, universe_lines: DataFrame,
                 history: DataFrame):
        self.spark = spark
        self.history_path = os.path.join(root, "history")
        self.attempts = usable_attempts(universe_lines, attempts)
        start_path = os.path.join(root, "start_seq")
        checkpoint_root(spark)
        if not path_exists(spark, self.history_path):
            store_history(history, self.history_path)
        if not path_exists(spark, f"{start_path}/_SUCCESS"):
            spark.createDataFrame([(next_stored_seq(spark, self.history_path),)], "seq long").write.mode("overwrite").parquet(start_path)
        self.start_seq = spark.read.parquet(start_path).first()[0]
        in_day = Window.partitionBy(F.to_date("at")).orderBy("at", "fetch_id")  # as many rows as a day has fetches
        self.places = attempts.groupBy("fetch_id").agg(F.min("requested_at").alias("at")) \
            .select("fetch_id", F.row_number().over(in_day).cast("long").alias("place")).checkpoint()

    def history(self) -> DataFrame:
        return read_chain_history(self.spark, self.history_path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Conform one batch of vendor rows and merge it into the stored history."""
        if "landed_file" in batch.columns:  # the declared schema would fill a missing column with NULL
            for row in batch.select("landed_file").distinct().toLocalIterator():
                require_vendor_columns(self.spark.read.parquet(unquote(row.landed_file)).columns)
            batch = batch.drop("landed_file")
        rows = conform_columns(batch, self.attempts).withColumn("row", _fits(F.coalesce("row_pos", F.lit(0)).cast("long"), ROW_BITS, "rows in a fetch"))
        fresh = rows.select(*[c for c in RAW_COLUMNS if c != "ingest_seq"], "fetch_id", "row").checkpoint()
        # One value per calendar day of the batch.
        days = sorted(str(r[0]) for r in fresh.select("snapshot_date").distinct().collect() if r[0] is not None)
        if not days:
            return
        stored = read_partitions(self.spark, self.history_path, _STORED, "snapshot_date", days)
        from_start = F.col("fetch_id").isNull()
        streamed = stored.filter(~from_start).withColumn("row", (F.col("ingest_seq") - self.start_seq).bitwiseAND((1 << ROW_BITS) - 1))
        day = F.unix_date("snapshot_date").cast("long")
        number = F.shiftleft(F.shiftleft(day, FETCH_BITS) + _fits(F.col("place"), FETCH_BITS, "fetches in a day"), ROW_BITS) + F.col("row")
        numbered = streamed.unionByName(fresh, allowMissingColumns=True).join(self.places, "fetch_id", "left") \
            .withColumn("ingest_seq", F.coalesce(self.start_seq + number, "ingest_seq")).select(*_STORED.fieldNames())
        merged = latest_versions(stored.filter(from_start).unionByName(numbered), _STORED.fieldNames())
        replace_partitions(merged, self.history_path, _STORED, "snapshot_date", days, ["symbol", "ingest_seq"])
        newest = read_partitions(self.spark, self.history_path, RAW_CHAIN, "snapshot_date", days).agg(F.max("ingest_seq")).first()[0]
        record_last_seq(self.spark, self.history_path, max(newest, next_stored_seq(self.spark, self.history_path) - 1))

    def start(self, vendor_stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = vendor_stream.writeStream.foreachBatch(self.process_batch) \
            .option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def read_vendor_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed vendor chain row files as a stream with the declared schema, and each row's file."""
    reader = spark.readStream.schema(VENDOR_CHAIN_ROWS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).select("*", F.col("_metadata.file_path").alias("landed_file"))
