"""Backfill daily factors while late deliveries of raw chain rows stream in.

The factor table is first derived from the rows that came in time.  Each batch of late rows is landed
beside them under its batch id, so a batch that Spark runs again replaces its own copy, and then the
factors of exactly the snapshot days it touches are recomputed from everything landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltide.plans.pipeline import backfill_days, derive_and_store
from voltide.plans.store import read_factor_table, read_partitions
from voltide.schemas import RAW_COLUMNS
from voltide.session import checkpoint_root
from voltide.streaming.upkeep import LANDED

#: The batch id of the rows that came in time.
IN_TIME = -1


class FactorBackfill:
    """Tables under ``root``, which executors and the driver share: ``landed`` rows and daily ``factors``."""

    def __init__(self, spark: SparkSession, root: str):
        checkpoint_root(spark)
        self.spark = spark
        self.landed_path, self.factors_path = f"{root}/landed", f"{root}/factors"

    def begin(self, in_time: DataFrame) -> None:
        """Store the rows that came in time and their factors; done once, before the stream first starts."""
        self._land(in_time, IN_TIME)
        derive_and_store(self._landed(), self.factors_path)

    def _land(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*RAW_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", "batch_id").parquet(self.landed_path)

    def _landed(self) -> DataFrame:
        return self.spark.read.schema(LANDED).parquet(self.landed_path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._land(batch, batch_id)
        # One value per calendar day.
        days = sorted(r[0] for r in batch.select("snapshot_date").distinct().collect() if r[0] is not None)
        if days:
            history = read_partitions(self.spark, self.landed_path, LANDED, "snapshot_date", [d.isoformat() for d in days])
            backfill_days(history, self.factors_path, days)

    def start(self, arrivals: DataFrame, checkpoint: str) -> StreamingQuery:
        """Handle all late rows that have arrived since the last start with this checkpoint."""
        return arrivals.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint) \
            .trigger(availableNow=True).start()

    def factors(self) -> DataFrame:
        """The daily factors; ``backfilled`` marks the days that got late rows, of any symbol."""
        late = self._landed().filter(F.col("batch_id") > IN_TIME).select(F.col("snapshot_date").alias("date")).distinct() \
            .withColumn("_late", F.lit(True))
        return read_factor_table(self.spark, self.factors_path).join(late, "date", "left") \
            .select("symbol", "date", "atm_iv_30d", "pcr_volume", "pcr_oi", "total_oi", "total_volume", F.col("_late").isNotNull().alias("backfilled"))
