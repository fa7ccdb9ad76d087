"""Watch a vendor while collecting: failed fetches that follow each other closely are one outage.

Fetches arrive as a stream.  Each batch's failures are first counted in time slots as long as the gap that
ends an outage: all failures of one slot belong together.  So an outage is put together from one row per slot and
symbol, however many fetches fail.  An outage is reported, in the table ``outages``, once no fetch that may still
arrive can prolong it.  What is kept between batches are the slots of outages that aren't over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltide.session import checkpoint_root, path_exists

_SLOTS = "slot long, symbol string, start_ts timestamp_ntz, end_ts timestamp_ntz, failed long"
_PROGRESS = "batch long, newest timestamp_ntz, late long"
_OUTAGES = "start_ts timestamp_ntz, end_ts timestamp_ntz, failed long, symbols long"


def failure_slots(attempts: DataFrame, gap_seconds: int) -> DataFrame:
    """First and last time and number of failed fetches by time slot and symbol."""
    failed = attempts.filter(F.col("error_text").isNotNull() & F.col("requested_at").isNotNull())
    slot = F.floor(F.unix_seconds(F.col("requested_at").cast("timestamp")) / gap_seconds)
    return failed.groupBy(slot.alias("slot"), F.upper("symbol").alias("symbol")).agg(
        F.min("requested_at").alias("start_ts"), F.max("requested_at").alias("end_ts"), F.count(F.lit(1)).alias("failed"))


def _numbered(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """The slots with the start and end of the outage that each belongs to.

    The windows go over one row per slot of the outages still open: their number follows time, not the number of fetches.
    """
    times = slots.groupBy("slot").agg(F.min("start_ts").alias("first"), F.max("end_ts").alias("last"))
    in_order = Window.partitionBy(F.lit(0)).orderBy("slot")
    apart = F.col("first") >= F.lag("last").over(in_order) + F.expr(f"make_dt_interval(0, 0, 0, {gap_seconds})")
    steps = times.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("outage", F.sum("apart").over(in_order))
    spans = steps.groupBy("outage").agg(F.min("first").alias("outage_start"), F.max("last").alias("outage_end"))
    return slots.join(steps.select("slot", "outage"), "slot").join(spans, "outage").drop("outage")


def outages_of(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per outage: its first and last failed fetch, their number and that of their symbols."""
    return (_numbered(slots, gap_seconds).groupBy(F.col("outage_start").alias("start_ts"), F.col("outage_end").alias("end_ts"))
            .agg(F.sum("failed").alias("failed"), F.count_distinct("symbol").alias("symbols")))


class OutageWatch:
    """Tables under ``root``: outages that are over, and in turns two copies of what is still open.

    ``delay_seconds`` says how much later than a newer one a fetch may arrive.  Those that arrive later still are
    counted apart, as the outage they belong to may have been reported.  A batch that runs again after a failure starts
    from what the batch before left and replaces its own results.
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 30 * 60, delay_seconds: int = 0):
        self.spark, self.root, self.gap, self.delay = spark, root, gap_seconds, delay_seconds
        checkpoint_root(spark)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _progress(self, batch_id: int):
        row = self._read(f"progress-{batch_id % 2}", _PROGRESS).first()
        return row if row is not None and row.batch == batch_id else None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of fetch attempts; report the outages that are over."""
        before = self._progress(batch_id - 1)
        newest, late, known = (before.newest, before.late, self._read(f"open-{(batch_id - 1) % 2}", _SLOTS)) if before else \
            (None, 0, self.spark.createDataFrame([], _SLOTS))
        interval = F.expr(f"make_dt_interval(0, 0, 0, {self.delay})")
        in_time = F.lit(True) if newest is None else F.coalesce(F.col("requested_at") >= F.lit(newest) - interval, F.lit(False))
        seen = batch.agg(F.max("requested_at").alias("newest"), F.count_if(F.col("error_text").isNotNull() & ~in_time).alias("late")).first()
        newest = max((t for t in (newest, seen.newest) if t is not None), default=None)
        slots = known.unionByName(failure_slots(batch.filter(in_time), self.gap)).groupBy("slot", "symbol").agg(
            F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("failed").alias("failed"))
        # Kept as a table of its own, since it reads what is written next.
        numbered = _numbered(slots, self.gap).checkpoint()
        over = F.coalesce(F.col("outage_end") + F.expr(f"make_dt_interval(0, 0, 0, {self.gap + self.delay})") <= F.lit(newest).cast("timestamp_ntz"), F.lit(False))
        columns = ["slot", "symbol", "start_ts", "end_ts", "failed"]
        outages_of(numbered.filter(over).select(*columns), self.gap).write.mode("overwrite").parquet(f"{self.root}/outages/batch={batch_id}")
        numbered.filter(~over).select(*columns).write.mode("overwrite").parquet(f"{self.root}/open-{batch_id % 2}")
        self.spark.createDataFrame([(batch_id, newest, late + seen.late)], _PROGRESS).write.mode("overwrite").parquet(f"{self.root}/progress-{batch_id % 2}")

    def _last(self):
        found = [r for r in (self._read(f"progress-{i}", _PROGRESS).first() for i in (0, 1)) if r is not None]
        return max(found, key=lambda r: r.batch, default=None)

    def reported(self) -> DataFrame:
        """Outages that are over."""
        return self._read("outages", _OUTAGES).drop("batch")

    def outages(self) -> DataFrame:
        """All outages so far, with those that may go on."""
        last = self._last()
        return self.reported() if last is None else self.reported().unionByName(outages_of(self._read(f"open-{last.batch % 2}", _SLOTS), self.gap))

    def late(self) -> int:
        """Failed fetches that arrived too late to count."""
        last = self._last()
        return 0 if last is None else last.late

    def start(self, attempts: DataFrame, checkpoint: str) -> StreamingQuery:
        """Work through what has arrived."""
        return attempts.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
