"""Report contracts that vanish from their symbol's chain while still live, as chain rows stream in.

A contract falls silent after a day with a row of it when the symbol's next five days, all up to the contract's
expiry, have none.  Later arrivals may belong to any day, so a report can be withdrawn, moved, or end with the
contract's return.

The table ``seen`` keeps one short row per contract, day and batch.  A batch changes nothing that was settled before its
earliest day.  So only silences that begin at most five days before that day are worked out anew, from the months
that hold them; older ones only learn of a return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltide.operators.chain import has_contract_id
from voltide.plans.store import ensure_table, replace_partitions
from voltide.session import checkpoint_root

CONTRACT = ["symbol", "contract_symbol"]


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


_TEXT, _DATE, _LONG = T.StringType(), T.DateType(), T.LongType()
_SEEN = _schema(symbol=_TEXT, contract_symbol=_TEXT, date=_DATE, seq=_LONG, expiry=_DATE, month=_DATE, batch=_LONG)
_DAYS = _schema(symbol=_TEXT, date=_DATE, batch=_LONG)
_SILENCES = _schema(symbol=_TEXT, contract_symbol=_TEXT, last_date=_DATE, expiry=_DATE, reported_date=_DATE, returned_date=_DATE, month=_DATE)
SILENCE_COLUMNS = _SILENCES.fieldNames()[:-1]


def _latest(seen: DataFrame) -> DataFrame:
    """One row per contract and day, with the expiry of its latest arrival."""
    return seen.groupBy(*CONTRACT, "date").agg(F.max("seq").alias("seq"), F.max_by("expiry", "seq").alias("expiry"))


def sightings(chain: DataFrame) -> DataFrame:
    """The days on which each contract with an id is in the chain."""
    return _latest(chain.filter(has_contract_id()).select(
        *CONTRACT, F.col("snapshot_date").alias("date"), F.col("ingest_seq").alias("seq"), "expiry"))


def find_silences(seen: DataFrame, days: DataFrame, after: int = 5) -> DataFrame:
    """Silences of contracts that were seen as ``seen`` says, on a symbol's ``days``.

    One window sorts a contract's days, the other one row per day of a symbol.
    """
    reports = days.select("symbol", "date", F.lead("date", after).over(Window.partitionBy("symbol").orderBy("date")).alias("reported_date"))
    again = F.lead("date").over(Window.partitionBy(*CONTRACT).orderBy("date"))
    return (
        seen.withColumn("returned_date", again).join(reports, ["symbol", "date"])
        .filter((F.col("reported_date") <= F.col("expiry")) & (F.col("returned_date").isNull() | (F.col("returned_date") > F.col("reported_date"))))
        .select(*CONTRACT, F.col("date").alias("last_date"), "expiry", "reported_date", "returned_date")
    )


class SilenceWatch:
    """Tables under ``root``: ``seen``, each symbol's ``days``, and the ``silences`` known so far.

    A batch that runs again after a failure replaces what it wrote and ends with the same tables.
    """

    def __init__(self, spark: SparkSession, root: str, after: int = 5):
        self.spark, self.root, self.after = spark, root, after
        checkpoint_root(spark)
        ensure_table(spark, f"{root}/seen", _SEEN, "month")
        ensure_table(spark, f"{root}/days", _DAYS, "batch")
        ensure_table(spark, f"{root}/silences", _SILENCES, "month")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def silences(self) -> DataFrame:
        """All silences so far, those that ended included."""
        return self._read("silences", _SILENCES).select(*SILENCE_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Note which contracts a batch of raw chain rows has, and bring the silences up to date."""
        fresh = sightings(batch).withColumns({"month": F.trunc("date", "month"), "batch": F.lit(batch_id).cast("long")})
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(f"{self.root}/seen")
        now = self._read("seen", _SEEN).filter(F.col("batch") == batch_id)
        now.select("symbol", "date").distinct().write.mode("overwrite").parquet(f"{self.root}/days/batch={batch_id}")
        starts = self._starts(batch_id).checkpoint()
        earliest = starts.agg(F.min("start")).first()[0]
        if earliest is not None:
            self._refresh(starts, earliest)

    def _starts(self, batch_id: int) -> DataFrame:
        """For each symbol of the batch, the first day whose silences may have changed."""
        days = self._read("days", _DAYS)
        changed = days.filter(F.col("batch") == batch_id).groupBy("symbol").agg(F.min("date").alias("changed"))
        before = days.join(changed, "symbol").filter(F.col("date") <= F.col("changed")).select("symbol", "date").distinct()
        newest_first = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("date")))
        return before.withColumn("place", newest_first).filter(F.col("place") <= self.after + 1).groupBy("symbol").agg(F.min("date").alias("start"))

    def _refresh(self, starts: DataFrame, earliest) -> None:
        # Joined by day, so that a symbol with a wide chain is spread over many tasks.
        days = self._read("days", _DAYS).select("symbol", "date").distinct().join(starts, "symbol").checkpoint()
        changing = days.filter(F.col("date") >= F.col("start")).select("symbol", "date")
        recent = self._read("seen", _SEEN).filter(F.col("month") >= F.trunc(F.lit(earliest), "month")).join(changing, ["symbol", "date"], "left_semi")
        seen = _latest(recent).checkpoint()
        found = find_silences(seen, changing, self.after)
        # Silences that began earlier stay; if nothing ended them before ``start``, the first day from there on does.
        first = seen.groupBy(*CONTRACT).agg(F.min("date").alias("first"))
        stored = self._read("silences", _SILENCES).join(days.withColumnRenamed("date", "last_date"), ["symbol", "last_date"], "left")
        older = stored.filter(F.col("start").isNull() | (F.col("last_date") < F.col("start"))).join(first, CONTRACT, "left") \
            .withColumn("again", F.when(F.col("start").isNull() | (F.col("returned_date") < F.col("start")), F.col("returned_date")).otherwise(F.col("first")))
        changed = older.filter(~F.col("again").eqNullSafe(F.col("returned_date"))).select("month") \
            .union(stored.filter(F.col("last_date") >= F.col("start")).select("month"))
        found = found.withColumn("month", F.trunc("last_date", "month")).checkpoint()
        # One value per calendar month.
        months = sorted({str(r[0]) for r in changed.union(found.select("month")).distinct().collect()})
        kept = older.filter(F.col("month").cast("string").isin(months)).withColumn("returned_date", F.col("again")).select(*_SILENCES.fieldNames())
        replace_partitions(kept.unionByName(found), f"{self.root}/silences", _SILENCES, "month", months, CONTRACT)

    def start(self, arrivals: DataFrame, checkpoint: str) -> StreamingQuery:
        """Work through the raw chain rows that have arrived."""
        return arrivals.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
