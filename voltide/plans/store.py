"""Stored tables written by the jobs: raw chain history, daily factors, aligned factors.

* Raw chain history and daily factors are Parquet partitioned by day, so a job that touches
  some days rewrites only their partitions (dynamic partition overwrite) and readers prune.
* Aligned factors are partitioned by a hash bucket of the symbol, because a change to a
  symbol moves its whole session span; a job rewrites only the touched buckets.

Readers always pass the declared schema (a ticker like ``0700`` stays a string) and return
the declared column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltide.functions.ordering import dealt
from voltide.operators.chain import latest_versions
from voltide.schemas import FACTOR_COLUMNS, FACTORS, RAW_CHAIN, RAW_COLUMNS

SYMBOL_BUCKETS = 64


def symbol_bucket(n: int = SYMBOL_BUCKETS):
    return F.pmod(F.xxhash64("symbol"), F.lit(n)).cast("int")


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_col: str,
                    values: list[str]) -> DataFrame:
    """Rows of the listed partitions of a stored table, listing only their folders.

    Reading the table root lists every partition folder on each read; a job that touches a
    few days of a long history names its folders instead.  Absent partitions hold no rows.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders = []
    for value in values:
        folder = f"{path}/{partition_col}={value}"
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        if hpath.getFileSystem(conf).exists(hpath):
            folders.append(folder)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _write(df: DataFrame, path: str, partition_col: str, dynamic: bool, sort_cols: list[str], rows: int = 0) -> None:
    """Partitioned Parquet write, range-partitioned on (partition column, sort columns) first.

    The range exchange gives each task a contiguous slice of partitions, so a task writes one
    or two partition folders instead of a file in every one, and a partition too big for one
    task (a heavy day) is split on the sort columns.  Its task count follows the data size:
    adaptive execution coalesces the range partitions, and many ``rows``, if known, get more.
    """
    ordered = dealt(df, rows, partition_col, *sort_cols, in_order=True).sortWithinPartitions(partition_col, *sort_cols)
    writer = ordered.write.mode("overwrite").partitionBy(partition_col)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


# --- raw chain history -------------------------------------------------------------------


def write_chain_history(chain: DataFrame, path: str) -> None:
    """Write a raw chain, cleaned by keep-last, partitioned by snapshot_date, symbol-sorted within each file.

    Rows are dealt out in ranges of days, symbols and contracts, so keep-last and the files need one exchange together,
    and a heavy day is split across tasks.
    """
    latest_versions(chain, RAW_COLUMNS, in_order=True).write.mode("overwrite").partitionBy("snapshot_date").parquet(path)


def read_chain_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_CHAIN).parquet(path).select(*RAW_COLUMNS)


def read_chain_days(spark: SparkSession, path: str, dates: list) -> DataFrame:
    """Stored raw chain rows of the given snapshot days only."""
    return read_partitions(spark, path, RAW_CHAIN, "snapshot_date",
                           [d.isoformat() for d in dates]).select(*RAW_COLUMNS)


# --- daily factors ------------------------------------------------------------------------

# A day holds one factor row per symbol, far too little for a partition of its own, so the
# daily table is partitioned by month; replacing some days rewrites their months.
FACTORS_STORED = T.StructType(FACTORS.fields + [T.StructField("month", T.DateType())])


def month_of(date_col: str = "date"):
    return F.trunc(F.col(date_col), "month")


def months_of(dates) -> list[str]:
    """Partition values (first day of the month) of the given days."""
    return sorted({d.replace(day=1).isoformat() for d in dates})


def write_factor_table(factors: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write daily factors partitioned by month, date and symbol ordered within each file."""
    rows = factors.select(*FACTOR_COLUMNS).withColumn("month", month_of())
    _write(rows, path, "month", dynamic, ["date", "symbol"])


def read_factor_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACTORS_STORED).parquet(path).select(*FACTOR_COLUMNS)


def read_factor_months(spark: SparkSession, path: str, months: list[str]) -> DataFrame:
    """Stored daily factors of the given month partitions only."""
    return read_partitions(spark, path, FACTORS_STORED, "month", months).select(*FACTOR_COLUMNS)


def replace_factor_days(spark: SparkSession, path: str, fresh: DataFrame, days: DataFrame,
                        dates: list) -> None:
    """Replace the stored rows of the (symbol, date) keys in ``days`` with ``fresh``.

    ``dates`` lists the calendar days ``days`` covers; only their months are rewritten, and
    every other row of those months is kept as stored.
    """
    months = months_of(dates)
    kept = read_factor_months(spark, path, months).join(days, ["symbol", "date"], "left_anti")
    content = kept.unionByName(fresh.select(*FACTOR_COLUMNS)).withColumn("month", month_of())
    replace_partitions(content, path, FACTORS_STORED, "month", months, ["date", "symbol"])


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_col: str,
                     values: list[str]) -> None:
    """Overwrite each listed partition of a stored table with no rows."""
    empty = spark.createDataFrame([], schema).drop(partition_col)
    for value in values:
        empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> None:
    """Create an empty partitioned table at ``path`` unless one is already there."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition_col).parquet(path)


def replace_partitions(content: DataFrame, path: str, schema: T.StructType, partition_col: str,
                       touched: list[str], sort_cols: list[str]) -> None:
    """Make the ``touched`` partitions of a stored table hold exactly ``content``.

    ``content`` must hold every row those partitions should keep.  It is checkpointed to the
    shared checkpoint folder first, because it is usually computed from the very partitions
    it replaces.  Partitions of ``touched`` that receive no row are emptied.  Running it again
    with the same content gives the same table.
    """
    spark = content.sparkSession
    stable = content.select(*schema.fieldNames()).checkpoint(eager=True)
    # One value per touched partition (a calendar day or a bucket): a small, bounded list.
    filled = {str(r[0]): r[1] for r in stable.groupBy(partition_col).count().collect()}
    _write(stable, path, partition_col, True, sort_cols, sum(filled.values()))
    clear_partitions(spark, path, schema, partition_col, sorted(set(touched) - filled.keys()))


# --- aligned factors ----------------------------------------------------------------------

ALIGNED_STORED = T.StructType(FACTORS.fields + [T.StructField("bucket", T.IntegerType())])


def write_aligned_table(aligned: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write aligned factors partitioned by symbol bucket, date-ordered within each symbol."""
    rows = aligned.select(*FACTOR_COLUMNS).withColumn("bucket", symbol_bucket())
    _write(rows, path, "bucket", dynamic, ["symbol", "date"])


def read_aligned_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALIGNED_STORED).parquet(path).select(*FACTOR_COLUMNS)
