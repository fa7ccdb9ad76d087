"""Consecutive numbering of rows in a global order, without pulling rows into one task.

A range-partitioned sort gives each partition a slice of the order.  Counting rows per
partition yields one small row per partition; prefix sums over that tiny table give each
partition its offset, which is broadcast back.  The sorted rows are stored as a table first, so
both passes see the same partition assignment, also after an executor is lost, and
later reads take only the columns they need.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.session import stored

#: Rows that a task sorts on average, at most; raw chain rows with all columns then take about 140 MB.
TASK_ROWS = 250_000


def dealt(df: DataFrame, rows: int, *keys: str | Column, in_order: bool = False) -> DataFrame:
    """``df``, which has so many ``rows``, dealt out by the values of ``keys``, or in ranges of them with ``in_order``.

    A large table is dealt to as many tasks as it needs for each to sort its share in a fixed amount of memory.
    """
    deal = df.repartitionByRange if in_order else df.repartition
    tasks = math.ceil(rows / TASK_ROWS)
    return deal(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else deal(*keys)


def number_rows(df: DataFrame, order: list[str | Column], name: str, start: Column | int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: start, start+1, ... following ``order`` (which must be a total order)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_base", "_before")
    # One row per partition: a proven, small size bound, so broadcasting it is safe.
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (start_col + F.col("_before") + F.col("_mid") - F.col("_base")).cast("long"))
        .drop("_pid", "_mid", "_base", "_before")
    )
