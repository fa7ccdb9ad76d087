"""Assign documents to shards of near-equal size through fixed virtual slots.

Every row hashes to one of a fixed number of slots, and a small versioned map says which shard
holds each slot.  To rebalance, the bytes per slot are summed and a few entries of the map are
edited; rows in slots that keep their entry don't move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.session import stored, work_dir

SLOTS = 8192


def slot_of(*columns: str | Column) -> Column:
    """The slot of a row with these columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS)).cast("int")


def even_map(shards: int) -> list[int]:
    """A first map, made without knowing sizes: the shard of each slot."""
    return [s % shards for s in range(SLOTS)]


def rebalance(slots: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """``slots`` edited so that shards have near-equal sizes.

    Each shard keeps its largest slots up to the mean size of a shard; the others go, largest
    first, to the shard that is smallest by then.  Also serves to add shards.
    """
    mean = sum(sizes.values()) / shards
    loads, moved, out = [0] * shards, [], list(slots)
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        if slots[slot] < shards and loads[slots[slot]] + sizes[slot] <= mean:
            loads[slots[slot]] += sizes[slot]
        else:
            moved.append(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in moved:
        load, out[slot] = heap[0]
        heapq.heapreplace(heap, (load + sizes[slot], out[slot]))
    return [s if s < shards else i % shards for i, s in enumerate(out)]


def save_map(spark: SparkSession, folder: str, version: int, slots: list[int]) -> None:
    """Store a version of the map; versions are never overwritten."""
    spark.createDataFrame(list(enumerate(slots)), "virtual_slot int, shard int").coalesce(1) \
        .write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A version of the map, the latest by default: (virtual_slot, shard)."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.filter(F.col("version") == version).select("virtual_slot", "shard")


def assign(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """The shard and place of every row: (key, size, text_crc32, shard, slot, virtual_slot).

    ``size`` is the text's UTF-8 bytes plus 8, where NULL has none; ``slot`` numbers the rows of a
    shard from 0 without gaps.  The first map and the rebalanced one are stored in ``folder``, by
    default a new one.  Rows that are equal in key and text share a slot.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(F.col(key).alias("key"), (F.octet_length(content) + 8).cast("long").alias("size"),
                              F.crc32(content).alias("text_crc32"), slot_of(key, text).alias("virtual_slot")), "shard-rows")
    # One row per slot, SLOTS at most.
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    folder = folder or work_dir(spark, "slot-map")
    first = even_map(shards)
    save_map(spark, folder, 0, first)
    save_map(spark, folder, 1, rebalance(first, {r.virtual_slot: r.size for r in totals}, shards))
    slots = load_map(spark, folder)
    counts = spark.createDataFrame([(r.virtual_slot, r.rows) for r in totals], "virtual_slot int, rows long")
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    placed = slots.join(counts, "virtual_slot").withColumn("before", before).drop("rows")
    turn = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key", "text_crc32", "size"))
    return (rows.withColumn("turn", turn).join(F.broadcast(placed), "virtual_slot")  # SLOTS rows at most
            .select(F.col("key").alias(key), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("turn") - 1).cast("long").alias("slot"), "virtual_slot"))
