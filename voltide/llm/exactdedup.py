"""Exact duplicates through a cuckoo-filter index of text digests.

The filter answers most lookups of new digests from a few bytes.  A hit may be false, so it is
verified against the digests stored for its bucket.  Digests can be deleted again, and when an
insertion finds no room the filter is rebuilt at twice the size from the stored digests.
(B. Fan et al., Cuckoo Filter: Practically Better Than Bloom, 2014.)
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltide.llm.text import text_bytes
from voltide.session import stored

ENTRIES = 4
MOST_MOVES = 200
#: Rows per index, about: an index is held in a task's memory.
INDEX_ROWS = 500_000


class CuckooIndex:
    """A map from digests to values, with a cuckoo filter in front of bucketed content."""

    def __init__(self, buckets: int = 1024):
        self.count = 0
        self._make(buckets)

    def _make(self, buckets: int) -> None:
        self.mask = buckets - 1  # buckets is a power of two
        self.marks = array("H", bytes(2 * ENTRIES * buckets))
        self.content: dict[int, list[list]] = {}

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> list | None:
        """The stored [digest, value], whose value may be changed in place, or None."""
        mark, first, second = self._place(digest)
        a, b = first * ENTRIES, second * ENTRIES
        if mark in self.marks[a:a + ENTRIES] or mark in self.marks[b:b + ENTRIES]:
            for item in self.content.get(first, ()):
                if item[0] == digest:
                    return item
        return None

    def insert(self, digest: bytes, value) -> None:
        """Add a digest that is not in the index."""
        self.content.setdefault(self._place(digest)[1], []).append([digest, value])
        self.count += 1
        if not self._mark(digest):
            self._grow()

    def _mark(self, digest: bytes) -> bool:
        mark, first, second = self._place(digest)
        for bucket in (first, second):
            for at in range(bucket * ENTRIES, (bucket + 1) * ENTRIES):
                if not self.marks[at]:
                    self.marks[at] = mark
                    return True
        bucket = second
        for move in range(MOST_MOVES):
            at = bucket * ENTRIES + move % ENTRIES
            mark, self.marks[at] = self.marks[at], mark
            bucket = self._other(bucket, mark)
            for at in range(bucket * ENTRIES, (bucket + 1) * ENTRIES):
                if not self.marks[at]:
                    self.marks[at] = mark
                    return True
        return False

    def _grow(self) -> None:
        items, buckets = list(self.items()), self.mask + 1
        while True:
            buckets *= 2
            self._make(buckets)
            for item in items:
                self.content.setdefault(self._place(item[0])[1], []).append(item)
            if all(self._mark(item[0]) for item in items):
                return

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False if it isn't there."""
        if (item := self.find(digest)) is None:
            return False
        mark, first, second = self._place(digest)
        self.content[first].remove(item)
        self.count -= 1
        for bucket in (first, second):
            for at in range(bucket * ENTRIES, (bucket + 1) * ENTRIES):
                if self.marks[at] == mark:
                    self.marks[at] = 0
                    return True
        return True

    def items(self) -> Iterator[list]:
        for items in self.content.values():
            yield from items


def text_digest(texts: Column) -> Column:
    """SHA-256 of each text with A to Z in lower case."""
    @F.pandas_udf("binary")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(x.lower()).digest() for x in texts], dtype=object)
    return digest(texts)


def _index(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Index rows (digest, key, row, size): each digest's largest (key, row) and its number of rows.

    With ``whole``, over all batches of the task, else batch by batch.
    """
    index = CuckooIndex()
    for batch in batches:
        for digest, key, row, size in zip(*(c.to_pylist() for c in batch.columns)):
            last = (key is not None, key, row)
            if (item := index.find(digest)) is None:
                index.insert(digest, (last, size))
            else:
                item[1] = (max(item[1][0], last), item[1][1] + size)
        if not whole:
            yield from _entries(index, batch.schema)
            index = CuckooIndex()
    if whole:
        yield from _entries(index, batch.schema if index.count else None)


def _entries(index: CuckooIndex, schema: pa.Schema | None) -> Iterator[pa.RecordBatch]:
    items = list(index.items())
    for i in range(0, len(items), 10_000):
        rows = [(d, last[1], last[2], size) for d, (last, size) in items[i:i + 10_000]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The duplicates of every row: (key, keep_id, group_size, kept, text_sha256).

    Texts are equal if they are after A to Z are put in lower case; NULL counts as empty.  Of equal
    texts the row with the largest key stays, one of them if that key repeats; NULL keys come last.
    Digests are combined batch by batch before they are dealt to the index's tasks, so a text with
    very many copies reaches its task as few rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"digest binary, key {kind}, row long, size long"
    rows = stored(docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                              text_digest(text_bytes(text)).alias("digest")), "digests")
    combined = rows.select("digest", "key", "row", F.lit(1).cast("long").alias("size")) \
        .mapInArrow(lambda batches: _index(batches, False), schema)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / INDEX_ROWS))
    index = combined.repartition(tasks, "digest").mapInArrow(lambda batches: _index(batches, True), schema) \
        .select("digest", F.col("key").alias("keep_id"), F.col("row").alias("keep_row"), F.col("size").alias("group_size"))
    return rows.join(index, "digest").select(
        F.col("key").alias(key), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
