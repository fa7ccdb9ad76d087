"""Benchmark items inside documents: size-partitioned MinHash containment search.

Items are short and documents long, so the Jaccard similarity of the two says nothing; what counts
is the share of an item's shingles that a document holds.  Items are partitioned by their number of
shingles.  Each partition has a sketch depth, and an item's sketch is that many of its smallest
shingle hashes.  The depth is one more than the number of shingles that a match may lack, so every
match shares a sketch value with the document.  Candidates are verified by their exact shingles.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltide.llm.text import text_bytes

_PUNCTUATION = string.punctuation.encode()
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return text.decode(errors="replace").lower().encode(errors="replace").translate(None, _PUNCTUATION).split()


def _hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` word ids."""
    out = np.zeros(max(len(ids) - width + 1, 0), np.uint64)
    for j in range(width):
        out = (out * _FACTOR) ^ (ids[j:j + len(out)] + (out >> np.uint64(29)))
    return (out ^ (out >> np.uint64(32))) * _FACTOR


class ItemIndex:
    """Sketches of a block of items, searched with one document at a time."""

    def __init__(self, items: list[tuple[object, bytes]], width: int = 5, threshold: float = 0.8):
        self.threshold = threshold
        self.same: dict[tuple[bytes, ...], list] = defaultdict(list)
        for key, text in items:
            if found := tuple(plain_words(text)):
                self.same[found].append(key)
        self.ids = {w: xxhash.xxh64_intdigest(w) | 1 for found in self.same for w in found}
        self.shingles: list[tuple[list, set]] = []
        sketches: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for found, keys in self.same.items():
            n = min(width, len(found))
            held = {found[i:i + n] for i in range(len(found) - n + 1)}
            largest = 2 ** math.ceil(math.log2(len(held)))  # of the item's size partition
            depth = largest - math.ceil(threshold * largest) + 1
            ids = np.fromiter(map(self.ids.__getitem__, found), np.uint64, len(found))
            for value in np.unique(_hashes(ids, n))[:depth].tolist():
                sketches[n][value].append(len(self.shingles))
            self.shingles.append((keys, held))
        self.sketches = {n: (np.array(sorted(s), np.uint64), dict(s)) for n, s in sketches.items()}

    def search(self, text: bytes) -> list[tuple[object, float]]:
        """(item key, contained share) for all items with at least the threshold's share in ``text``."""
        found = plain_words(text)
        ids = np.fromiter(map(self.ids.get, found, repeat(0)), np.uint64, len(found))
        out = []
        for n, (values, items) in self.sketches.items():
            known = np.convolve(ids != 0, np.ones(n, np.int64), "valid") == n if len(ids) >= n else np.zeros(0, bool)
            at = np.flatnonzero(known)
            if not len(at):
                continue
            hashes = _hashes(ids, n)[at]
            place = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
            hits = {i for h in set(hashes[values[place] == hashes].tolist()) for i in items[h]}
            if hits:
                held = {tuple(found[i:i + n]) for i in at.tolist()}
                for i in sorted(hits):
                    keys, wanted = self.shingles[i]
                    if (share := len(wanted & held) / len(wanted)) >= self.threshold:
                        out += [(k, share) for k in keys]
        return out

    def held(self, texts: Column, key_type: str) -> Column:
        """The items in each text of a column, with the contained share."""
        @F.pandas_udf(f"array<struct<item:{key_type},containment:double>>")
        def search(texts: pd.Series) -> pd.Series:
            return pd.Series([[{"item": k, "containment": s} for k, s in self.search(x)] for x in texts], dtype=object)
        return search(texts)


def item_blocks(items: DataFrame, key: str = "item_id", text: str = "text", block_mb: int = 16) -> Iterator[list]:
    """The items, in blocks of about ``block_mb`` MB of text, read one block at a time."""
    block, size = [], 0
    for row in items.select(F.col(key).alias("key"), text_bytes(text).alias("text")).toLocalIterator():
        block.append((row.key, bytes(row.text)))
        size += len(row.text)
        if size >= block_mb << 20:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Rows (key, item key, containment) for each item that a document holds.

    An item is held if at least ``threshold`` of its distinct shingles of ``width`` words occur in the
    document; an item with fewer words is one shingle.  Items without words are never held.
    Items are the query set: each block of them is searched in all documents, in one pass.
    """
    kind, item_kind = docs.schema[key].dataType, items.schema[item_key].dataType
    found = docs.sparkSession.createDataFrame([], f"`{key}` {kind.simpleString()}, `{item_key}` {item_kind.simpleString()}, containment double")
    for block in item_blocks(items, item_key, item_text):
        index = ItemIndex(block, width, threshold)
        found = found.union(docs.select(F.col(key), F.explode(index.held(text_bytes(text), item_kind.simpleString())).alias("held"))
                            .select(key, "held.item", "held.containment"))
    return found


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold an item."""
    for block in item_blocks(items, item_key, item_text):
        index = ItemIndex(block, width, threshold)
        docs = docs.filter(F.size(index.held(text_bytes(text), items.schema[item_key].dataType.simpleString())) == 0)
    return docs
