"""Near-duplicate documents by SimHash, found through covering locality-sensitive hashing.

A fingerprint has 64 bits; texts are linked when at most ``radius`` bits differ.  Bit ``i`` gets a
non-zero vector of radius + 1 bits, and there is one table for each non-zero vector ``v``: its mask
keeps the bits whose vector has an odd product with ``v``.  For any ``radius`` differing bits
some ``v`` is orthogonal to all their vectors, and in that table both fingerprints have the same
key.  So no linked pair is ever missed.  (R. Pagh, CoveringLSH, 2018.)
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltide.llm.components import components
from voltide.llm.text import text_bytes, words
from voltide.session import stored

BITS = 64
#: For each byte value its bits, highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLANES = np.arange(8) * 256


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash over the text's shingles of ``width`` words, repeats counted, as a signed long.

    A bit is 1 if it is set in over half of the shingles' XXH64 values (seed 42).  A text with
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(width, len(found)) - 1:] - 1).tolist()
    digest, seed = xxhash.xxh64_digest, 42
    hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in zip(starts, stops)]), np.uint8)
    counts = np.bincount((hashes.reshape(-1, 8) + _PLANES).ravel(), minlength=2048).reshape(8, 256)
    majority = (counts @ _BYTE_BITS).ravel() * 2 > len(stops)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(width: int = 3):
    """A column function from text bytes to the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, width) for x in texts], dtype="int64")
    return of


def covering_masks(radius: int) -> list[int]:
    """The tables' bit masks, as signed longs."""
    vectors = range(1, 2 ** (radius + 1))
    masks = [sum(1 << i for i in range(BITS) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links(prints: DataFrame, radius: int = 2, bucket_limit: int = 64) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints (column ``fp``) within ``radius`` bits.

    Buckets of up to ``bucket_limit`` fingerprints are compared pair by pair.  In larger ones each
    fingerprint is listed under all values within half the radius: two fingerprints within the
    radius share such a value, and each is linked to the smallest one listed there, which gives
    the same components without forming the bucket's pairs.  ``radius`` must be even.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in covering_masks(radius)])
    keyed = prints.select("fp", F.posexplode(keys).alias("mask", "key"))
    sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(keyed.join(sizes, ["mask", "key"]), "buckets")
    few = shared.filter(F.col("size") <= bucket_limit)
    pairs = (few.select("mask", "key", F.col("fp").alias("a"))
             .join(few.select("mask", "key", F.col("fp").alias("b")), ["mask", "key"])
             .filter("a < b").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b"))
    flips = [sum(1 << i for i in c) for n in range(radius // 2 + 1) for c in combinations(range(BITS), n)]
    near = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in flips])
    listed = (shared.filter(F.col("size") > bucket_limit).select("fp").distinct()
              .select("fp", F.explode(near).alias("flip"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")))
    first = listed.groupBy("value").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return pairs.union(listed.join(first, "value").filter("fp <> b").select(F.col("fp").alias("a"), "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                    radius: int = 2) -> DataFrame:
    """The near-duplicate class of every row: (key, fp, component_id).

    ``component_id`` is the smallest key that is reachable over links, the row's own included; NULL
    only where all keys of the class are NULL.  Equal texts have equal fingerprints and are
    linked once, as one fingerprint.  Texts that are NULL or have no word are one class.
    """
    printed = stored(docs.select(F.col(key).alias("key"), fingerprints(width)(text_bytes(text)).alias("fp")), "prints")
    classes = classes_of(printed, radius)
    return printed.join(classes, "fp").select(F.col("key").alias(key), "fp", "component_id")


def classes_of(printed: DataFrame, radius: int) -> DataFrame:
    """(fp, component_id) for rows (key, fp)."""
    distinct = stored(printed.groupBy("fp").agg(F.min("key").alias("key")), "distinct-prints")
    found = components(links(distinct, radius))
    rooted = distinct.join(found, distinct["fp"] == found["node"], "left") \
        .select("fp", "key", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    return rooted.join(smallest, "root").select("fp", "component_id")


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that with the smallest key, NULL last."""
    columns = docs.columns
    numbered = stored(docs.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("n"),
                                  fingerprints(width)(text_bytes(text)).alias("fp")), "numbered")
    light = numbered.select(F.col("n").alias("key"), "fp", F.col("row")[key].alias("id"))
    classes = classes_of(light.select("key", "fp"), radius).withColumnRenamed("component_id", "class")
    # Smallest id first, then the smallest row number among rows with that id.
    member = light.join(classes, "fp")
    ids = member.groupBy("class").agg(F.min("id").alias("first"))
    kept = (member.join(ids, "class").filter(F.col("id").eqNullSafe(F.col("first")))
            .groupBy("class").agg(F.min("key").alias("n")).select("n"))
    return numbered.join(kept, "n", "left_semi").select("row.*")
