"""Draw documents that resemble a target text collection, by importance of hashed n-grams.

A text's features are its runs of words, each hashed to one of a fixed number of buckets.  A bucket gains
when the target collection uses it more often than the documents do.  A document's weight is the sum of
the gains of its features; Gumbel noise on top makes taking the highest scores a random draw by weight.
(S. Xie et al., Data Selection for Language Models via Importance Resampling, 2023.)
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltide.functions.ordering import number_rows
from voltide.llm.text import text_bytes
from voltide.session import stored

#: A to Z in lower case; all other ASCII characters but digits and letters blank; the rest as it is.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits, in lower case, and of all characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


def features(found: list[bytes], longest: int) -> list[int]:
    """The crc32 of every run of 1 to ``longest`` words, joined by spaces; a run's hash continues that of the run before."""
    level = list(map(crc32, found))
    out, spaced = level, [b" " + w for w in found[1:]] if longest > 1 else []
    for length in range(1, longest):
        level = list(map(crc32, spaced[length - 1:], level))
        out = out + level
    return out


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Each task sends one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            seen = Counter()
            for t in batch.column(0):
                seen.update(features(words(t.as_py()), longest))
            hashes = np.fromiter(seen.keys(), np.int64, len(seen))
            np.add.at(total, hashes % buckets, np.fromiter(seen.values(), np.int64, len(seen)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = (texts.select(text_bytes(text).alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # at most one row per bucket
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, with one added to each count, rounded down."""
    n, s, t = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             longest: int = 1, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Score all documents and draw ``percent`` of those with at least ``least_words`` words.

    Returns (key, n_words, n_features, weight, score, rank), one row per row of ``docs``; ``rank`` counts the drawn
    ones from 1, the highest score first and the smallest key first among equals, and is NULL for the rest.
    Features are runs of up to ``longest`` words.  Seed and key decide the noise, so reruns agree.  A NULL text has no words, and
    a NULL key counts as an empty one; of an empty target, every bucket is taken as equally likely.
    """
    table = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long, score long")
    def scored(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for k, t in zip(keys, texts):
            found = words(t)
            hashes = features(found, longest)
            weight = int(table[np.array(hashes, np.int64) % buckets].sum())
            h = int.from_bytes(sha256(f"{seed}:{k}".encode()).digest()[:4], "big")
            noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            rows.append((len(found), len(hashes), weight, weight + noise))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"])

    found = stored(docs.select(F.col(key).alias("key"), scored(F.coalesce(F.col(key).cast("string"), F.lit("")), text_bytes(text)).alias("s"))
                   .select("key", "s.*", (F.col("s.n_words") >= least_words).alias("long_enough")), "importance")
    drawn = found.filter("long_enough").count() * percent // 100
    placed = number_rows(found, [F.desc("long_enough"), F.desc("score"), F.col("key"), F.col("weight"), F.col("n_features")], "place")
    return placed.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score",
                         F.when(F.col("long_enough") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
