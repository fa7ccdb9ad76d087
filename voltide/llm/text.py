"""Documents as the operators read them, and the words of a text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def text_bytes(text: str | Column = "text") -> Column:
    """A text column as bytes, for Python code; NULL counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def words(text: bytes) -> list[bytes]:
    """The words of a text: runs of bytes other than ASCII white space, A to Z in lower case."""
    return text.lower().split()


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold number: crc32 of the id written as text, modulo ``folds``.  NULL ids: fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))
