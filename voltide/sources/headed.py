"""Folders of headed CSV files whose columns differ in order or number from file to file."""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _with_records_over_lines(spark: SparkSession, folder: str) -> set[str]:
    """Files in which a record may go over several lines: with a line whose quotes don't pair up, or a carriage return."""
    quotes = F.regexp_count(F.regexp_replace("value", r"\\.", ""), F.lit('"'))  # escaped ones don't count
    found = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).option("lineSep", "\n").text(folder) \
        .filter((quotes % 2 == 1) | F.col("value").contains("\r")).select("_metadata.file_path").distinct()
    return {unquote(row.file_path) for row in found.toLocalIterator()}  # at most one row per file


def read_by_header(spark: SparkSession, folder: str, options: dict[str, str] | None = None) -> DataFrame | None:
    """Every row of every ``*.csv`` file under ``folder`` as text, bound by the file's own header.

    Adds ``file_name``.  Files with the same header are read together.  Files without a line contribute nothing; NULL if no
    file has one.

    Large files are divided among tasks, except those in which a record may go over several lines: a task reads these as a whole.
    """
    first = (
        spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).text(folder)
        .select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
        .filter("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    )
    whole = _with_records_over_lines(spark, folder)
    files: dict[tuple[str, bool], list[str]] = {}
    for row in first.toLocalIterator():  # one row per file
        path = unquote(row.file_path)
        files.setdefault((row.header, path in whole), []).append(path)
    out = None
    for (header, as_one), paths in sorted(files.items()):
        names = next(csv.reader([header.lstrip("﻿")]))
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = spark.read.options(**{"header": "true", "multiLine": str(as_one).lower(), **(options or {})}).schema(schema).csv(sorted(paths)) \
            .select("*", F.col("_metadata.file_name").alias("file_name"))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out
