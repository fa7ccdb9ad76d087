"""Readers for folders of per-symbol CSV files written by an earlier, single-machine collector.

Such a folder holds one headed CSV per symbol: raw chain files (one row per contract per fetch,
appended run after run) or daily factor files.  Row order inside a file carries meaning (a
later row is a later arrival, or a correction of an earlier date), so one task reads a file from
start to end and numbers its rows; files are dealt over tasks.

Columns are bound by each file's own header, never by position; absent columns become NULL; every value is
read as text and typed by the library's own lenient parsers, so a bad value becomes NULL
instead of failing the read.  Empty files contribute no rows.  A file that can't be read as CSV is
left out whole, with a warning.  Files are opened by name, because Spark's own readers skip names
that start with an underscore, as those of some index tickers do.
"""

from __future__ import annotations

import csv
import io
import sys
import warnings
from collections.abc import Iterator
from itertools import accumulate, islice, zip_longest
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltide.functions.clean import leading_date, lenient_number
from voltide.schemas import FACTOR_NAMES, FACTOR_ROWS, RAW_CHAIN, RAW_COLUMNS
from voltide.session import files_under

# Tasks receive this module's functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 10_000


def _csv_rows(uri: str) -> Iterator[list[str]]:
    """The header of a CSV file and its rows.  A row with more fields than the header is an error."""
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as source, io.TextIOWrapper(source, "utf-8-sig", newline="") as text:
        reader = csv.reader(text, strict=True)
        names = next(reader, [])
        yield names
        for row in reader:
            if len(row) > len(names):
                raise ValueError(f"line {reader.line_num} has {len(row)} fields, the header {len(names)}")
            if row:
                yield row


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's number of rows, or why it can't be read."""
    for batch in batches:
        rows, problems = [], []
        for uri in batch.column("uri").to_pylist():
            count, problem = 0, None
            try:
                count = sum(1 for _ in _csv_rows(uri)) - 1
            except (OSError, ValueError, csv.Error) as error:
                problem = f"{type(error).__name__}: {error}"
            rows.append(count)
            problems.append(problem)
        yield pa.RecordBatch.from_arrays([batch.column("uri"), pa.array(rows, pa.int64()), pa.array(problems, pa.string())],
                                         ["uri", "rows", "problem"])


def _numbered_text(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """``columns`` of every ``*.csv`` under ``folder`` as text, with file name and row number.

    ``before`` counts the rows of all files that come before the row's own by name.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    uris = [(uri,) for uri in files_under(spark, folder, ".csv")]
    # One row per file.
    counted = sorted(spark.createDataFrame(uris, "uri string").repartition(tasks)
                     .mapInArrow(_count, "uri string, rows long, problem string").collect())
    for file in counted:
        if file.problem:
            warnings.warn(f"skipped {unquote(file.uri)}: {file.problem}", stacklevel=3)
    readable = [f for f in counted if f.rows and not f.problem]
    before = accumulate((f.rows for f in readable), initial=0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("uri").to_pylist(), batch.column("before").to_pylist()):
                rows, done, name = _csv_rows(uri), 0, unquote(uri.rsplit("/", 1)[-1])
                places = {column: i for i, column in enumerate(next(rows))}
                while part := list(islice(rows, BATCH_ROWS)):
                    n, values = len(part), dict(enumerate(zip_longest(*part)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * n), pa.array([start] * n, pa.int64()), pa.array(range(done + 1, done + n + 1), pa.int64()),
                         *[pa.array([v or None for v in values.get(places.get(c), [None] * n)], pa.string()) for c in columns]],
                        ["file_name", "before", "row_num", *columns])
                    done += n

    files = spark.createDataFrame([(f.uri, n) for f, n in zip(readable, before)], "uri string, before long")
    return files.repartition(tasks).mapInArrow(
        read, ", ".join(["file_name string, before long, row_num long", *[f"`{c}` string" for c in columns]]))


def _boolean(c: Column) -> Column:
    lowered = F.lower(F.trim(c))
    return F.when(lowered.isin("true", "1"), F.lit(True)).when(lowered.isin("false", "0"), F.lit(False))


def read_factor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Daily factor CSVs as rows of the ``factor_rows`` layout (date kept as text)."""
    rows = _numbered_text(spark, folder, ["date", "symbol", *FACTOR_NAMES])
    return rows.select("file_name", "row_num", "date", "symbol", *[lenient_number(F.col(name)).alias(name) for name in FACTOR_NAMES]) \
        .select(*FACTOR_ROWS.fieldNames())


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw chain CSVs in the raw schema; ``ingest_seq`` numbers all rows, file after file.

    Numbers are distinct and grow with the row's position in its file, which is what keep-last
    and first-spot need; symbols that shared one legacy file are numbered together.
    """
    rows = _numbered_text(spark, folder, [name for name in RAW_COLUMNS if name != "ingest_seq"])
    typed = []
    for field in RAW_CHAIN.fields:
        name = field.name
        text = F.col(name)
        if name == "ingest_seq":
            typed.append((F.col("before") + F.col("row_num")).alias(name))
        elif isinstance(field.dataType, T.DoubleType):
            typed.append(lenient_number(text).alias(name))
        elif isinstance(field.dataType, T.DateType):
            typed.append(leading_date(text).alias(name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            typed.append(F.try_to_timestamp(F.regexp_replace(text, "T", " ")).cast("timestamp_ntz").alias(name))
        elif isinstance(field.dataType, T.BooleanType):
            typed.append(_boolean(text).alias(name))
        elif name == "contract_symbol":
            typed.append(F.coalesce(text, F.lit("")).alias(name))
        else:
            typed.append(text.alias(name))
    return rows.select(*typed).select(*RAW_COLUMNS)
