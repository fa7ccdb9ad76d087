"""Read an exported dataset from its files alone: calendar, instrument spans and feature vectors.

Feature files hold only values, so a reader places them by the manifests: value i belongs to the i-th
calendar date on or after the instrument's first date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.functions.floatbytes import float32_values
from voltide.operators.features import instrument_manifest_read, manifest_text
from voltide.plans.export import read_manifest_lines
from voltide.schemas import FACTOR_NAMES
from voltide.session import path_exists

SUFFIX = ".day.bin"


def feature_files(spark: SparkSession, root: str, factors: list[str]) -> DataFrame:
    """(dir, factor, length, content) of the files of some factors; unread columns cost nothing."""
    folder = f"{root}/features"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "dir string, factor string, length long, content binary")
    parts = F.split("path", "/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True) \
        .option("pathGlobFilter", f"{{{','.join(factors)}}}{SUFFIX}").load(folder)
    return files.select(F.element_at(parts, -2).alias("dir"), F.replace(F.element_at(parts, -1), F.lit(SUFFIX), F.lit("")).alias("factor"), "length", "content")


def read_dataset(spark: SparkSession, root: str, symbols: DataFrame, factors: list[str]) -> DataFrame:
    """One row per chosen symbol and calendar date in its span, with a column for each factor.

    ``symbols`` has a ``symbol`` column; those that the dataset doesn't list have no rows.
    """
    lines = read_manifest_lines(spark, root)
    calendar = manifest_text(lines, "calendar").select(F.to_date("line").alias("date"))
    spans = instrument_manifest_read(lines).join(symbols.select("symbol").distinct(), "symbol", "left_semi") \
        .select("symbol", F.lower("symbol").alias("dir"), F.to_date("start_text").alias("first"), F.to_date("end_text").alias("last"))
    days = spans.filter("first <= last").select("symbol", "dir", F.explode(F.sequence("first", "last")).alias("date")) \
        .join(F.broadcast(calendar), "date") \
        .withColumn("place", F.row_number().over(Window.partitionBy("symbol").orderBy("date")) - 1)
    vectors = feature_files(spark, root, factors).join(spans.select("dir").distinct(), "dir", "left_semi") \
        .groupBy("dir").agg(*[F.max(F.when(F.col("factor") == f, F.col("content"))).alias(f) for f in factors])
    values = vectors.select("dir", F.posexplode(F.arrays_zip(*[F.coalesce(float32_values(f), F.array().cast("array<float>")).alias(f) for f in factors])).alias("place", "value"))
    return days.join(values, ["dir", "place"], "left").select(
        "symbol", "date", *[F.nullif(F.col("value")[f].cast("double"), F.lit(float("nan"))).alias(f) for f in factors])


def dataset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per listed instrument and factor, whether its file is there and as long as its span on the calendar.

    Instruments that an overlay kept from an older dataset may have no file, and a widened span
    makes a reader misplace values.
    """
    lines = read_manifest_lines(spark, root)
    # One line per session: as long as the calendar.
    calendar = manifest_text(lines, "calendar").agg(F.collect_list("line")).scalar()
    listed = instrument_manifest_read(lines).withColumn("_calendar", calendar).select(
        "symbol", F.lower("symbol").alias("dir"),
        F.size(F.filter("_calendar", lambda day: (day >= F.col("start_text")) & (day <= F.col("end_text")))).cast("long").alias("expected"),
        F.explode(F.array(*[F.lit(f) for f in FACTOR_NAMES])).alias("factor"))
    files = feature_files(spark, root, FACTOR_NAMES).select("dir", "factor", F.floor(F.col("length") / 4).alias("actual"))
    status = F.when(F.col("actual").isNull(), "missing").when(F.col("actual") == F.col("expected"), "ok").otherwise("length")
    return listed.join(files, ["dir", "factor"], "left").select("symbol", "factor", "expected", "actual", status.alias("status"))
