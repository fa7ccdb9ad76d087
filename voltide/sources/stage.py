"""Stage storage as headed CSV files, one file per symbol.

The folder layout keys each file on the exact symbol (Spark escapes it in the partition
directory name), so 'ABC.A', 'ABC/A' and 'ABC_A' never share a file.  Files keep the symbol
column too, so each one is readable on its own.  Reading binds columns by each
file's own header; empty files contribute no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltide.schemas import RAW_CHAIN, RAW_COLUMNS
from voltide.sources.headed import read_by_header

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FILE_KEY = "file_symbol"
# Written for NULL so an empty string (a contract with no vendor id) stays distinct from NULL.
NULL_TOKEN = "\\N"


def write_stage_csv(chain: DataFrame, path: str) -> None:
    """One headed CSV file per symbol under ``path``, raw columns in declared order.

    A stage file is one writer's output by definition, so each symbol's rows go to one task.
    """
    rows = chain.select(*RAW_COLUMNS).withColumn(FILE_KEY, F.col("symbol"))
    (
        rows.repartition(FILE_KEY)
        .sortWithinPartitions(FILE_KEY, "snapshot_date", "ingest_seq")
        .write.mode("overwrite")
        .partitionBy(FILE_KEY)
        .option("header", True)
        .option("nullValue", NULL_TOKEN)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_CHAIN) -> DataFrame:
    """Read a stage folder by each file's header names and type each column by the declared schema."""
    raw = read_by_header(spark, path, {"nullValue": NULL_TOKEN, "mode": "FAILFAST"})
    if raw is None:
        return spark.createDataFrame([], schema)
    if missing := [name for name in schema.fieldNames() if name not in raw.columns]:
        raise ValueError(f"stage files lack columns: {', '.join(missing)}")
    typed = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            typed.append(F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            typed.append(c.alias(field.name))
        else:
            typed.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*typed)
