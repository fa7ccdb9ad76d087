"""Typed readers for the stored Parquet tables.

Each table lives at ``<folder>/<name>.parquet``.  The declared schema is always passed so a
ticker such as ``0700`` never becomes a number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voltide.schemas import TABLES, require_vendor_columns


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (columns bound by name)."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def chain_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chain_snapshots")


def fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_attempts")


def vendor_chain_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed vendor rows; files without a required column are refused."""
    require_vendor_columns(spark.read.parquet(table_path(folder, "vendor_chain_rows")).columns)
    return read_table(spark, folder, "vendor_chain_rows")


def factor_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "factor_rows")


def universe_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "universe_lines")


def manifest_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manifest_lines")


def exchange_closures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exchange_closures")
