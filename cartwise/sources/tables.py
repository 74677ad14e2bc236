"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema.

    Selecting columns or filtering afterwards reaches the Parquet scan
    (column pruning and pushed filters), so callers just project what they use.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
