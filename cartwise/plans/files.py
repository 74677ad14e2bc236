"""Round trips through CSV files: the catalogue and the order log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.times import parse_order_time
from cartwise.schemas import ORDER_LOG, PRODUCT_MASTER
from cartwise.sources.csv_files import scan_csv, write_snapshot_csv


def scan_dimension_csv(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as CSV with a header row, then load it with its declared schema."""
    write_snapshot_csv(catalog, path)
    return scan_csv(spark, path, PRODUCT_MASTER)


def scan_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load an exported order log with declared types and parse the order time."""
    log = scan_csv(spark, path, ORDER_LOG)
    return log.withColumn("order_time", parse_order_time("order_datetime"))


def log_csv_round_trip(spark: SparkSession, order_log: DataFrame, path: str) -> DataFrame:
    """Export the order log as CSV (replacing any earlier export) and load it back."""
    write_snapshot_csv(order_log.select(*[f.name for f in ORDER_LOG.fields]), path)
    return scan_log_csv(spark, path)

