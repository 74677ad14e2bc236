"""Batch appends to the order and warehouse logs, safe to repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from cartwise.plans.ingestion import arrival_seq, order_ingestion, restock_ingestion
from cartwise.schemas import ORDER_LOG, WAREHOUSE_LOG
from cartwise.sources.csv_files import ensure_table


def append_new_rows(spark: SparkSession, rows: DataFrame, log_path: str, schema) -> int:
    """Append the rows whose seq the log does not hold yet; returns how many were appended.

    seq is derived from the delivery (partition, offset), so appending the
    same messages again adds nothing. The log's seq column is the only part of
    it that is read, and the anti-join shuffles seq values only.
    """
    ensure_table(spark, log_path, schema)
    span = rows.agg(F.min("seq"), F.max("seq")).first()
    if span[0] is None:
        return 0
    existing = spark.read.schema(schema).parquet(log_path).select("seq").filter(F.col("seq").between(*span))
    new = rows.join(existing, "seq", "left_anti").select(*[f.name for f in schema.fields])
    appended = Observation("appended")
    new.observe(appended, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(log_path)
    return int(appended.get["rows"])


def append_order_log(spark: SparkSession, topic_messages: DataFrame, log_path: str) -> int:
    """Decode order messages and append the new ones to the order log."""
    decoded = order_ingestion(topic_messages).withColumn("seq", arrival_seq())
    return append_new_rows(spark, decoded, log_path, ORDER_LOG)


def append_warehouse_log(spark: SparkSession, topic_messages: DataFrame, log_path: str) -> int:
    """Decode restock messages and append the new ones to the warehouse log."""
    decoded = restock_ingestion(topic_messages).withColumn("seq", arrival_seq())
    return append_new_rows(spark, decoded, log_path, WAREHOUSE_LOG)


