"""Draining the two topics into the order and warehouse logs.

Each micro-batch is checked and decoded; good messages are appended to the log,
bad ones (with reason and first failing field) to a rejects table. A delivery is
known by its partition and offset: copies within the batch are dropped, and
deliveries that the log or the rejects table already holds are left out. So late
partitions lose nothing, and a restart or a batch that Spark runs again repeats
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartwise.functions.events import ORDERS_TOPIC, RESTOCKS_TOPIC, TOPIC_FIELDS, decoded_fields
from cartwise.plans.ingestion import arrival_seq, checked_messages, delivery_of_seq
from cartwise.plans.logs import append_new_rows
from cartwise.schemas import ORDER_LOG, TOPIC_MESSAGES, WAREHOUSE_LOG
from cartwise.sources.csv_files import ensure_table
from cartwise.streaming.sources import DEFAULT_REFRESH, with_trigger

REJECTS = StructType([StructField("seq", LongType()), *TOPIC_MESSAGES.fields[:4], StructField("reason", StringType()),
                      StructField("field", StringType()), TOPIC_MESSAGES["payload"]])


def ingest_batch(messages: DataFrame, topic: str, log_path: str, rejects_path: str) -> None:
    """Append the new deliveries of ``topic`` among ``messages`` to the log or the rejects table."""
    spark = messages.sparkSession
    decoded = (checked_messages(messages, topic)
               .select("topic", "partition_id", "offset_id", "received_at", "reason", "field", "payload",
                       *decoded_fields(TOPIC_FIELDS[topic]))
               .dropDuplicates(["partition_id", "offset_id"]).withColumn("seq", arrival_seq()).persist())
    accepted = decoded.filter(F.col("reason").isNull())
    if topic == ORDERS_TOPIC:
        accepted = accepted.withColumnRenamed("date_of_order", "order_datetime")
    append_new_rows(spark, accepted, log_path, ORDER_LOG if topic == ORDERS_TOPIC else WAREHOUSE_LOG)
    append_new_rows(spark, decoded.filter(F.col("reason").isNotNull()), rejects_path, REJECTS)
    decoded.unpersist()


def stored_orders(spark: SparkSession, log_path: str, rejects_path: str) -> DataFrame:
    """Every stored order delivery: logged ones with their fields, rejected ones with reason and field."""
    log, rejects = spark.read.schema(ORDER_LOG).parquet(log_path), spark.read.schema(REJECTS).parquet(rejects_path)
    logged = log.select(*delivery_of_seq(), F.lit("logged").alias("status"), *[c for c in log.columns if c != "seq"])
    rejected = rejects.select("partition_id", "offset_id", F.lit("rejected").alias("status"), "reason", "field")
    stored = logged.unionByName(rejected, allowMissingColumns=True)
    first = ["partition_id", "offset_id", "status", "reason", "field"]
    return stored.select(*first, *[c for c in stored.columns if c not in first])


def start_topic_ingestion(spark: SparkSession, message_stream: DataFrame, topic: str, log_path: str,
                          rejects_path: str, checkpoint_root: str, refresh: str | None = DEFAULT_REFRESH,
                          available_now: bool = False) -> StreamingQuery:
    """Start the ingestion of one topic; creates the empty log and rejects table first if missing."""
    ensure_table(spark, log_path, ORDER_LOG if topic == ORDERS_TOPIC else WAREHOUSE_LOG)
    ensure_table(spark, rejects_path, REJECTS)
    writer = (message_stream.writeStream.option("checkpointLocation", checkpoint_root)
              .foreachBatch(lambda batch, _: ingest_batch(batch, topic, log_path, rejects_path)))
    return with_trigger(writer, refresh, available_now).start()


def start_order_ingestion(spark: SparkSession, message_stream: DataFrame, log_path: str, rejects_path: str,
                          checkpoint_root: str, **kwargs) -> StreamingQuery:
    return start_topic_ingestion(spark, message_stream, ORDERS_TOPIC, log_path, rejects_path,
                                 checkpoint_root, **kwargs)


def start_restock_ingestion(spark: SparkSession, message_stream: DataFrame, log_path: str, rejects_path: str,
                            checkpoint_root: str, **kwargs) -> StreamingQuery:
    return start_topic_ingestion(spark, message_stream, RESTOCKS_TOPIC, log_path, rejects_path,
                                 checkpoint_root, **kwargs)
