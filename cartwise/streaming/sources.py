"""Stream sources and sinks: Kafka topics, or folders of files offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartwise.schemas import TABLES
from cartwise.sources.tables import table_path

DEFAULT_REFRESH = "30 seconds"
# Files read per micro-batch of a table. Every batch has fixed costs and merges into the stored state, so
# their number should follow the size of a table and not how many files it is in.
BATCH_BYTES = 512 << 20
# Messages repeat the names of their fields and much of their content, which the default codec hardly uses.
MESSAGE_CODEC = "zstd"


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A folder of files as a stream (each new file is read once, in arrival order).

    A micro-batch is limited by its number of files or by their size, not by both.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int | None = BATCH_BYTES) -> DataFrame:
    """The Parquet table ``name`` of a data folder as a stream, whether it is one file or a folder of files.

    A stream's path must be a folder unless it is a pattern, so it is given as
    a pattern that only the table matches.
    """
    return file_stream(spark, table_path(data_dir, name)[:-1] + "[t]", TABLES[name],
                       max_bytes_per_trigger=max_bytes_per_trigger)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to topics from the earliest offset, as topic-message rows.

    Offsets are tracked in the query checkpoint, so a restarted query resumes
    where it stopped. Needs the spark-sql-kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("partition_id"), F.col("offset").alias("offset_id"),
                      F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("payload"))


def publish_to_topic(messages: DataFrame, target: str | dict[str, str]) -> None:
    """Write (topic, key, value) rows to a topic.

    ``target`` is either Kafka producer options (``{"kafka.bootstrap.servers": ...}``)
    or a folder, where messages are appended as Parquet partitioned by topic.
    """
    if isinstance(target, dict):
        messages.select("topic", F.col("key").cast("string"), F.col("value").cast("string")) \
            .write.format("kafka").options(**target).save()
    else:
        messages.write.mode("append").partitionBy("topic").parquet(target, compression=MESSAGE_CODEC)


def with_trigger(writer: DataStreamWriter, refresh: str | None = DEFAULT_REFRESH,
                 available_now: bool = False) -> DataStreamWriter:
    """Processing-time trigger, or drain what is available and stop."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=refresh) if refresh else writer


def write_batch_partition(df: DataFrame, path: str, batch_id: int, codec: str | None = None) -> None:
    """Write one micro-batch's rows under its batch id, replacing that batch only.

    A re-executed batch overwrites its own partition with the same rows, so
    the output never holds a batch twice.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path, compression=codec))


def run_until_drained(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
