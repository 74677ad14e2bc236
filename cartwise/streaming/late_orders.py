"""Order count and revenue per event date and hour, revised as late orders arrive.

There is no watermark: a bucket never closes, so an order counts however late it
is. Orders that are delivered again count once. Each micro-batch's revised buckets
are also appended to a change table under the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.functions.money import cents_to_amount
from cartwise.operators.measures import order_facts
from cartwise.streaming.sources import DEFAULT_REFRESH, with_trigger, write_batch_partition
from cartwise.streaming.state import StreamedMeasures

BUCKET = ["date", "hour"]


def dated_orders(orders: DataFrame) -> DataFrame:
    """What the buckets need of each order with a valid time."""
    return order_facts(orders).filter(F.col("date").isNotNull()).select("seq", "date", F.col("hour").cast("int").alias("hour"), "revenue_cents")


def late_order_buckets(dated: DataFrame) -> DataFrame:
    return dated.groupBy(*BUCKET).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("revenue_cents"))


def _state(spark: SparkSession, out_dir: str) -> StreamedMeasures:
    return StreamedMeasures(spark, f"{out_dir}/_state", BUCKET, late_order_buckets,
                            lambda rows: rows.groupBy(*BUCKET).agg(*[F.sum(c).alias(c) for c in ("order_count", "revenue_cents")]))


def start_late_orders(order_stream: DataFrame, out_dir: str, checkpoint: str,
                      refresh: str | None = DEFAULT_REFRESH, available_now: bool = False) -> StreamingQuery:
    """Start the bucket query; revisions go to ``out_dir/changes``."""
    def save(batch: DataFrame, batch_id: int) -> None:
        state = _state(batch.sparkSession, out_dir)
        # Several steps read a batch, and each would read and parse its files again.
        batch.persist()
        try:
            if state.add(batch, batch_id):
                revised = batch.select(*BUCKET).distinct()
                write_batch_partition(state.groups.current().join(revised, BUCKET, "left_semi"), f"{out_dir}/changes", batch_id)
        finally:
            batch.unpersist()

    writer = dated_orders(order_stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(save)
    return with_trigger(writer, refresh, available_now).start()


def late_orders_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current value of every bucket."""
    current = _state(spark, out_dir).groups.current()
    if current is None:
        current = spark.createDataFrame([], "date DATE, hour INT, order_count BIGINT, revenue_cents BIGINT")
    return current.select("date", "hour", "order_count", cents_to_amount("revenue_cents").alias("revenue"))
