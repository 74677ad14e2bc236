"""The stock rule applied to orders as they stream in.

Each micro-batch runs the batch ledger (``cartwise.operators.ledger``) over
its orders, so a product with a large share of a batch is still split into
blocks of seq and never held by one task. What carries from batch to batch is
one row per product: its stock and the last seq it processed. That state is a
table written under each batch id; a batch reads the latest version written
before it, so a re-executed batch reads the same state and rewrites the same
outputs. Orders at or below a product's last processed seq (a replayed batch)
change nothing and yield no row. The stream's own checkpoint records which
input each batch id covers, so a restart resumes after the last batch.

Each batch writes its ledger rows under its batch id and publishes one
restock message per restocking order to the restock topic.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.functions.events import RESTOCKS_TOPIC, encode_event
from cartwise.operators.ledger import (
    DEFAULT_BLOCK_SIZE, DEFAULT_POLICY, LEDGER_COLUMNS, PID, StockPolicy, catalog_products,
    processed_orders, run_ledger,
)
from cartwise.schemas import PRODUCT_KEY
from cartwise.streaming.sources import DEFAULT_REFRESH, MESSAGE_CODEC, publish_to_topic, with_trigger, write_batch_partition
from cartwise.streaming.state import one_of_each


def latest_state(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame | None:
    """Per-product (stock, last_seq) as written by the latest batch before ``batch_id``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(state_path)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    versions = spark.read.parquet(state_path)
    latest = versions.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if latest is None:
        return None
    return versions.filter(F.col("batch_id") == latest).select(PID, "stock", "last_seq")


def restock_messages(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Restock events of ledger rows as (topic, key, value) JSON messages."""
    events = (ledger.filter(F.col("restocked"))
              .join(products.select(PID, *PRODUCT_KEY, F.col("catalog_production_price").alias("production_price")),
                    PID)
              .select("seq", *PRODUCT_KEY, "production_price",
                      F.col("stock_before").alias("old_warehouse_quantity"),
                      F.col("stock_after").alias("new_warehouse_quantity")))
    fields = [*PRODUCT_KEY, "production_price", "old_warehouse_quantity", "new_warehouse_quantity"]
    return events.select(F.lit(RESTOCKS_TOPIC).alias("topic"), F.col("seq").cast("string").alias("key"),
                         encode_event(fields).alias("value"))


@contextmanager
def applied_orders(batch: DataFrame, batch_id: int, products: DataFrame, state_path: str, policy: StockPolicy = DEFAULT_POLICY,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> Iterator[DataFrame]:
    """The ledger rows of one micro-batch (one row of each ``seq``), continuing from the saved state; the new state is saved after their use."""
    previous = latest_state(batch.sparkSession, state_path, batch_id)
    rows = processed_orders(batch, products, policy, block_size, carried=previous)
    ledger = run_ledger(rows, block_size).persist()
    try:
        yield ledger
        latest = ledger.groupBy(PID).agg(F.max_by("stock_after", "seq").alias("stock"),
                                         F.max("seq").alias("last_seq"))
        state = latest
        if previous is not None:
            state = previous.join(latest, PID, "left_anti").unionByName(latest)
        write_batch_partition(state, state_path, batch_id)
    finally:
        ledger.unpersist()


def ledger_batch(batch: DataFrame, batch_id: int, products: DataFrame, out_dir: str,
                 restock_target: str | dict[str, str], policy: StockPolicy = DEFAULT_POLICY,
                 block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """Apply the rule to one micro-batch of orders and publish its restocks."""
    with applied_orders(one_of_each(batch), batch_id, products, f"{out_dir}/_state", policy, block_size) as ledger:
        write_batch_partition(ledger.select(PID, *LEDGER_COLUMNS), f"{out_dir}/ledger", batch_id)
        messages = restock_messages(ledger, products)
        if isinstance(restock_target, str):
            write_batch_partition(messages, restock_target, batch_id, MESSAGE_CODEC)
        else:
            publish_to_topic(messages, restock_target)


def start_stream_stock_ledger(order_stream: DataFrame, catalog: DataFrame, out_dir: str, checkpoint: str,
                              restock_target: str | dict[str, str] | None = None,
                              policy: StockPolicy = DEFAULT_POLICY, refresh: str | None = DEFAULT_REFRESH,
                              available_now: bool = False, block_size: int = DEFAULT_BLOCK_SIZE) -> StreamingQuery:
    """Start the ledger; rows go to ``out_dir/ledger``, restocks to ``restock_target``."""
    target = restock_target or f"{out_dir}/restock_topic"
    products = catalog_products(catalog)

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger_batch(batch, batch_id, products, out_dir, target, policy, block_size)

    orders = order_stream.select("seq", *PRODUCT_KEY, "quantity")
    writer = orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return with_trigger(writer, refresh, available_now).start()


def ledger_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/ledger").select(*LEDGER_COLUMNS)
