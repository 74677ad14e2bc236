"""The order side as a stream: take orders against stock, price them, and publish orders and restocks.

Each micro-batch reads the catalogue afresh, so a changed price applies from the
next batch on. Its messages for both topics are first written to an outbox under
the batch id and published from there; a marker then says that the batch is out.
So a batch that runs again, or orders that are delivered again, publish nothing new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.functions.events import ORDERS_TOPIC, RESTOCKS_TOPIC, encode_event
from cartwise.operators.ledger import DEFAULT_BLOCK_SIZE, DEFAULT_POLICY, StockPolicy, catalog_products
from cartwise.plans.inventory import PRICED_ORDER_FIELDS, priced_orders
from cartwise.plans.lookups import enrich_orders
from cartwise.sources.versions import Versions
from cartwise.streaming.sources import DEFAULT_REFRESH, MESSAGE_CODEC, publish_to_topic, with_trigger, write_batch_partition
from cartwise.streaming.state import SeenRows, one_of_each
from cartwise.streaming.stock_ledger import applied_orders, restock_messages

RESTOCK_FIELDS = [("old_warehouse_quantity", "bigint"), ("new_warehouse_quantity", "bigint")]


def start_producer(order_stream: DataFrame, read_catalog: Callable[[], DataFrame], contacts: DataFrame, ship_tariffs: DataFrame,
                   out_dir: str, checkpoint: str, brokers: dict[str, str] | None = None, policy: StockPolicy = DEFAULT_POLICY,
                   refresh: str | None = DEFAULT_REFRESH, available_now: bool = False, block_size: int = DEFAULT_BLOCK_SIZE) -> StreamingQuery:
    """Start publishing; messages are kept in ``out_dir/outbox`` and sent to Kafka if its options (``brokers``) are given.

    Only if a process ends between sending a batch to Kafka and marking it as sent
    is the batch sent again.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sent = Versions(spark, f"{out_dir}/_sent")
        products = catalog_products(read_catalog())
        rows = one_of_each(batch)
        with applied_orders(rows, batch_id, products, f"{out_dir}/_state", policy, block_size) as ledger:
            orders = priced_orders(rows, ledger, contacts, products, ship_tariffs).select(
                F.lit(ORDERS_TOPIC).alias("topic"), F.col("seq").cast("string").alias("key"), encode_event([name for name, _ in PRICED_ORDER_FIELDS]).alias("value"))
            write_batch_partition(orders.unionByName(restock_messages(ledger, products)), f"{out_dir}/outbox", batch_id, MESSAGE_CODEC)
        if brokers and batch_id not in sent.committed():
            publish_to_topic(spark.read.parquet(f"{out_dir}/outbox").filter(F.col("batch_id") == batch_id), brokers)
            sent.commit(batch_id, {})

    writer = order_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return with_trigger(writer, refresh, available_now).start()


def published_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every message in the outbox with its topic, the ``seq`` of its order and its decoded fields."""
    fields = ", ".join(f"{name} {kind}" for name, kind in PRICED_ORDER_FIELDS + RESTOCK_FIELDS)
    messages = spark.read.schema("topic STRING, key STRING, value STRING").parquet(f"{out_dir}/outbox")
    return messages.select("topic", F.col("key").cast("long").alias("seq"), F.from_json("value", fields, {"mode": "FAILFAST"}).alias("event")).select(
        "topic", "seq", "event.*")


def start_order_enrichment(order_stream: DataFrame, read_catalog: Callable[[], DataFrame], ship_tariffs: DataFrame, out_dir: str, checkpoint: str,
                           refresh: str | None = DEFAULT_REFRESH, available_now: bool = False) -> StreamingQuery:
    """Start adding catalogue prices and delivery fees to orders, in ``out_dir/orders``; each order once."""
    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = SeenRows(batch.sparkSession, f"{out_dir}/_seen").take(batch, batch_id)
        write_batch_partition(enrich_orders(fresh, read_catalog(), ship_tariffs), f"{out_dir}/orders", batch_id)

    writer = order_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return with_trigger(writer, refresh, available_now).start()
