"""Both topics drained into their logs, and the dashboard refreshed from the logs by the clock.

Two queries share the work. One appends the new messages of both topics to the
logs; the other refreshes all reports at a fixed interval, whether or not messages
arrive. A refresh that fails, even while the logs are read, is recorded and tried
again at the next tick. It neither stops the ingestion nor touches the reports
published before.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.functions.events import ORDERS_TOPIC, RESTOCKS_TOPIC
from cartwise.plans.dashboard import ALL_REPORTS, WAREHOUSE_REPORTS, dashboard_refresh, manifest, record_refresh
from cartwise.schemas import ORDER_LOG, WAREHOUSE_LOG
from cartwise.sources.csv_files import ensure_table
from cartwise.streaming.ingest import ingest_batch
from cartwise.streaming.sources import DEFAULT_REFRESH, with_trigger


def _logs(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.schema(ORDER_LOG).parquet(f"{out_dir}/order_log"),
            spark.read.schema(WAREHOUSE_LOG).parquet(f"{out_dir}/warehouse_log"))


def refresh_from_logs(spark: SparkSession, out_dir: str, change: Callable[[dict], dict] = lambda builders: builders) -> DataFrame:
    """Publish all reports under ``out_dir/dashboard``; returns the manifest. See ``dashboard_refresh`` for ``change``."""
    try:
        orders, restocks = _logs(spark, out_dir)
    except Exception:
        record_refresh(spark, [(report, None, "failed") for report in ALL_REPORTS], f"{out_dir}/dashboard")
        raise
    return dashboard_refresh(spark, orders, restocks, f"{out_dir}/dashboard", change)


def refresh_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each report's latest refresh, with the number of rows in the log that it was made from."""
    orders, restocks = (log.agg(F.count(F.lit(1))).scalar() for log in _logs(spark, out_dir))
    rows = F.when(F.col("report").isin(WAREHOUSE_REPORTS), restocks).otherwise(orders)
    return manifest(spark, f"{out_dir}/dashboard").select("report", rows.alias("source_rows"), "row_count", "status")


def start_ingestion(message_stream: DataFrame, out_dir: str, checkpoint: str, refresh: str | None = DEFAULT_REFRESH,
                    available_now: bool = False) -> StreamingQuery:
    """Start appending both topics to ``order_log`` and ``warehouse_log`` in ``out_dir``, with rejects beside them."""
    spark = message_stream.sparkSession
    ensure_table(spark, f"{out_dir}/order_log", ORDER_LOG)
    ensure_table(spark, f"{out_dir}/warehouse_log", WAREHOUSE_LOG)

    def process(batch: DataFrame, _: int) -> None:
        ingest_batch(batch, ORDERS_TOPIC, f"{out_dir}/order_log", f"{out_dir}/order_rejects")
        ingest_batch(batch, RESTOCKS_TOPIC, f"{out_dir}/warehouse_log", f"{out_dir}/restock_rejects")

    writer = message_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return with_trigger(writer, refresh, available_now).start()


def start_refreshes(spark: SparkSession, out_dir: str, checkpoint: str, refresh: str = DEFAULT_REFRESH,
                    change: Callable[[dict], dict] = lambda builders: builders) -> StreamingQuery:
    """Start refreshing the dashboard every ``refresh`` of processing time."""
    def tick(batch: DataFrame, _: int) -> None:
        try:
            refresh_from_logs(batch.sparkSession, out_dir, change)
        except Exception:
            logging.getLogger(__name__).exception("the dashboard was not refreshed; the next tick tries again")

    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return with_trigger(clock.writeStream.option("checkpointLocation", checkpoint).foreachBatch(tick), refresh).start()


def start_consumer(message_stream: DataFrame, out_dir: str, checkpoint: str, refresh: str = DEFAULT_REFRESH) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries: the ingestion and the refreshes."""
    return (start_ingestion(message_stream, out_dir, f"{checkpoint}/ingestion", refresh),
            start_refreshes(message_stream.sparkSession, out_dir, f"{checkpoint}/refreshes", refresh))
