"""Restock total, latest price, current level and low-stock flag per product, from the restock stream.

The restock measures of every product are kept in one state; each refresh
publishes both warehouse reports and a combined one from it, replacing the
previous snapshots. Restocks that are delivered again count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwise.plans import warehouse as w
from cartwise.plans.dashboard import publish_dashboard, published_report, warehouse_report_builders
from cartwise.schemas import PRODUCT_KEY, WAREHOUSE_LOG
from cartwise.streaming.sources import DEFAULT_REFRESH, with_trigger
from cartwise.streaming.state import StreamedMeasures


def stock_status(measures: DataFrame, limit: int = w.LOW_STOCK_LIMIT) -> DataFrame:
    summary = w.finish_warehouse_summary(measures).select(*PRODUCT_KEY, "total_added")
    stock = w.finish_current_stock(measures, limit)
    return summary.join(stock, PRODUCT_KEY).select(*PRODUCT_KEY, "total_added", "production_price",
                                                   "current_stock", "low_stock")


def start_current_stock(restock_stream: DataFrame, out_dir: str, checkpoint: str,
                        refresh: str | None = DEFAULT_REFRESH, available_now: bool = False,
                        limit: int = w.LOW_STOCK_LIMIT) -> StreamingQuery:
    """Start the query; each batch that brings new restocks republishes warehouse_summary, current_stock and stock_status."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = StreamedMeasures(spark, f"{out_dir}/_state", PRODUCT_KEY, w.restock_measures, w.merge_restock_measures)
        if not state.add(batch, batch_id) and batch_id:
            return
        measures = state.groups.current()
        if measures is None:
            measures = w.restock_measures(spark.createDataFrame([], WAREHOUSE_LOG))
        builders = warehouse_report_builders(measures)
        builders["stock_status"] = lambda: stock_status(measures, limit)
        publish_dashboard(spark, builders, out_dir)

    writer = restock_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, refresh, available_now).start()


def current_stock_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    return published_report(spark, out_dir, "stock_status")
