"""The fourteen order reports kept current while orders stream in.

The four base aggregates of the batch dashboard are kept as state here. Each
refresh (every 30 seconds of processing time by default) merges the groups that
new orders touch and publishes every report from the state, replacing its previous
snapshot. Its cost follows the number of groups, not the length of the history.
Orders that are delivered again count once. ``refresh_dashboard`` publishes from
the state as it is, for an idle stream or after a refresh that failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwise.operators.measures import ORDER_GRAINS, base_aggregates, merge, order_facts
from cartwise.plans.dashboard import DASHBOARD_MEASURES, manifest, order_report_builders, publish_dashboard
from cartwise.schemas import ORDER_LOG
from cartwise.streaming.sources import DEFAULT_REFRESH, with_trigger
from cartwise.streaming.state import StreamedMeasures

__all__ = ["manifest", "refresh_dashboard", "start_stream_dashboard"]

GROUP = ["grain", *dict.fromkeys(key for keys in ORDER_GRAINS.values() for key in keys)]


def _base(orders: DataFrame) -> DataFrame:
    return base_aggregates(order_facts(orders), DASHBOARD_MEASURES)


def _state(spark: SparkSession, out_dir: str) -> StreamedMeasures:
    return StreamedMeasures(spark, f"{out_dir}/_state", GROUP, _base, lambda rows: merge(rows, GROUP, DASHBOARD_MEASURES))


def refresh_dashboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """Publish all order reports from the current state; returns the manifest."""
    base = _state(spark, out_dir).groups.current()
    if base is None:
        base = _base(spark.createDataFrame([], ORDER_LOG))
    return publish_dashboard(spark, order_report_builders(spark, base), out_dir)


def start_stream_dashboard(order_stream: DataFrame, out_dir: str, checkpoint: str,
                           refresh: str | None = DEFAULT_REFRESH, available_now: bool = False) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        if _state(batch.sparkSession, out_dir).add(batch, batch_id) or not batch_id:
            refresh_dashboard(batch.sparkSession, out_dir)

    writer = order_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, refresh, available_now).start()
