"""Every job as a function of (spark, data_dir).

``data_dir`` is a folder holding the shop's tables as ``<name>.parquet``
(order_log, warehouse_log, topic_messages, sales_rows, product_master,
ship_tariffs). Each function reads what it needs with the declared schemas and
returns the result DataFrame without running it; jobs that must write files
(CSV round trips, publishing, streams) do so under a fresh folder inside the
session's ``spark.checkpoint.dir`` unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwise.functions.events import ORDERS_TOPIC, RESTOCKS_TOPIC, encode_event
from cartwise.operators.ordering import global_position
from cartwise.plans import approx, catalog, dashboard, files, ingestion, inventory, lookups, reports, trends, warehouse
from cartwise.schemas import WAREHOUSE_LOG
from cartwise.session import fresh_work_dir
from cartwise.sources import workbooks
from cartwise.sources.tables import read_table
from cartwise.streaming import consumer, ingest
from cartwise.streaming.sources import publish_to_topic, run_until_drained, table_stream


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_log")


# --- order reports -------------------------------------------------------------------

def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_product(_orders(spark, data_dir))


def orders_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_over_time(_orders(spark, data_dir))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_hour(spark, _orders(spark, data_dir))


def sales_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_heatmap(_orders(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_day(_orders(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_product(_orders(spark, data_dir))


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_order_value(_orders(spark, data_dir))


def client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_stats(_orders(spark, data_dir))


def profit_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profit_by_product_category(_orders(spark, data_dir))


def orders_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_ship_mode(_orders(spark, data_dir))


def orders_by_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_ship_type(_orders(spark, data_dir))


def avg_order_value_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_order_value_by_payment(_orders(spark, data_dir))


def top_express_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_express_products(_orders(spark, data_dir))


def revenue_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_sub_category(_orders(spark, data_dir))


def product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_order_counts(_orders(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(_orders(spark, data_dir))


def revenue_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_share_by_category(_orders(spark, data_dir))


def latest_order_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_order_prices(_orders(spark, data_dir))


def product_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_first_seen(_orders(spark, data_dir))


def invalid_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invalid_order_times(_orders(spark, data_dir))


def daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_profit(_orders(spark, data_dir))


def top_clients_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_clients_by_revenue(_orders(spark, data_dir))


def product_rank_in_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_rank_in_sub_category(_orders(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(spark, _orders(spark, data_dir))


def payment_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_by_ship_mode(_orders(spark, data_dir))


def express_share_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.express_share_by_sub_category(_orders(spark, data_dir))


def client_first_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_first_last_order(_orders(spark, data_dir))


def cumulative_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_revenue_by_day(_orders(spark, data_dir))


def duplicate_order_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_order_content(_orders(spark, data_dir))


def daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_active_clients(_orders(spark, data_dir))


def weekly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_product_trend(_orders(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.client_retention(_orders(spark, data_dir))


def client_name_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.client_name_merge(_orders(spark, data_dir))


# --- warehouse reports ---------------------------------------------------------------

def _warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_log")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_master")


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.warehouse_summary(_warehouse(spark, data_dir))


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.current_stock(_warehouse(spark, data_dir))


def restock_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.restock_activity(_warehouse(spark, data_dir))


# --- catalogue preparation -----------------------------------------------------------

def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_rows")


def ship_mode_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.ship_mode_tariff(_sales(spark, data_dir))


def catalogue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalogue_drift(_sales(spark, data_dir), _catalog(spark, data_dir))


def sales_rows_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.sales_rows_rejects(_sales(spark, data_dir))


# --- orders against the catalogue ----------------------------------------------------

def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.enrich_orders(_orders(spark, data_dir), _catalog(spark, data_dir),
                                 read_table(spark, data_dir, "ship_tariffs"))


def order_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.order_price_mismatch(_orders(spark, data_dir), _catalog(spark, data_dir))


def orders_without_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.orders_without_catalog(_orders(spark, data_dir), _catalog(spark, data_dir))


def low_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.low_stock_products(_catalog(spark, data_dir), _orders(spark, data_dir))


# --- stock ledger --------------------------------------------------------------------

def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_ledger(_orders(spark, data_dir), _catalog(spark, data_dir))


def restock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.restock_events(_orders(spark, data_dir), _catalog(spark, data_dir))


def stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_snapshot(_orders(spark, data_dir), _catalog(spark, data_dir))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_reconciliation(_orders(spark, data_dir), _catalog(spark, data_dir))


def rejected_orders_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.rejected_orders_by_product(_orders(spark, data_dir), _catalog(spark, data_dir))


def tight_policy_warehouse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the restocks of a tight stock policy as a warehouse log and return that log."""
    path = f"{fresh_work_dir(spark, 'tight_policy')}/warehouse_log.parquet"
    events = inventory.restock_events(_orders(spark, data_dir), _catalog(spark, data_dir), inventory.TIGHT_POLICY)
    inventory.warehouse_log_of(events).write.parquet(path)
    return spark.read.schema(WAREHOUSE_LOG).parquet(path)


def producer_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full message of each accepted order to the orders topic (here a folder) and return the messages."""
    work = fresh_work_dir(spark, "order_messages")
    messages = dashboard.materialise(inventory.priced_order_messages(
        _orders(spark, data_dir), read_table(spark, data_dir, "order_contacts"), _catalog(spark, data_dir),
        read_table(spark, data_dir, "ship_tariffs")), f"{work}/messages")
    fields = [name for name, _ in inventory.PRICED_ORDER_FIELDS]
    publish_to_topic(messages.select(F.lit(ORDERS_TOPIC).alias("topic"), F.col("seq").cast("string").alias("key"),
                                     encode_event(fields).alias("value")), f"{work}/topics")
    return messages


# --- topic messages ------------------------------------------------------------------

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def order_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.order_ingestion(_messages(spark, data_dir))


def _ingested(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Drain a topic's messages into an empty log; the log's rows with the delivery each came from."""
    work = fresh_work_dir(spark, "ingestion")
    messages = table_stream(spark, data_dir, "topic_messages")
    run_until_drained(ingest.start_topic_ingestion(spark, messages, topic, f"{work}/log", f"{work}/rejects",
                                                   f"{work}/checkpoint", available_now=True))
    log = spark.read.parquet(f"{work}/log")
    return log.select(*ingestion.delivery_of_seq(), *[c for c in log.columns if c != "seq"])


def drain_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order ingestion stream over all messages and return what it logged."""
    return _ingested(spark, data_dir, ORDERS_TOPIC)


def drain_restocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restock ingestion stream over all messages and return what it logged."""
    return _ingested(spark, data_dir, RESTOCKS_TOPIC)


def topics_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain both topics into empty logs and publish the dashboard from them; the state of each report."""
    work = fresh_work_dir(spark, "consumer")
    messages = table_stream(spark, data_dir, "topic_messages")
    run_until_drained(consumer.start_ingestion(messages, f"{work}/out", f"{work}/checkpoint", available_now=True))
    consumer.refresh_from_logs(spark, f"{work}/out")
    return consumer.refresh_status(spark, f"{work}/out")


def restock_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.restock_ingestion(_messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.message_rejects(_messages(spark, data_dir))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.message_lateness(_messages(spark, data_dir))


def publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each logged order to the orders topic (here a folder) and return the messages published."""
    topic = f"{fresh_work_dir(spark, 'order_events')}/topics"
    events = ingestion.publish_order_events(_orders(spark, data_dir))
    publish_to_topic(events.select("topic", F.col("seq").cast("string").alias("key"), "value"), topic)
    return spark.read.parquet(topic).select(F.col("key").cast("long").alias("seq"), "topic", "value")


def catalog_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared catalogue and both tariffs as CSV; returns the catalogue."""
    catalog.write_catalog_files(spark, _sales(spark, data_dir), fresh_work_dir(spark, "catalog"))
    return catalog.prepare_catalog(_sales(spark, data_dir))


def workbook_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales rows as workbooks and read back what the catalogue is prepared from, in order."""
    folder = fresh_work_dir(spark, "workbooks")
    sales = _sales(spark, data_dir)
    # At least two workbooks, however few rows there are.
    workbooks.write_workbooks(sales, folder, sheet_rows=min(workbooks.SHEET_ROWS, max(1, sales.count() // 2)))
    return global_position(workbooks.scan_workbooks(spark, folder), "seq").select("position", *catalog.SALES_COLUMNS[1:])


# --- CSV round trips -----------------------------------------------------------------

def scan_dimension_csv(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    path = f"{work_dir or fresh_work_dir(spark, 'scan_dimension_csv')}/catalog_csv"
    return files.scan_dimension_csv(spark, _catalog(spark, data_dir), path)


def log_csv_round_trip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    path = f"{work_dir or fresh_work_dir(spark, 'log_csv_round_trip')}/order_log_csv"
    return files.log_csv_round_trip(spark, _orders(spark, data_dir), path)


# --- approximate reports -------------------------------------------------------------

def approx_distinct_clients_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_clients_by_day(_orders(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_percentiles(_orders(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(_orders(spark, data_dir))


# --- dashboard -----------------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_work_dir(spark, "dashboard")
    return dashboard.dashboard_refresh(spark, _orders(spark, data_dir), _warehouse(spark, data_dir), out)
