"""The dashboard: sixteen reports recomputed from the logs and published whole.

One scan of the order log produces four base aggregates at once (grouping
sets over product key, date and hour, client, and shipping); one scan of the
warehouse log produces the restock measures. Both are written as tables, so
the fourteen order reports and two inventory reports are finished from small
materialised inputs instead of rescanning the logs sixteen times, and a lost
executor only costs recomputing a small table.

Each report is written under its own name, as Parquet and as CSV with a header
row. Every refresh writes a new version; a marker makes it the current one when
all of its files are there, so a failure at any point leaves the previous snapshot
readable. A failing report is recorded as 'failed' and does not stop the others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from cartwise.operators.measures import base_aggregates, grain_rows, merge, order_facts
from cartwise.plans import reports as r
from cartwise.plans import warehouse as w
from cartwise.schemas import CLIENT_KEY, PRODUCT_KEY
from cartwise.sources.csv_files import write_snapshot_csv
from cartwise.sources.versions import Versions

ORDER_REPORTS = [
    "sales_by_product", "orders_over_time", "orders_by_hour", "sales_heatmap", "revenue_by_day",
    "revenue_by_product", "avg_order_value", "client_stats", "profit_by_product_category",
    "orders_by_ship_mode", "orders_by_ship_type", "avg_order_value_by_payment", "top_express_products",
    "revenue_by_sub_category",
]
WAREHOUSE_REPORTS = ["warehouse_summary", "current_stock"]
ALL_REPORTS = ORDER_REPORTS + WAREHOUSE_REPORTS

REFRESHES_SCHEMA = "refreshed_at TIMESTAMP, report STRING, row_count BIGINT, status STRING"


# Measures the fourteen order reports read; the base aggregate computes only these.
DASHBOARD_MEASURES = sorted({name for report in ORDER_REPORTS for name in r.NEEDS[report][1]})


def _rollup(base: DataFrame, grain: str, keys: list[str], report: str) -> DataFrame:
    return merge(grain_rows(base, grain), keys, r.NEEDS[report][1])


def order_report_builders(spark: SparkSession, base: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Each order report as a finishing step over the base aggregates."""
    def at(grain, keys, report):
        return lambda: _rollup(base, grain, keys, report)

    product = ("product_key", ["product"])
    return {
        "sales_by_product": lambda: r.finish_sales_by_product(at(*product, "sales_by_product")()),
        "orders_over_time": lambda: r.finish_orders_over_time(at("date_hour", ["date"], "orders_over_time")()),
        "orders_by_hour": lambda: r.finish_orders_by_hour(spark, at("date_hour", ["hour"], "orders_by_hour")()),
        "sales_heatmap": lambda: r.finish_sales_heatmap(grain_rows(base, "date_hour")),
        "revenue_by_day": lambda: r.finish_revenue_by_day(at("date_hour", ["date"], "revenue_by_day")()),
        "revenue_by_product": lambda: r.finish_revenue_by_product(at(*product, "revenue_by_product")()),
        "avg_order_value": lambda: r.finish_avg_order_value(at("date_hour", ["date"], "avg_order_value")()),
        "client_stats": lambda: r.finish_client_stats(grain_rows(base, "client")),
        "profit_by_product_category": lambda: r.finish_profit_by_product_category(grain_rows(base, "product_key")),
        "orders_by_ship_mode": lambda: r.finish_orders_by_ship_mode(
            at("shipping", ["ship_mode"], "orders_by_ship_mode")()),
        "orders_by_ship_type": lambda: r.finish_orders_by_ship_type(
            at("shipping", ["ship_type"], "orders_by_ship_type")()),
        "avg_order_value_by_payment": lambda: r.finish_avg_order_value_by_payment(
            at("shipping", ["method_of_payment"], "avg_order_value_by_payment")()),
        "top_express_products": lambda: r.finish_top_express_products(at(*product, "top_express_products")()),
        "revenue_by_sub_category": lambda: r.finish_revenue_by_sub_category(
            at("product_key", ["category", "sub_category"], "revenue_by_sub_category")()),
    }


def warehouse_report_builders(restocks: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    return {
        "warehouse_summary": lambda: w.finish_warehouse_summary(restocks),
        "current_stock": lambda: w.finish_current_stock(restocks),
    }


# Reports published in ascending key order; the others keep the order they define.
KEY_ORDER = {
    "sales_by_product": ["product"], "orders_over_time": ["date"], "orders_by_hour": ["hour"],
    "sales_heatmap": ["date", "hour"], "revenue_by_day": ["date"], "revenue_by_product": ["product"],
    "avg_order_value": ["date"], "client_stats": CLIENT_KEY, "profit_by_product_category": PRODUCT_KEY,
    "avg_order_value_by_payment": ["method_of_payment"], "revenue_by_sub_category": ["category", "sub_category"],
    "warehouse_summary": PRODUCT_KEY, "current_stock": PRODUCT_KEY,
}


def order_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in key order over all output files: those of a large report, read in name order, are sorted too.

    Rows are dealt into ranges of keys, so no task holds a whole report.
    """
    return df.orderBy(*keys) if keys else df


def publish_report(df: DataFrame, out_dir: str, name: str) -> int:
    """Publish a new version of report ``name`` under ``out_dir`` (Parquet and CSV); returns its row count.

    Both copies hold the same rows. The version counts once both are written;
    until then, and after a failure, :func:`published_report` gives the one before.
    """
    versions = Versions(df.sparkSession, f"{out_dir}/{name}")
    previous = versions.latest()
    version = (previous or 0) + 1
    folder, written = versions.folder(version), Observation(f"publish_{name}")
    ordered = order_by_keys(df, KEY_ORDER.get(name, []))
    ordered.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{folder}/parquet")
    write_snapshot_csv(df.sparkSession.read.schema(df.schema).parquet(f"{folder}/parquet"), f"{folder}/csv")
    rows = int(written.get["rows"])
    versions.commit(version, {"rows": rows, "schema": df.schema.jsonValue()})
    # The version before stays for those who are still reading it.
    versions.remove_unused({version, previous})
    return rows


def published_path(spark: SparkSession, out_dir: str, name: str, kind: str = "parquet") -> str:
    """The folder that holds the current snapshot of a report as ``parquet`` or ``csv``."""
    version = Versions(spark, f"{out_dir}/{name}").latest()
    if version is None:
        raise FileNotFoundError(f"report {name} was never published under {out_dir}")
    return f"{out_dir}/{name}/version={version}/{kind}"


def published_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current snapshot of a report."""
    return spark.read.parquet(published_path(spark, out_dir, name))


def record_refresh(spark: SparkSession, results: list[tuple[str, int | None, str]], out_dir: str) -> None:
    """Add the outcome ``(report, row_count, status)`` of one refresh to the list of refreshes."""
    now = datetime.now(timezone.utc)
    spark.createDataFrame([(now, *r) for r in results], REFRESHES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/_refreshes")


def refreshes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Time, report, row count and status of every refresh so far."""
    return spark.read.schema(REFRESHES_SCHEMA).parquet(f"{out_dir}/_refreshes")


def manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row count and status of each report's latest refresh."""
    latest = F.max_by(F.struct("row_count", "status"), "refreshed_at")
    return refreshes(spark, out_dir).groupBy("report").agg(latest.alias("latest")).select("report", "latest.*")


def publish_dashboard(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], out_dir: str,
                      parallelism: int = 8) -> DataFrame:
    """Publish every report under its own name; a manifest of row counts and statuses.

    Reports are independent Spark jobs and are submitted from a few driver
    threads at once; a failure is caught per report.
    """
    def run(item):
        name, build = item
        try:
            return name, publish_report(build(), out_dir, name), "ok"
        except Exception:
            logging.getLogger(__name__).exception("report %s was not published", name)
            return name, None, "failed"

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        record_refresh(spark, list(pool.map(run, builders.items())), out_dir)
    return manifest(spark, out_dir)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def dashboard_refresh(spark: SparkSession, order_log: DataFrame, warehouse_log: DataFrame, out_dir: str,
                      change: Callable[[dict], dict] = lambda builders: builders) -> DataFrame:
    """Recompute all sixteen reports from the full logs and publish them under ``out_dir``.

    ``change`` may replace or add reports before they are built. If the logs
    cannot be aggregated, all reports are recorded as failed and the error is raised.
    """
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            base_job = pool.submit(materialise, base_aggregates(order_facts(order_log), DASHBOARD_MEASURES),
                                   f"{out_dir}/_base/orders")
            restock_job = pool.submit(materialise, w.restock_measures(warehouse_log), f"{out_dir}/_base/restocks")
            base, restocks = base_job.result(), restock_job.result()
    except Exception:
        record_refresh(spark, [(report, None, "failed") for report in ALL_REPORTS], out_dir)
        raise
    builders = {**order_report_builders(spark, base), **warehouse_report_builders(restocks)}
    return publish_dashboard(spark, change(builders), out_dir)
