"""Order reports over the order log.

Each report is ``finish_<name>(measured)`` over measures already grouped at
its grain (see ``cartwise.operators.measures``) plus ``<name>(order_log)``,
which measures the log directly. The dashboard derives the same reports from
shared base aggregates through the same finishing functions.

Conventions kept by every report: rows with a null key of the report's grain
are left out; sums skip nulls and are 0 when nothing was added; revenue is
unit_price * quantity (no shipping fee), summed exactly in cents; only the
columns a report promises as rounded are rounded (2 places, ties to even);
times count only when they are exactly ``YYYY-MM-DDTHH:MM:SS`` and real.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwise.functions.money import cents_to_amount, percentage, round_money
from cartwise.functions.times import weekday_name, weekday_number
from cartwise.operators.measures import measure, order_facts
from cartwise.operators.ordering import global_position
from cartwise.operators.relational import (
    drop_null_keys, fill_hour_spine, first_by_arrival, last_by_arrival, ranked_top_k, top_k,
)
from cartwise.schemas import CLIENT_KEY, PRODUCT_KEY

# Measures each finishing step reads, so callers can compute only those.
NEEDS = {
    "sales_by_product": (["product"], ["quantity", "revenue_cents", "first_price"]),
    "orders_over_time": (["date"], ["rows"]),
    "orders_by_hour": (["hour"], ["rows"]),
    "sales_heatmap": (["date", "hour"], ["rows", "revenue_cents"]),
    "revenue_by_day": (["date"], ["revenue_cents"]),
    "revenue_by_product": (["product"], ["revenue_cents"]),
    "avg_order_value": (["date"], ["revenue_cents", "revenue_rows"]),
    "client_stats": (CLIENT_KEY, ["quantity", "revenue_cents", "dated_rows"]),
    "profit_by_product_category": (PRODUCT_KEY, ["revenue_cents", "cost_cents"]),
    "orders_by_ship_mode": (["ship_mode"], ["rows"]),
    "orders_by_ship_type": (["ship_type"], ["rows"]),
    "avg_order_value_by_payment": (["method_of_payment"], ["revenue_cents", "revenue_rows"]),
    "top_express_products": (["product"], ["express_rows"]),
    "revenue_by_sub_category": (["category", "sub_category"], ["revenue_cents"]),
    "product_order_counts": (["product"], ["rows"]),
    "top_products_by_revenue": (["product"], ["revenue_cents"]),
    "revenue_share_by_category": (["category"], ["revenue_cents"]),
    "daily_profit": (["date"], ["rows", "quantity", "revenue_cents", "cost_cents"]),
    "top_clients_by_revenue": (CLIENT_KEY, ["revenue_cents"]),
    "product_rank_in_sub_category": (PRODUCT_KEY, ["revenue_cents"]),
    "payment_by_ship_mode": (["ship_mode", "method_of_payment"], ["rows", "revenue_cents"]),
    "express_share_by_sub_category": (["category", "sub_category"], ["moded_rows", "express_rows"]),
    "cumulative_revenue_by_day": (["date"], ["revenue_cents"]),
}


def _amount(cents_col: str) -> F.Column:
    """Exact cent sum as a double, 0 when nothing was added."""
    return cents_to_amount(F.coalesce(F.col(cents_col), F.lit(0)))


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("long")


def measured(order_log: DataFrame, report: str) -> DataFrame:
    """The measures ``report`` needs, grouped at its grain, straight from the log."""
    keys, names = NEEDS[report]
    facts = drop_null_keys(order_facts(order_log), keys)
    return measure(facts, keys, names)


# --- the fourteen order reports of the dashboard -------------------------------------

def finish_sales_by_product(m: DataFrame) -> DataFrame:
    return drop_null_keys(m, ["product"]).select(
        "product", _zero("quantity").alias("total_quantity"),
        _amount("revenue_cents").alias("total_revenue"),
        F.col("first_price").cast("double").alias("unit_price"))


def finish_orders_over_time(m: DataFrame) -> DataFrame:
    return drop_null_keys(m, ["date"]).select("date", F.col("rows").alias("order_count"))


def finish_orders_by_hour(spark: SparkSession, m: DataFrame) -> DataFrame:
    counts = drop_null_keys(m, ["hour"]).select(F.col("hour").cast("int").alias("hour"),
                                                F.col("rows").alias("order_count"))
    return fill_hour_spine(spark, counts, ["order_count"])


def finish_sales_heatmap(m: DataFrame) -> DataFrame:
    return drop_null_keys(m, ["date", "hour"]).select(
        "date", weekday_name("date").alias("weekday"), F.col("hour").cast("int").alias("hour"),
        F.col("rows").alias("order_count"),
        round_money(_amount("revenue_cents")).alias("revenue"))


def finish_revenue_by_day(m: DataFrame) -> DataFrame:
    return drop_null_keys(m, ["date"]).select(
        "date", _amount("revenue_cents").alias("total_revenue"))


def finish_revenue_by_product(m: DataFrame) -> DataFrame:
    return drop_null_keys(m, ["product"]).select(
        "product", _amount("revenue_cents").alias("total_revenue"))


def _mean_order_value(m: DataFrame) -> F.Column:
    return F.try_divide(cents_to_amount("revenue_cents"), F.col("revenue_rows"))


def finish_avg_order_value(m: DataFrame) -> DataFrame:
    return drop_null_keys(m, ["date"]).select(
        "date", _mean_order_value(m).alias("avg_order_value"))


def finish_client_stats(m: DataFrame) -> DataFrame:
    return drop_null_keys(m, CLIENT_KEY).select(
        *CLIENT_KEY, _zero("quantity").alias("total_quantity"),
        _amount("revenue_cents").alias("total_revenue"),
        _zero("dated_rows").alias("order_count"))


def finish_profit_by_product_category(m: DataFrame) -> DataFrame:
    rev = F.coalesce(F.col("revenue_cents"), F.lit(0))
    cost = F.coalesce(F.col("cost_cents"), F.lit(0))
    return drop_null_keys(m, PRODUCT_KEY).select(
        *PRODUCT_KEY,
        round_money(cents_to_amount(cost)).alias("total_cost"),
        round_money(cents_to_amount(rev)).alias("total_revenue"),
        round_money(cents_to_amount(rev - cost)).alias("profit"))


def _counts_with_share(m: DataFrame, key: str) -> DataFrame:
    counts = drop_null_keys(m, [key]).select(key, F.col("rows").alias("order_count"))
    total = counts.agg(F.sum("order_count")).scalar()
    return (counts.select(key, "order_count", percentage(F.col("order_count"), total).alias("percentage"))
            .orderBy(F.desc("order_count"), F.asc(key)))


def finish_orders_by_ship_mode(m: DataFrame) -> DataFrame:
    return _counts_with_share(m, "ship_mode")


def finish_orders_by_ship_type(m: DataFrame) -> DataFrame:
    return _counts_with_share(m, "ship_type")


def finish_avg_order_value_by_payment(m: DataFrame) -> DataFrame:
    return drop_null_keys(m, ["method_of_payment"]).select(
        "method_of_payment", round_money(_mean_order_value(m)).alias("avg_order_value")
    )


def finish_top_express_products(m: DataFrame, k: int = 10) -> DataFrame:
    express = drop_null_keys(m, ["product"]).filter(F.col("express_rows") > 0).select(
        "product", F.col("express_rows").cast("long").alias("express_order_count"))
    return top_k(express, [F.desc("express_order_count"), F.asc("product")], k)


def finish_revenue_by_sub_category(m: DataFrame) -> DataFrame:
    return drop_null_keys(m, ["category", "sub_category"]).select(
        "category", "sub_category", round_money(_amount("revenue_cents")).alias("total_revenue")
    )


def sales_by_product(order_log: DataFrame) -> DataFrame:
    """Units, revenue and the first non-null price (by arrival) per product name."""
    return finish_sales_by_product(measured(order_log, "sales_by_product"))


def orders_over_time(order_log: DataFrame) -> DataFrame:
    """Orders per calendar date of a valid order time."""
    return finish_orders_over_time(measured(order_log, "orders_over_time"))


def orders_by_hour(spark: SparkSession, order_log: DataFrame) -> DataFrame:
    """Orders per hour of day over all dates; always 24 rows."""
    return finish_orders_by_hour(spark, measured(order_log, "orders_by_hour"))


def sales_heatmap(order_log: DataFrame) -> DataFrame:
    """Orders and rounded revenue per (date, hour) with the weekday name."""
    return finish_sales_heatmap(measured(order_log, "sales_heatmap"))


def revenue_by_day(order_log: DataFrame) -> DataFrame:
    """Revenue per calendar date of a valid order time."""
    return finish_revenue_by_day(measured(order_log, "revenue_by_day"))


def revenue_by_product(order_log: DataFrame) -> DataFrame:
    """Revenue per product name."""
    return finish_revenue_by_product(measured(order_log, "revenue_by_product"))


def avg_order_value(order_log: DataFrame) -> DataFrame:
    """Mean order revenue per date (not rounded)."""
    return finish_avg_order_value(measured(order_log, "avg_order_value"))


def client_stats(order_log: DataFrame) -> DataFrame:
    """Units, revenue and dated orders per (first_name, last_name)."""
    return finish_client_stats(measured(order_log, "client_stats"))


def profit_by_product_category(order_log: DataFrame) -> DataFrame:
    """Cost, revenue and profit per product key, each rounded after subtracting."""
    return finish_profit_by_product_category(measured(order_log, "profit_by_product_category"))


def orders_by_ship_mode(order_log: DataFrame) -> DataFrame:
    """Count and share per ship mode as stored, largest first."""
    return finish_orders_by_ship_mode(measured(order_log, "orders_by_ship_mode"))


def orders_by_ship_type(order_log: DataFrame) -> DataFrame:
    """Count and share per ship type as stored, largest first."""
    return finish_orders_by_ship_type(measured(order_log, "orders_by_ship_type"))


def avg_order_value_by_payment(order_log: DataFrame) -> DataFrame:
    """Mean order revenue per payment method, rounded."""
    return finish_avg_order_value_by_payment(measured(order_log, "avg_order_value_by_payment"))


def top_express_products(order_log: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with most same-day orders (mode compared case-blind)."""
    return finish_top_express_products(measured(order_log, "top_express_products"), k)


def revenue_by_sub_category(order_log: DataFrame) -> DataFrame:
    """Rounded revenue per (category, sub_category), no subtotals."""
    return finish_revenue_by_sub_category(measured(order_log, "revenue_by_sub_category"))


# --- further order analytics ---------------------------------------------------------

def product_order_counts(order_log: DataFrame) -> DataFrame:
    """Orders per product name, most frequent first."""
    m = measured(order_log, "product_order_counts")
    return (drop_null_keys(m, ["product"]).select("product", F.col("rows").alias("order_count"))
            .orderBy(F.desc("order_count"), F.asc("product")))


def top_products_by_revenue(order_log: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the most revenue, ranked 1..k."""
    m = measured(order_log, "top_products_by_revenue")
    rev = drop_null_keys(m, ["product"]).select("product", _amount("revenue_cents").alias("total_revenue"))
    top = ranked_top_k(rev, [F.desc("total_revenue"), F.asc("product")], k)
    return top.select("rank", "product", "total_revenue")


def revenue_share_by_category(order_log: DataFrame) -> DataFrame:
    """Revenue per category and its share of all categorised revenue."""
    m = measured(order_log, "revenue_share_by_category")
    rev = drop_null_keys(m, ["category"]).select(
        "category", F.coalesce(F.col("revenue_cents"), F.lit(0)).alias("_cents"))
    total = rev.agg(F.sum("_cents")).scalar()
    return (rev.select("category", cents_to_amount("_cents").alias("total_revenue"),
                       percentage(F.col("_cents"), total).alias("percentage")))


def latest_order_prices(order_log: DataFrame) -> DataFrame:
    """First and latest price charged and latest cost per product key, by arrival."""
    orders = drop_null_keys(order_log, PRODUCT_KEY)
    return orders.groupBy(*PRODUCT_KEY).agg(
        first_by_arrival("unit_price").alias("first_unit_price"),
        last_by_arrival("unit_price").alias("last_unit_price"),
        last_by_arrival("production_price").alias("last_production_price"))


def product_first_seen(order_log: DataFrame) -> DataFrame:
    """Distinct product keys numbered in order of first appearance in the log."""
    keys = drop_null_keys(order_log, PRODUCT_KEY).groupBy(*PRODUCT_KEY).agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("order_count"))
    return global_position(keys, "first_seq").select(
        *PRODUCT_KEY, "first_seq", "position", "order_count")


def invalid_order_times(order_log: DataFrame) -> DataFrame:
    """Orders whose order time is null or cannot be read, to fix at the source."""
    facts = order_facts(order_log)
    return facts.filter(F.col("order_time").isNull()).select("seq", "order_datetime")


def daily_profit(order_log: DataFrame) -> DataFrame:
    """Orders, units, revenue, cost and profit per date (exact, not rounded)."""
    m = drop_null_keys(measured(order_log, "daily_profit"), ["date"])
    rev = F.coalesce(F.col("revenue_cents"), F.lit(0))
    cost = F.coalesce(F.col("cost_cents"), F.lit(0))
    return m.select("date", F.col("rows").alias("order_count"), _zero("quantity").alias("total_quantity"),
                    cents_to_amount(rev).alias("total_revenue"), cents_to_amount(cost).alias("total_cost"),
                    cents_to_amount(rev - cost).alias("profit"))


def top_clients_by_revenue(order_log: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with the most revenue, ranked 1..k."""
    m = drop_null_keys(measured(order_log, "top_clients_by_revenue"), CLIENT_KEY)
    rev = m.select(*CLIENT_KEY, _amount("revenue_cents").alias("total_revenue"))
    top = ranked_top_k(rev, [F.desc("total_revenue"), F.asc("first_name"), F.asc("last_name")], k)
    return top.select("rank", *CLIENT_KEY, "total_revenue")


def product_rank_in_sub_category(order_log: DataFrame, k: int = 3) -> DataFrame:
    """The k products with most revenue within each (category, sub_category)."""
    m = drop_null_keys(measured(order_log, "product_rank_in_sub_category"), PRODUCT_KEY)
    rev = m.select(*PRODUCT_KEY, _amount("revenue_cents").alias("total_revenue"))
    w = Window.partitionBy("category", "sub_category").orderBy(F.desc("total_revenue"), F.asc("product"))
    return (rev.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("category", "sub_category", "rank", "product", "total_revenue"))


def weekday_hour_profile(spark: SparkSession, order_log: DataFrame) -> DataFrame:
    """Orders per weekday and hour over all weeks; always 7 x 24 rows."""
    facts = order_facts(order_log).filter(F.col("date").isNotNull())
    counts = facts.groupBy(weekday_number("date").alias("weekday_number"),
                           F.col("hour").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("order_count"))
    spine = spark.range(7 * 24).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday_number"),
                                       (F.col("id") % 24).cast("int").alias("hour"))
    # Day names from a fixed Monday (2024-01-01) so the spine needs no data.
    names = F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("weekday_number") - 1), "EEEE")
    return (spine.join(F.broadcast(counts), ["weekday_number", "hour"], "left")
            .select("weekday_number", names.alias("weekday"), "hour",
                    F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count")))


def payment_by_ship_mode(order_log: DataFrame) -> DataFrame:
    """Orders and revenue per (ship_mode, method_of_payment), in long form."""
    m = drop_null_keys(measured(order_log, "payment_by_ship_mode"), ["ship_mode", "method_of_payment"])
    return m.select("ship_mode", "method_of_payment", F.col("rows").alias("order_count"),
                    _amount("revenue_cents").alias("total_revenue"))


def express_share_by_sub_category(order_log: DataFrame) -> DataFrame:
    """Share of same-day orders within each (category, sub_category)."""
    facts = drop_null_keys(order_facts(order_log), ["category", "sub_category", "ship_mode"])
    m = measure(facts, ["category", "sub_category"], ["moded_rows", "express_rows"])
    return m.select("category", "sub_category", F.col("moded_rows").alias("order_count"),
                    F.col("express_rows").cast("long").alias("express_count"),
                    percentage(F.col("express_rows"), F.col("moded_rows")).alias("express_share")
                    )


def client_first_last_order(order_log: DataFrame) -> DataFrame:
    """Per client: first and latest valid order time, dated orders, active days."""
    facts = drop_null_keys(order_facts(order_log), CLIENT_KEY)
    return facts.groupBy(*CLIENT_KEY).agg(
        F.min("order_time").alias("first_order_time"), F.max("order_time").alias("last_order_time"),
        F.count("order_time").alias("dated_orders"), F.count_distinct("date").alias("active_days"))


def cumulative_revenue_by_day(order_log: DataFrame) -> DataFrame:
    """Daily revenue with its running total across dates.

    The running total is a window over the per-date rows, whose number is the
    span of order dates, not the size of the log.
    """
    m = drop_null_keys(measured(order_log, "cumulative_revenue_by_day"), ["date"])
    daily = m.select("date", F.coalesce(F.col("revenue_cents"), F.lit(0)).alias("_cents"))
    running = F.sum("_cents").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("date", cents_to_amount("_cents").alias("total_revenue"),
                        cents_to_amount(running).alias("cumulative_revenue"))


def duplicate_order_content(order_log: DataFrame) -> DataFrame:
    """Groups of two or more orders with equal content (nulls equal), for review."""
    content = [c for c in order_log.columns if c != "seq"]
    groups = order_log.groupBy(*content).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select("first_seq", "last_seq", "copies")


def daily_active_clients(order_log: DataFrame) -> DataFrame:
    """Exact distinct clients and orders per date of a valid order time."""
    facts = drop_null_keys(order_facts(order_log), ["date", *CLIENT_KEY])
    return facts.groupBy("date").agg(
        F.count_distinct(*CLIENT_KEY).alias("active_clients"),
        F.count(F.lit(1)).alias("orders"))
