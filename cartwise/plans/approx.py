"""Approximate reports for very large logs: bounded memory, one pass, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from cartwise.functions.money import cents_to_amount
from cartwise.operators.measures import order_facts
from cartwise.operators.relational import drop_null_keys
from cartwise.schemas import CLIENT_KEY

# HyperLogLog++ relative standard deviation for distinct clients (1%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = [0.5, 0.9, 0.99]


def approx_distinct_clients_by_day(order_log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct clients per date, with exact order counts.

    HyperLogLog++ keeps a fixed-size register array per date whatever the
    number of clients, and merges partial sketches across tasks.
    """
    facts = drop_null_keys(order_facts(order_log), ["date", *CLIENT_KEY])
    return facts.groupBy("date").agg(
        F.approx_count_distinct(F.struct(*CLIENT_KEY), rsd).alias("approx_clients"),
        F.count(F.lit(1)).alias("orders"))


def approx_order_value_percentiles(order_log: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per payment method."""
    facts = order_facts(order_log).filter(F.col("method_of_payment").isNotNull()
                                          & F.col("revenue_cents").isNotNull())
    revenue = cents_to_amount("revenue_cents")
    per = facts.groupBy("method_of_payment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(revenue, PERCENTILES, accuracy).alias("_p"))
    return per.select("method_of_payment", "orders", *[F.col("_p")[i].alias(f"p{int(round(p * 100))}")
                                                       for i, p in enumerate(PERCENTILES)])


# The largest number of items that Spark's frequent-items sketch can track.
MOST_TRACKED = 1_000_000


def approx_top_products(order_log: DataFrame, share: float = 0.01) -> DataFrame:
    """Product names holding at least ``share`` of all orders, with estimated counts.

    A frequent-items sketch (``approx_top_k``) is built per task and merged;
    its counting error is at most about 3.5 / tracked * n. Tracking enough
    items to keep that error under a twentieth of the share lets a cut at
    0.95 * share * n keep every name at or above the share and drop every name
    under 0.9 * share. A share too small for the largest sketch is an error.
    """
    names = order_log.select("product").filter(F.col("product").isNotNull())
    tracked = int(max(10_000, 2 ** math.ceil(math.log2(3.5 / (0.05 * share) + 1))))
    if tracked > MOST_TRACKED:
        raise ValueError(f"a share of {share} needs {tracked} tracked items, and a sketch holds at most {MOST_TRACKED}")
    k = int(math.ceil(1.0 / (0.9 * share))) + 1
    sketch = names.agg(F.count(F.lit(1)).alias("_n"),
                       F.expr(f"approx_top_k(product, {k}, {tracked})").alias("_top"))
    items = sketch.select("_n", F.explode("_top").alias("_item"))
    return (items.select(F.col("_item.item").alias("product"), F.col("_item.count").cast("long").alias("estimated_orders"), "_n")
            .filter(F.col("estimated_orders") >= F.lit(0.95 * share) * F.col("_n"))
            .select("product", "estimated_orders").orderBy(F.desc("estimated_orders"), "product"))
