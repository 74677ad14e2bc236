"""Orders against the catalogue and the tariffs: enrichment and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwise.functions.money import to_cents
from cartwise.operators.relational import drop_null_keys
from cartwise.schemas import PRODUCT_KEY


def tariff(ship_tariffs: DataFrame, kind: str, name_col: str, price_col: str) -> DataFrame:
    return ship_tariffs.filter(F.col("kind") == kind).select(
        F.col("name").alias(name_col), F.col("price").alias(price_col))


def enrich_orders(order_log: DataFrame, catalog: DataFrame, ship_tariffs: DataFrame) -> DataFrame:
    """Catalogue prices, order limit and both delivery fees for each matching order.

    Three inner equi-joins, each left to the planner: the catalogue and the
    tariffs are broadcast when their measured size is within the session's
    threshold, otherwise shuffled with skew splitting.
    """
    cat = catalog.select(*PRODUCT_KEY, F.col("price").alias("catalogue_price"),
                         F.col("production_price").alias("catalogue_production_price"),
                         "max_order_quantity")
    modes = tariff(ship_tariffs, "ship_mode", "ship_mode", "ship_mode_price")
    types = tariff(ship_tariffs, "ship_type", "ship_type", "ship_type_price")
    orders = order_log.select("seq", *PRODUCT_KEY, "ship_mode", "ship_type")
    return (orders.join(cat, PRODUCT_KEY)
            .join(modes, "ship_mode")
            .join(types, "ship_type")
            .select("seq", "catalogue_price", "catalogue_production_price", "max_order_quantity",
                    "ship_mode_price", "ship_type_price"))


def order_price_mismatch(order_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue products with orders charged other than the list price (to the cent).

    Orders are first reduced to one row per (key, unit price) with a partial
    aggregate, so the join and the final grouping see few rows per product.
    """
    priced = order_log.filter(F.col("unit_price").isNotNull()).groupBy(*PRODUCT_KEY, "unit_price").agg(
        F.count(F.lit(1)).alias("_n"))
    cat = catalog.filter(F.col("price").isNotNull()).select(*PRODUCT_KEY, F.col("price").alias("catalogue_price"))
    joined = priced.join(cat, PRODUCT_KEY)
    mismatched = to_cents("unit_price") != F.rint(F.col("catalogue_price") * 100).cast("long")
    per = joined.groupBy(*PRODUCT_KEY).agg(
        F.first("catalogue_price").alias("catalogue_price"),
        F.sum("_n").alias("priced_orders"),
        F.coalesce(F.sum(F.when(mismatched, F.col("_n"))), F.lit(0)).alias("mismatched_orders"),
        F.min("unit_price").alias("min_unit_price"), F.max("unit_price").alias("max_unit_price"))
    return per.filter(F.col("mismatched_orders") > 0).select(
        *PRODUCT_KEY, "catalogue_price", "priced_orders", "mismatched_orders", "min_unit_price", "max_unit_price")


def orders_without_catalog(order_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders that cannot be tied to a catalogue product, with the reason."""
    orders = order_log.select("seq", *PRODUCT_KEY)
    null_key = orders.filter(F.col("category").isNull() | F.col("sub_category").isNull()
                             | F.col("product").isNull()).select("seq", F.lit("null_key").alias("reason"))
    unknown = (drop_null_keys(orders, PRODUCT_KEY).join(catalog.select(*PRODUCT_KEY), PRODUCT_KEY, "left_anti")
               .select("seq", F.lit("unknown_product").alias("reason")))
    return null_key.unionByName(unknown)
