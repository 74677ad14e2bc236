"""Inventory reports over the warehouse log (one row per restock event)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwise.operators.relational import drop_null_keys
from cartwise.schemas import PRODUCT_KEY

LOW_STOCK_LIMIT = 100


def restock_measures(warehouse_log: DataFrame) -> DataFrame:
    """Per product key: sum of levels and the latest non-null price and level.

    Both warehouse reports are finished from this one aggregate; it is also the
    mergeable running state of the streaming form (sums add, latest values
    keep the one with the larger seq).
    """
    logged = drop_null_keys(warehouse_log, PRODUCT_KEY)
    price_seq = F.when(F.col("production_price").isNotNull(), F.col("seq"))
    level_seq = F.when(F.col("new_warehouse_quantity").isNotNull(), F.col("seq"))
    return logged.groupBy(*PRODUCT_KEY).agg(
        F.sum("new_warehouse_quantity").alias("level_sum"),
        F.max(price_seq).alias("price_seq"),
        F.max_by("production_price", price_seq).alias("last_price"),
        F.max(level_seq).alias("level_seq"),
        F.max_by("new_warehouse_quantity", level_seq).alias("last_level"))


def merge_restock_measures(partials: DataFrame) -> DataFrame:
    """Combine restock measure rows of the same key (state merge)."""
    return partials.groupBy(*PRODUCT_KEY).agg(
        F.sum("level_sum").alias("level_sum"),
        F.max("price_seq").alias("price_seq"),
        F.max_by("last_price", "price_seq").alias("last_price"),
        F.max("level_seq").alias("level_seq"),
        F.max_by("last_level", "level_seq").alias("last_level"))


def finish_warehouse_summary(m: DataFrame) -> DataFrame:
    # total_added sums the stock levels after each restock, not the refills.
    return m.select(*PRODUCT_KEY,
                    F.coalesce(F.col("level_sum"), F.lit(0)).cast("long").alias("total_added"),
                    F.col("last_price").cast("double").alias("last_production_price"))


def flag_low_stock(stock: F.Column, limit: int = LOW_STOCK_LIMIT) -> F.Column:
    """True when stock is strictly under the limit; false when unknown."""
    return F.coalesce(stock < F.lit(limit), F.lit(False))


def finish_current_stock(m: DataFrame, limit: int = LOW_STOCK_LIMIT) -> DataFrame:
    # current_stock is the level at the last restock; later sales do not lower it.
    return m.select(*PRODUCT_KEY, F.col("last_price").cast("double").alias("production_price"),
                    F.col("last_level").cast("long").alias("current_stock"),
                    flag_low_stock(F.col("last_level"), limit).alias("low_stock"))


def warehouse_summary(warehouse_log: DataFrame) -> DataFrame:
    """Per product: sum of stock levels after restocks and the latest production price."""
    return finish_warehouse_summary(restock_measures(warehouse_log))


def current_stock(warehouse_log: DataFrame, limit: int = LOW_STOCK_LIMIT) -> DataFrame:
    """Per product: latest production price and stock level, and the low-stock flag."""
    return finish_current_stock(restock_measures(warehouse_log), limit)


def restock_activity(warehouse_log: DataFrame, limit: int = LOW_STOCK_LIMIT) -> DataFrame:
    """Per product: restocks, units added by refills, lowest level reached, low restocks."""
    logged = drop_null_keys(warehouse_log, PRODUCT_KEY)
    refill = F.col("new_warehouse_quantity") - F.col("old_warehouse_quantity")
    return logged.groupBy(*PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("restock_count"),
        F.coalesce(F.sum(refill), F.lit(0)).cast("long").alias("total_refill"),
        F.min("old_warehouse_quantity").alias("min_old_level"),
        F.count_if(F.col("new_warehouse_quantity") < limit).alias("low_restocks"))

