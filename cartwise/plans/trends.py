"""How demand and clients change from week to week. Weeks run from Monday to Sunday."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwise.functions.money import cents_to_amount
from cartwise.operators.measures import order_facts
from cartwise.operators.relational import drop_null_keys
from cartwise.schemas import CLIENT_KEY, PRODUCT_KEY


def week_start(day: str) -> Column:
    """The Monday of a date's week."""
    return F.trunc(day, "week")


def weekly_product_trend(order_log: DataFrame) -> DataFrame:
    """Orders, units and revenue per product and week, with the change from the week before.

    A week in which a product is not ordered has a row if the week before had
    orders, so a drop to nothing shows; the week after the log's last is left
    out. Each weekly row is sent to its own week and, as the previous revenue,
    to the next one, so no week needs to look for its neighbour.
    """
    facts = drop_null_keys(order_facts(order_log), [*PRODUCT_KEY, "date"])
    weekly = facts.groupBy(*PRODUCT_KEY, week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity"), F.sum("revenue_cents").alias("cents"))
    last_week = facts.agg(F.max(week_start("date"))).scalar()
    sent = weekly.select(*PRODUCT_KEY, F.explode(F.array(
        F.struct("week_start", "rows", "quantity", "cents", F.lit(0).cast("long").alias("previous")),
        F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(0).cast("long").alias("rows"),
                 F.lit(0).cast("long").alias("quantity"), F.lit(0).cast("long").alias("cents"), F.col("cents").alias("previous")),
    )).alias("w")).select(*PRODUCT_KEY, "w.*").filter(F.col("week_start") <= last_week)
    return sent.groupBy(*PRODUCT_KEY, "week_start").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "quantity", "cents", "previous")]).select(
        *PRODUCT_KEY, "week_start", F.col("rows").alias("order_count"), F.col("quantity").alias("total_quantity"),
        cents_to_amount("cents").alias("total_revenue"), cents_to_amount("previous").alias("previous_revenue"),
        cents_to_amount(F.col("cents") - F.col("previous")).alias("revenue_change"))


def client_retention(order_log: DataFrame) -> DataFrame:
    """Per week of first orders, the share of those clients who order again in each later week.

    Orders are first reduced to one row per client and week, so the windows see
    at most one row per week of a client and per pair of weeks.
    """
    active = drop_null_keys(order_facts(order_log), [*CLIENT_KEY, "date"]).select(
        *CLIENT_KEY, week_start("date").alias("week")).distinct()
    since = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy(*CLIENT_KEY)))
    counts = since.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_clients"))
    # Every client of a cohort orders in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_clients"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active_clients",
        (F.col("active_clients") / F.col("cohort_size")).alias("retention"))


def client_name_merge(order_log: DataFrame) -> DataFrame:
    """Spellings of client names that differ only in case, white space or Unicode form, each with the one used most.

    Names are normalised once per distinct spelling, after orders are counted.
    Nothing is merged here: the result is a proposal for review.
    """
    white_space = re.compile(r"[^\S\x1c-\x1f]+")

    @F.pandas_udf("string")
    def normalised(names: pd.Series) -> pd.Series:
        return names.map(lambda s: white_space.sub(" ", unicodedata.normalize("NFC", s.lower())).strip(" "))

    spellings = drop_null_keys(order_log, CLIENT_KEY).groupBy(*CLIENT_KEY).agg(F.count(F.lit(1)).alias("order_count"))
    same = Window.partitionBy("_first", "_last")
    most = F.min(F.struct((-F.col("order_count")).alias("n"), *CLIENT_KEY)).over(same)
    return (spellings.withColumn("_first", normalised("first_name")).withColumn("_last", normalised("last_name"))
            .withColumn("_main", most).withColumn("_spellings", F.count(F.lit(1)).over(same)).filter("_spellings > 1")
            .select(*CLIENT_KEY, "order_count", F.col("_main.first_name").alias("main_first_name"),
                    F.col("_main.last_name").alias("main_last_name")))
