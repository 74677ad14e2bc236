"""Catalogue preparation from sales workbook rows, and the shipping tariffs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cartwise.functions.money import round_money
from cartwise.operators.relational import distinct_first_seen, drop_null_keys
from cartwise.schemas import PRODUCT_KEY, PRODUCT_MASTER
from cartwise.sources.csv_files import write_snapshot_csv

# Delivery prices paired by position with ship modes in order of first appearance.
SHIP_MODE_PRICES = [3, 0, 7, 15]
# Fixed delivery prices per ship type.
SHIP_TYPE_PRICES = [("Courier", 10), ("Parcel Machine", 0), ("Pick-up Point", 0)]
# Opening stock is this many times the largest order; production price is this share of price.
STOCK_FACTOR = 100
COST_RATIO = 0.75

SALES_COLUMNS = ["seq", "ship_mode", "category", "sub_category", "product", "sales", "quantity"]


def select_sales_columns(sales_rows: DataFrame) -> DataFrame:
    """Keep the six sales columns (and seq) the catalogue is prepared from."""
    return sales_rows.select(*SALES_COLUMNS)


def derive_unit_price(sales: DataFrame) -> DataFrame:
    """price = sales / quantity; null when either is null or quantity is 0."""
    q = F.col("quantity")
    return sales.withColumn(
        "unit_price", F.when(q != 0, F.try_divide(F.col("sales"), q.cast("double"))))


def catalog_pricing(products: DataFrame, stock_factor: int = STOCK_FACTOR,
                    cost_ratio: float = COST_RATIO) -> DataFrame:
    """Opening stock and production price from max quantity and mean price."""
    price = round_money(F.col("mean_price"))
    return products.select(
        *PRODUCT_KEY, F.col("max_order_quantity"), price.alias("price"),
        (F.col("max_order_quantity") * F.lit(stock_factor)).cast("long").alias("warehouse_quantity"),
        round_money(price * F.lit(cost_ratio)).alias("production_price"))


def prepare_catalog(sales_rows: DataFrame, stock_factor: int = STOCK_FACTOR,
                    cost_ratio: float = COST_RATIO) -> DataFrame:
    """One catalogue row per product key with all parts present.

    price is the unweighted mean of per-row unit prices, not total sales over
    total quantity.
    """
    return catalog_pricing(mean_prices(sales_rows), stock_factor, cost_ratio)


def mean_prices(sales_rows: DataFrame) -> DataFrame:
    """Largest quantity and mean unit price per product: one grouped aggregate with a partial step.

    Unit prices are summed as decimals, so the mean is the same however the rows
    are spread and in whatever order they come.
    """
    sales = derive_unit_price(drop_null_keys(select_sales_columns(sales_rows), PRODUCT_KEY))
    exact = F.col("unit_price").try_cast("decimal(28, 12)")
    return sales.groupBy(*PRODUCT_KEY).agg(
        F.max("quantity").alias("max_order_quantity"), (F.sum(exact).cast("double") / F.nullif(F.count(exact), F.lit(0))).alias("mean_price"))


def ship_mode_tariff(sales_rows: DataFrame, prices: Sequence[int] = tuple(SHIP_MODE_PRICES)) -> DataFrame:
    """Distinct ship modes (a null counts as one) by first appearance, priced by position.

    Fails with an error when the number of distinct modes differs from the
    number of prices. The distinct step is a partial aggregate; only the
    distinct values are numbered.
    """
    spark = sales_rows.sparkSession
    firsts = distinct_first_seen(sales_rows, "ship_mode")
    numbered = firsts.withColumn("position", F.row_number().over(Window.orderBy("first_seq")))
    price_table = spark.createDataFrame([(i + 1, int(p)) for i, p in enumerate(prices)],
                                        "position INT, price BIGINT")
    n_modes = firsts.agg(F.count(F.lit(1))).scalar()
    checked = price_table.join(numbered, "position", "full").withColumn(
        "_check", F.when(n_modes != F.lit(len(prices)),
                         F.raise_error(F.concat(F.lit("ship modes and prices differ in number: "),
                                                n_modes.cast("string"),
                                                F.lit(f" modes, {len(prices)} prices")))))
    return (checked.filter(F.col("_check").isNull())
            .orderBy("position").select("ship_mode", F.col("price").cast("long")))


def ship_type_tariff(spark: SparkSession) -> DataFrame:
    """The fixed ship-type tariff."""
    return spark.createDataFrame(SHIP_TYPE_PRICES, "ship_type STRING, price BIGINT")


def catalogue_drift(sales_rows: DataFrame, product_master: DataFrame) -> DataFrame:
    """Prepared catalogue against the catalogue in use, per product in both."""
    prepared = prepare_catalog(sales_rows).select(
        *PRODUCT_KEY, F.col("price").alias("prepared_price"),
        F.col("max_order_quantity").alias("prepared_max_quantity"))
    master = product_master.select(*PRODUCT_KEY, F.col("price").alias("master_price"),
                                   F.col("max_order_quantity").alias("master_max_quantity"))
    joined = prepared.join(master, PRODUCT_KEY, "inner")
    changed = F.rint(F.col("prepared_price") * 100) != F.rint(F.col("master_price") * 100)
    return joined.select(*PRODUCT_KEY, "prepared_price", "master_price", "prepared_max_quantity",
                         "master_max_quantity", changed.alias("price_changed"))


def sales_rows_rejects(sales_rows: DataFrame) -> DataFrame:
    """Workbook rows the preparation cannot use fully, with the first failing check.

    A repeated row is found by grouping on the full content (nulls equal) and
    joining the group's first seq back; the group step is a partial aggregate
    and the join is split by adaptive execution if one content is very common.
    """
    content = [c for c in sales_rows.columns if c != "seq"]
    firsts = sales_rows.groupBy(*content).agg(F.min("seq").alias("_first_seq"))
    cond = None
    for c in content:
        eq = sales_rows[c].eqNullSafe(firsts[c])
        cond = eq if cond is None else cond & eq
    with_first = sales_rows.join(firsts, cond, "inner").select(sales_rows["*"], firsts["_first_seq"])
    reason = (F.when(F.col("category").isNull() | F.col("sub_category").isNull() | F.col("product").isNull(),
                     F.lit("null_key"))
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
              .when(F.col("sales").isNull(), F.lit("null_sales"))
              .when(F.col("seq") > F.col("_first_seq"), F.lit("repeated_row")))
    return with_first.select("seq", reason.alias("reason")).filter(F.col("reason").isNotNull())


def write_catalog_files(spark: SparkSession, sales_rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the catalogue and both tariffs as CSV with a header row; returns the paths of what was written.

    A ship-mode tariff that fails, as when modes and prices differ in number, is
    logged and left out; the catalogue does not depend on it.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("catalog", "ship_types", "ship_modes")}
    write_snapshot_csv(prepare_catalog(sales_rows), paths["catalog"])
    write_snapshot_csv(ship_type_tariff(spark), paths["ship_types"])
    try:
        write_snapshot_csv(ship_mode_tariff(sales_rows), paths["ship_modes"])
    except Exception:
        logging.getLogger(__name__).exception("the ship-mode tariff was not written")
        del paths["ship_modes"]
    return paths


CATALOG_SCHEMA = PRODUCT_MASTER
