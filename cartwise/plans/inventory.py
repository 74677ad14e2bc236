"""Stock jobs over orders and the catalogue: ledger, restocks, snapshot, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwise.operators.ledger import (
    DEFAULT_BLOCK_SIZE, DEFAULT_POLICY, LEDGER_COLUMNS, PID, STARVED_POLICY, TIGHT_POLICY, StockPolicy,
    stock_ledger_rows,
)
from cartwise.plans.warehouse import LOW_STOCK_LIMIT
from cartwise.plans.lookups import tariff
from cartwise.schemas import PRODUCT_KEY, WAREHOUSE_LOG

# Fields of a published order message, in message order; its time is the order log's order_datetime.
PRICED_ORDER_FIELDS = [
    ("first_name", "string"), ("last_name", "string"), ("address", "string"), ("phone_number", "string"),
    ("email", "string"), ("product", "string"), ("quantity", "bigint"), ("unit_price", "double"),
    ("production_price", "double"), ("category", "string"), ("sub_category", "string"),
    ("warehouse_quantity", "bigint"), ("ship_mode", "string"), ("ship_mode_price", "double"),
    ("ship_type", "string"), ("ship_type_price", "double"), ("method_of_payment", "string"),
    ("date_of_order", "string"),
]


def stock_ledger(order_log: DataFrame, catalog: DataFrame, policy: StockPolicy = DEFAULT_POLICY,
                 block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Accept or reject each order against stock, in arrival order per product."""
    ledger, _ = stock_ledger_rows(order_log, catalog, policy, block_size)
    return ledger.select(*LEDGER_COLUMNS)


def _with_key(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the product key (and catalogue cost) to rows keyed by product id."""
    return per_product.join(products.select(PID, *PRODUCT_KEY, "catalog_production_price"), PID)


def restock_events(order_log: DataFrame, catalog: DataFrame, policy: StockPolicy = DEFAULT_POLICY,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One warehouse-log row per restocking order of the ledger."""
    ledger, products = stock_ledger_rows(order_log, catalog, policy, block_size)
    return _with_key(ledger.filter(F.col("restocked")), products).select(
        "seq", *PRODUCT_KEY, F.col("catalog_production_price").alias("production_price"),
        F.col("stock_before").alias("old_warehouse_quantity"),
        F.col("stock_after").alias("new_warehouse_quantity"))


def warehouse_log_of(events: DataFrame) -> DataFrame:
    """Restock events with the columns and types of the warehouse log (prices to the cent)."""
    return events.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE_LOG.fields])


def priced_order_messages(order_log: DataFrame, contacts: DataFrame, catalog: DataFrame, ship_tariffs: DataFrame,
                          policy: StockPolicy = DEFAULT_POLICY, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The full message of every order that stock allows; see :func:`priced_orders`."""
    ledger, products = stock_ledger_rows(order_log, catalog, policy, block_size)
    return priced_orders(order_log, ledger, contacts, products, ship_tariffs)


def priced_orders(order_log: DataFrame, ledger: DataFrame, contacts: DataFrame, products: DataFrame, ship_tariffs: DataFrame) -> DataFrame:
    """The message fields of the orders that ``ledger`` accepted: catalogue prices, stock left, contact and delivery fees.

    Orders, ledger rows and contacts meet on ``seq``. The ledger knows each order's
    product by its id in ``products``, so the long product keys are not moved with the
    orders. An order without a contact or without a matching fee keeps nulls there.
    """
    accepted = ledger.filter("accepted").select("seq", PID, F.col("stock_after").alias("warehouse_quantity"))
    prices = products.select(PID, *PRODUCT_KEY, F.col("price").alias("unit_price"), F.col("catalog_production_price").alias("production_price"))
    fees = ship_tariffs.dropDuplicates(["kind", "name"])
    orders = order_log.drop(*PRODUCT_KEY, "unit_price", "production_price").withColumnRenamed("order_datetime", "date_of_order")
    return (orders.join(accepted, "seq").join(contacts, "seq", "left")
            .join(prices, PID)
            .join(tariff(fees, "ship_mode", "ship_mode", "ship_mode_price"), "ship_mode", "left")
            .join(tariff(fees, "ship_type", "ship_type", "ship_type_price"), "ship_type", "left")
            .select("seq", *[F.col(name).cast(kind).alias(name) for name, kind in PRICED_ORDER_FIELDS]))


def stock_snapshot(order_log: DataFrame, catalog: DataFrame, policy: StockPolicy = DEFAULT_POLICY,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The catalogue with each product's live stock after all processed orders."""
    ledger, products = stock_ledger_rows(order_log, catalog, policy, block_size)
    last = _with_key(ledger.groupBy(PID).agg(F.max_by("stock_after", "seq").alias("_live")), products)
    opening = F.rint(F.col("max_order_quantity") * F.lit(policy.opening)).cast("long")
    return (catalog.join(last.select(*PRODUCT_KEY, "_live"), PRODUCT_KEY, "left")
            .select(*PRODUCT_KEY, "max_order_quantity", "price",
                    F.when(F.col("max_order_quantity").isNotNull(), F.coalesce(F.col("_live"), opening))
                    .alias("warehouse_quantity"), "production_price"))


def stock_reconciliation(order_log: DataFrame, catalog: DataFrame, policy: StockPolicy = DEFAULT_POLICY,
                         block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per product: opening, accepted units, rejections and refills must account for the closing stock."""
    ledger, products = stock_ledger_rows(order_log, catalog, policy, block_size)
    per = ledger.groupBy(PID).agg(
        F.first("s0").alias("opening_stock"), F.first("m").alias("_m"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("q"))), F.lit(0)).cast("long").alias("accepted_units"),
        F.count_if(~F.col("accepted")).alias("rejected_orders"),
        F.count_if(F.col("restocked")).alias("restocks"),
        F.max_by("stock_after", "seq").alias("closing_stock"))
    refill = F.rint(F.col("_m") * F.lit(policy.refill)).cast("long")
    balanced = F.col("closing_stock") == (F.col("opening_stock") - F.col("accepted_units")
                                          + refill * F.col("restocks"))
    return _with_key(per, products).select(
        *PRODUCT_KEY, "opening_stock", "accepted_units", "rejected_orders", "restocks", "closing_stock",
        balanced.alias("balanced"))


def rejected_orders_by_product(order_log: DataFrame, catalog: DataFrame,
                               policy: StockPolicy = STARVED_POLICY,
                               block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per product, orders and units the rule rejects under a starved policy."""
    ledger, products = stock_ledger_rows(order_log, catalog, policy, block_size)
    per = ledger.groupBy(PID).agg(
        F.count(F.lit(1)).alias("processed_orders"),
        F.count_if(~F.col("accepted")).alias("rejected_orders"),
        F.coalesce(F.sum(F.when(~F.col("accepted"), F.col("q"))), F.lit(0)).cast("long").alias("rejected_units"),
        F.count_if(F.col("restocked")).alias("restocks"))
    return _with_key(per, products).select(
        *PRODUCT_KEY, "processed_orders", "rejected_orders", "rejected_units", "restocks")


def low_stock_products(catalog: DataFrame, order_log: DataFrame, limit: int = LOW_STOCK_LIMIT) -> DataFrame:
    """Catalogue products under the stock limit, with the units orders asked for.

    Orders are aggregated per key before the join, so the join sees one row
    per product however many orders there are.
    """
    low = catalog.filter(F.col("warehouse_quantity").isNotNull() & (F.col("warehouse_quantity") < limit))
    asked = order_log.groupBy(*PRODUCT_KEY).agg(F.sum("quantity").alias("_units"),
                                               F.count(F.lit(1)).alias("_rows"))
    return (low.join(asked, PRODUCT_KEY, "left")
            .select(*PRODUCT_KEY, "warehouse_quantity", "max_order_quantity",
                    F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("ordered_units"),
                    F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("ordered_rows")))
