"""Declared schemas of every relation. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

MONEY = DecimalType(18, 2)

# The product key: a product name is only unique within its sub-category.
PRODUCT_KEY = ["category", "sub_category", "product"]
CLIENT_KEY = ["first_name", "last_name"]


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The twelve logged order fields, in log order (after seq).
ORDER_FIELDS = [
    ("first_name", StringType()), ("last_name", StringType()),
    ("product", StringType()), ("category", StringType()),
    ("sub_category", StringType()), ("quantity", LongType()),
    ("unit_price", MONEY), ("production_price", MONEY),
    ("method_of_payment", StringType()), ("ship_mode", StringType()),
    ("ship_type", StringType()), ("order_datetime", StringType()),
]
ORDER_LOG = _struct(("seq", LongType()), *ORDER_FIELDS)

RESTOCK_FIELDS = [
    ("category", StringType()), ("sub_category", StringType()),
    ("product", StringType()), ("production_price", MONEY),
    ("old_warehouse_quantity", LongType()), ("new_warehouse_quantity", LongType()),
]
WAREHOUSE_LOG = _struct(("seq", LongType()), *RESTOCK_FIELDS)

TOPIC_MESSAGES = _struct(
    ("topic", StringType()), ("partition_id", IntegerType()),
    ("offset_id", LongType()), ("received_at", TimestampType()),
    ("payload", StringType()),
)

SALES_ROWS = _struct(
    ("seq", LongType()), ("row_id", LongType()), ("order_id", StringType()),
    ("order_date", DateType()), ("ship_mode", StringType()),
    ("customer_id", StringType()), ("segment", StringType()),
    ("category", StringType()), ("sub_category", StringType()),
    ("product", StringType()), ("sales", DoubleType()), ("quantity", LongType()),
    ("discount", DoubleType()), ("profit", DoubleType()),
)

# The six workbook columns the catalogue is prepared from.
SALES_RAW = _struct(
    ("seq", LongType()), ("ship_mode", StringType()), ("category", StringType()),
    ("sub_category", StringType()), ("product", StringType()),
    ("sales", DoubleType()), ("quantity", LongType()),
)

PRODUCT_MASTER = _struct(
    ("category", StringType()), ("sub_category", StringType()),
    ("product", StringType()), ("max_order_quantity", LongType()),
    ("price", DoubleType()), ("warehouse_quantity", LongType()),
    ("production_price", DoubleType()),
)

SHIP_TARIFFS = _struct(("kind", StringType()), ("name", StringType()), ("price", LongType()))

ORDER_LOG_WITH_TIME = StructType(ORDER_LOG.fields + [StructField("order_time", TimestampNTZType(), True)])

ORDER_CONTACTS = _struct(("seq", LongType()), ("address", StringType()), ("phone_number", StringType()),
                         ("email", StringType()))

LEDGER = _struct(
    ("seq", LongType()), ("accepted", BooleanType()), ("stock_before", LongType()),
    ("stock_after", LongType()), ("restocked", BooleanType()),
)

TABLES = {
    "order_log": ORDER_LOG,
    "warehouse_log": WAREHOUSE_LOG,
    "topic_messages": TOPIC_MESSAGES,
    "sales_rows": SALES_ROWS,
    "product_master": PRODUCT_MASTER,
    "ship_tariffs": SHIP_TARIFFS,
    "order_contacts": ORDER_CONTACTS,
}
