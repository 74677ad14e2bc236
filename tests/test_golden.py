"""Reports on small hand-made logs whose expected rows are worked out by hand.

The rows are made up for the tests: a product name reused in two
sub-categories, a ship mode in another case, a week-late order with a new
price, an unreadable time, and null keys.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwise.plans import reports, warehouse
from cartwise.schemas import ORDER_LOG, WAREHOUSE_LOG

ORDERS = [
    (1, "Ann", "Lee", "Notebook", "Office", "Paper", 4, "2.50", "1.88", "Card", "Same Day", "Courier", "2025-05-06T14:10:00"),
    (2, "Bo", "Kim", "Chair", "Furniture", "Seats", 1, "100.00", "75.00", "Card", "Standard Class", "Courier", "2025-05-05T19:00:00"),
    (3, "Ann", "Lee", "Notebook", "Office", "Binders", 2, "4.00", "3.00", "Cash on delivery", "SAME DAY", "Parcel Machine", "2025-05-05T19:59:59"),
    (4, "Ann", "Ray", "Chair", "Furniture", "Seats", 2, "90.00", "75.00", "Card", "Same Day", "Pick-up Point", "2025-04-29T00:00:00"),
    (5, "Bo", "Kim", "Notebook", "Office", "Paper", 1, "2.50", "1.88", "Card on delivery", "First Class", "Courier", "not-a-date"),
    (6, "Cy", "Fox", None, "Furniture", "Seats", 1, "10.00", "7.50", "Card", None, "Courier", "2025-05-06T23:30:00"),
]

RESTOCKS = [
    (1, "Furniture", "Seats", "Chair", "75.00", 200, 2199),
    (2, "Office", "Paper", "Notebook", "1.88", 50, 99),
    (3, "Furniture", "Seats", "Chair", None, 200, 2198),
    (4, "Office", "Binders", "Notebook", "3.00", 20, 100),
]


def _typed(rows, money_at):
    out = []
    for r in rows:
        r = list(r)
        for i in money_at:
            r[i] = None if r[i] is None else Decimal(r[i])
        out.append(tuple(r))
    return out


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(_typed(ORDERS, [7, 8]), ORDER_LOG)


@pytest.fixture(scope="module")
def restocks(spark):
    return spark.createDataFrame(_typed(RESTOCKS, [4]), WAREHOUSE_LOG)


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def want(*rs):
    return sorted(tuple(str(v) for v in r) for r in rs)


def test_sales_by_product(orders):
    assert rows(reports.sales_by_product(orders)) == want(("Chair", 3, 280.0, 100.0), ("Notebook", 7, 20.5, 2.5))


def test_time_reports(spark, orders):
    assert rows(reports.orders_over_time(orders)) == want(
        ("2025-04-29", 1), ("2025-05-05", 2), ("2025-05-06", 2))
    hours = {r.hour: r.order_count for r in reports.orders_by_hour(spark, orders).collect()}
    assert len(hours) == 24 and hours[0] == 1 and hours[14] == 1 and hours[19] == 2 and hours[23] == 1
    assert sum(hours.values()) == 5
    assert rows(reports.sales_heatmap(orders)) == want(
        ("2025-04-29", "Tuesday", 0, 1, 180.0), ("2025-05-05", "Monday", 19, 2, 108.0),
        ("2025-05-06", "Tuesday", 14, 1, 10.0), ("2025-05-06", "Tuesday", 23, 1, 10.0))
    assert rows(reports.revenue_by_day(orders)) == want(
        ("2025-04-29", 180.0), ("2025-05-05", 108.0), ("2025-05-06", 20.0))
    assert rows(reports.avg_order_value(orders)) == want(
        ("2025-04-29", 180.0), ("2025-05-05", 54.0), ("2025-05-06", 10.0))


def test_client_and_product_reports(orders):
    assert rows(reports.revenue_by_product(orders)) == want(("Chair", 280.0), ("Notebook", 20.5))
    assert rows(reports.client_stats(orders)) == want(
        ("Ann", "Lee", 6, 18.0, 2), ("Ann", "Ray", 2, 180.0, 1), ("Bo", "Kim", 2, 102.5, 1), ("Cy", "Fox", 1, 10.0, 1))
    assert rows(reports.profit_by_product_category(orders)) == want(
        ("Furniture", "Seats", "Chair", 225.0, 280.0, 55.0), ("Office", "Binders", "Notebook", 6.0, 8.0, 2.0),
        ("Office", "Paper", "Notebook", 9.4, 12.5, 3.1))
    assert rows(reports.revenue_by_sub_category(orders)) == want(
        ("Furniture", "Seats", 290.0), ("Office", "Binders", 8.0), ("Office", "Paper", 12.5))


def test_shipping_and_payment(orders):
    assert [tuple(r) for r in reports.orders_by_ship_mode(orders).collect()] == [
        ("Same Day", 2, 40.0), ("First Class", 1, 20.0), ("SAME DAY", 1, 20.0), ("Standard Class", 1, 20.0)]
    assert [tuple(r) for r in reports.orders_by_ship_type(orders).collect()] == [
        ("Courier", 4, 66.67), ("Parcel Machine", 1, 16.67), ("Pick-up Point", 1, 16.67)]
    assert rows(reports.avg_order_value_by_payment(orders)) == want(
        ("Card", 75.0), ("Card on delivery", 2.5), ("Cash on delivery", 8.0))
    assert [tuple(r) for r in reports.top_express_products(orders).collect()] == [("Notebook", 2), ("Chair", 1)]


def test_express_top_ten_ties_by_name(spark):
    base = list(ORDERS[0])
    made = []
    for i, name in enumerate("KJIHGFEDCBA"):
        row = list(base)
        row[0], row[3] = i + 10, f"Item {name}"
        made.append(tuple(row))
    df = spark.createDataFrame(_typed(made, [7, 8]), ORDER_LOG)
    top = [r.product for r in reports.top_express_products(df).collect()]
    assert top == [f"Item {c}" for c in "ABCDEFGHIJ"]


def test_warehouse_reports(restocks):
    assert rows(warehouse.warehouse_summary(restocks)) == want(
        ("Furniture", "Seats", "Chair", 4397, 75.0), ("Office", "Binders", "Notebook", 100, 3.0),
        ("Office", "Paper", "Notebook", 99, 1.88))
    assert rows(warehouse.current_stock(restocks)) == want(
        ("Furniture", "Seats", "Chair", 75.0, 2198, False), ("Office", "Binders", "Notebook", 3.0, 100, False),
        ("Office", "Paper", "Notebook", 1.88, 99, True))


def test_empty_logs(spark):
    empty = spark.createDataFrame([], ORDER_LOG)
    assert reports.sales_by_product(empty).count() == 0
    assert reports.orders_by_ship_mode(empty).count() == 0
    hours = reports.orders_by_hour(spark, empty).collect()
    assert len(hours) == 24 and all(r.order_count == 0 for r in hours)
    assert warehouse.current_stock(spark.createDataFrame([], WAREHOUSE_LOG)).count() == 0


def test_results_do_not_depend_on_partitioning(orders):
    a = rows(reports.client_stats(orders))
    b = rows(reports.client_stats(orders.repartition(5, F.col("seq"))))
    assert a == b
