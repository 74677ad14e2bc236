"""Message checks on hand-made payloads (all made up for the test)."""

import datetime
import json

from cartwise.plans import ingestion
from cartwise.schemas import TOPIC_MESSAGES

GOOD = {"first_name": "Ann", "last_name": "NA", "address": "1 Test Way", "phone_number": "555-0000",
        "email": "ann@example.test", "product": 'Shelf, 72" wide', "quantity": 2, "unit_price": 19.995,
        "production_price": 15, "category": "Home", "sub_category": "Storage", "warehouse_quantity": 900,
        "ship_mode": "Same Day", "ship_mode_price": 15.0, "ship_type": "Courier", "ship_type_price": 10.0,
        "method_of_payment": "Card", "date_of_order": "2025-05-06T14:10:00"}


def message(offset, payload, topic="shop.orders"):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (topic, 0, offset, datetime.datetime(2025, 5, 7), text)


def test_checks_and_decoding(spark):
    extra = dict(GOOD, coupon="X1")
    nulled = dict(GOOD, ship_mode=None)
    missing = {k: v for k, v in GOOD.items() if k != "unit_price"}
    fraction = dict(GOOD, quantity=2.0)
    text_count = dict(GOOD, quantity="2")
    restock_bad = {"category": "Home", "sub_category": "Storage", "product": "Shelf", "production_price": "1.5",
                   "old_warehouse_quantity": 1, "new_warehouse_quantity": 2}
    msgs = spark.createDataFrame([
        message(0, GOOD), message(1, GOOD), message(2, extra), message(3, nulled), message(4, missing),
        message(5, fraction), message(6, text_count), message(7, '{"first_name": "Ann"'), message(8, "[]"),
        message(9, "null"), message(9, "null"), message(0, restock_bad, "shop.restocks"),
    ], TOPIC_MESSAGES)
    accepted = {r.offset_id: r for r in ingestion.order_ingestion(msgs).collect()}
    assert sorted(accepted) == [0, 1, 2, 3]
    assert accepted[0].product == 'Shelf, 72" wide' and accepted[0].last_name == "NA"
    assert str(accepted[0].unit_price) == "20.00" and str(accepted[0].production_price) == "15.00"
    assert accepted[3].ship_mode is None
    rejects = {(r.topic, r.offset_id): (r.reason, r.field) for r in ingestion.message_rejects(msgs).collect()}
    assert rejects == {
        ("shop.orders", 4): ("missing_field", "unit_price"),
        ("shop.orders", 5): ("wrong_type", "quantity"),
        ("shop.orders", 6): ("wrong_type", "quantity"),
        ("shop.orders", 7): ("malformed", None),
        ("shop.orders", 8): ("malformed", None),
        ("shop.orders", 9): ("malformed", None),
        ("shop.restocks", 0): ("wrong_type", "production_price"),
    }
