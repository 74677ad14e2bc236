"""Late partitions, re-sent deliveries, existing logs and malformed input, on made-up messages."""

import json
from pathlib import Path
from threading import Event
from time import sleep

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartwise.functions.events import ORDERS_TOPIC, RESTOCKS_TOPIC
from cartwise.functions.times import parse_order_time
from cartwise.plans import catalog, dashboard, ingestion, logs
from cartwise.schemas import SALES_ROWS, TOPIC_MESSAGES
from cartwise.sources import csv_files, versions
from cartwise.streaming import consumer, ingest
from cartwise.streaming.sources import file_stream, run_until_drained

SHIP_TYPES = StructType([StructField("ship_type", StringType()), StructField("price", LongType())])
RESTOCK = json.dumps({"category": "c", "sub_category": "s", "product": "p", "production_price": 1.5,
                      "old_warehouse_quantity": 1, "new_warehouse_quantity": 9})


def messages(spark, keys, payload=RESTOCK, topic=RESTOCKS_TOPIC):
    """``keys``: (partition, offset, hour of arrival)."""
    rows = spark.createDataFrame([(topic, p, o, f"2026-03-02 {h:02}:00:00", payload) for p, o, h in keys],
                                 "topic string, partition_id int, offset_id long, at string, payload string")
    return rows.selectExpr("topic", "partition_id", "offset_id", "cast(at as timestamp) received_at", "payload")


def test_stream_keeps_late_partitions_and_logs_each_delivery_once(spark, scratch):
    src, log, rejects = f"{scratch}/src", f"{scratch}/log", f"{scratch}/rejects"
    logs.append_warehouse_log(spark, messages(spark, [(5, 0, 1), (5, 1, 1)]), log)  # a log with earlier rows
    for keys in ([(0, 0, 9), (0, 1, 9), (0, 1, 9)], [(1, 0, 1), (1, 1, 2), (0, 0, 9), (5, 1, 1)]):
        messages(spark, keys).coalesce(1).write.mode("append").parquet(src)
        run_until_drained(ingest.start_restock_ingestion(spark, file_stream(spark, src, TOPIC_MESSAGES), log, rejects,
                                                         f"{scratch}/checkpoint", available_now=True))
    bad = messages(spark, [(2, 0, 1)], "{}")
    for _ in range(2):  # a batch that runs again
        ingest.ingest_batch(bad, RESTOCKS_TOPIC, log, rejects)
    seqs = sorted(r.seq for r in spark.read.parquet(log).collect())
    assert seqs == sorted(o * ingestion.SEQ_PARTITIONS + p for p, o in [(0, 0), (0, 1), (1, 0), (1, 1), (5, 0), (5, 1)])
    assert [r.reason is not None for r in spark.read.parquet(rejects).collect()] == [True]


def test_partition_number_over_the_bound_fails(spark, scratch):
    with pytest.raises(Exception, match="partition numbers must be under"):
        logs.append_warehouse_log(spark, messages(spark, [(1024, 0, 1)]), f"{scratch}/log")


@pytest.mark.parametrize("payload", [RESTOCK + " trailing", RESTOCK + RESTOCK, RESTOCK + "] x", RESTOCK + ",1", "[" + RESTOCK + "]", ""])
def test_text_beside_the_object_is_malformed(spark, payload):
    assert [r.reason for r in ingestion.message_rejects(messages(spark, [(0, 0, 1)], payload)).collect()] == ["malformed"]


def test_batch_jobs_take_the_last_of_repeated_fields(spark):
    # A made-up message that names a field twice, the first time with a wrong type.
    rows = messages(spark, [(0, 0, 1)], '{"category": 5, ' + RESTOCK[1:])
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert ingestion.message_rejects(rows).count() == 0
    assert [r.category for r in ingestion.restock_ingestion(rows).collect()] == ["c"]


def test_order_time_ends_with_its_seconds(spark):
    times = spark.createDataFrame([("2026-03-02T10:00:00",), ("2026-03-02T10:00:00\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_order_time("t")).collect()] == [False, True]


def test_lateness_does_not_depend_on_the_session_zone(spark):
    order = {"first_name": None, "last_name": None, "product": None, "category": None, "sub_category": None, "quantity": 1,
             "unit_price": 1, "production_price": 1, "method_of_payment": None, "ship_mode": None, "ship_type": None}
    rows = messages(spark, [(0, 0, 1)], json.dumps(order | {"date_of_order": "2026-10-25T00:00:00"}), ORDERS_TOPIC)
    rows = rows.selectExpr("topic", "partition_id", "offset_id", "timestamp_seconds(1792892400) received_at", "payload")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # 01:40 UTC is in the repeated hour
        assert ingestion.message_lateness(rows).first().max_lateness_seconds == 1792892400 - 1792886400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_failed_report_leaves_its_previous_snapshot(spark, scratch):
    good = spark.range(3)
    manifest = dashboard.publish_dashboard(spark, {"r": lambda: good}, scratch)
    assert manifest.first().status == "ok"
    manifest = dashboard.publish_dashboard(spark, {"r": lambda: good.selectExpr("id", "raise_error('broken')")}, scratch)
    assert manifest.first().status == "failed"
    assert dashboard.published_report(spark, scratch, "r").count() == 3


@pytest.mark.parametrize("failing", ["csv", "marker"])
def test_snapshot_survives_a_failure_in_any_write(spark, scratch, monkeypatch, failing):
    dashboard.publish_dashboard(spark, {"r": lambda: spark.range(3)}, scratch)

    def broken(*_):
        raise OSError("made to fail for this test")

    with monkeypatch.context() as patch:
        patch.setattr(*((dashboard, "write_snapshot_csv") if failing == "csv" else (versions.Versions, "commit")), broken)
        assert dashboard.publish_dashboard(spark, {"r": lambda: spark.range(5)}, scratch).first().status == "failed"
    assert dashboard.published_report(spark, scratch, "r").count() == 3
    assert dashboard.publish_dashboard(spark, {"r": lambda: spark.range(7)}, scratch).first().row_count == 7
    assert dashboard.published_report(spark, scratch, "r").count() == 7
    for n in range(3):
        dashboard.publish_dashboard(spark, {"r": lambda: spark.range(n)}, scratch)
    assert len(list(Path(scratch, "r").glob("version=*"))) == 2


def test_failed_refresh_is_tried_again_without_new_messages(spark, scratch):
    messages(spark, [(0, 0, 1)]).write.parquet(f"{scratch}/topic")
    out, broken = f"{scratch}/out", Event()
    run_until_drained(consumer.start_ingestion(file_stream(spark, f"{scratch}/topic", TOPIC_MESSAGES), out, f"{scratch}/ck", available_now=True))

    def change(builders):
        if not broken.is_set():
            broken.set()
            return {"current_stock": lambda: spark.range(1).selectExpr("raise_error('made to fail')")}
        return {"current_stock": builders["current_stock"]}

    clock = consumer.start_refreshes(spark, out, f"{scratch}/clock", "1 second", change)
    for _ in range(120):
        tried = [r.status for r in dashboard.refreshes(spark, f"{out}/dashboard").collect()] if Path(out, "dashboard/_refreshes").exists() else []
        if "ok" in tried:
            break
        sleep(1)
    clock.stop()
    assert {"failed", "ok"} == set(tried)
    assert [r.current_stock for r in dashboard.published_report(spark, f"{out}/dashboard", "current_stock").collect()] == [9]


def test_unreadable_logs_are_recorded_as_failed_refreshes(spark, scratch):
    with pytest.raises(Exception):
        consumer.refresh_from_logs(spark, scratch)
    assert [r.status for r in dashboard.manifest(spark, f"{scratch}/dashboard").collect()] == ["failed"] * 16


def test_catalogue_is_written_when_the_ship_modes_do_not_fit_the_prices(spark, scratch):
    rows = spark.range(5).selectExpr("id seq", "concat('mode ', id) ship_mode", "'c' category", "'s' sub_category", "'p' product", "3.0D sales", "2L quantity")
    prepared = catalog.write_catalog_files(spark, rows, scratch)
    assert [tuple(r) for r in csv_files.scan_csv(spark, prepared["catalog"], catalog.CATALOG_SCHEMA).collect()] == [("c", "s", "p", 2, 1.5, 200, 1.12)]
    assert csv_files.scan_csv(spark, prepared["ship_types"], SHIP_TYPES).count() == 3
    assert "ship_modes" not in prepared


def test_mean_price_does_not_depend_on_the_order_of_rows(spark):
    prices = [0.1 * k for k in range(1, 400)] + [1e9 + 0.005]
    rows = spark.createDataFrame([(k, "c", "s", "p", p) for k, p in enumerate(prices)], "seq long, category string, sub_category string, product string, sales double")
    rows = rows.selectExpr("*", "1L quantity", "'m' ship_mode")
    means = {catalog.mean_prices(rows.repartition(n, "seq")).first().mean_price for n in (1, 3, 7)}
    assert len(means) == 1


def test_ship_modes_of_no_rows_are_an_error(spark):
    with pytest.raises(Exception, match="differ in number"):
        catalog.ship_mode_tariff(spark.createDataFrame([], SALES_ROWS)).collect()
