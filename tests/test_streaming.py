"""Streams give the batch result for any batch split, across a restart and a replayed batch."""

import os
from pathlib import Path

from pyspark.sql import Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartwise import jobs
from cartwise.operators.ledger import stock_ledger_rows
from cartwise.plans.dashboard import published_report
from cartwise.plans.inventory import priced_orders
from cartwise.schemas import ORDER_LOG, PRODUCT_KEY, TOPIC_MESSAGES, WAREHOUSE_LOG
from cartwise.sources.tables import read_table
from cartwise.streaming import consumer, current_stock, dashboard, ingest, late_orders, producer, stock_ledger
from cartwise.streaming.sources import MESSAGE_CODEC, file_stream, publish_to_topic, run_until_drained, table_stream, write_batch_partition
from cartwise.streaming.state import SeenRows
from tests.oracle import rows_equal


def land(spark, df, folder, parts, first=0, last=None):
    """Write ``df`` as ``parts`` files split by seq (ascending), keeping files first..last."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("seq")))
    for i in range(first, last if last is not None else parts):
        ranked.filter(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder, schema):
    return file_stream(spark, folder, schema, max_files_per_trigger=1)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_batches_follow_the_size_of_a_table_and_not_its_files(spark, data_root, scratch):
    read_table(spark, f"{data_root}/odd", "order_log").repartition(5).write.parquet(f"{scratch}/order_log.parquet")
    for limit, batches in (({}, 1), ({"max_bytes_per_trigger": 1}, 5)):
        run = f"{scratch}/{batches}"
        run_until_drained(late_orders.start_late_orders(table_stream(spark, scratch, "order_log", **limit), f"{run}/out", f"{run}/ck", available_now=True))
        assert sum(name.isdigit() for name in os.listdir(f"{run}/ck/commits")) == batches


def test_late_orders_across_restart(spark, data_root, scratch):
    d = f"{data_root}/odd"
    orders = read_table(spark, d, "order_log")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    land(spark, orders, src, 4, 0, 2)
    run_until_drained(late_orders.start_late_orders(stream_of(spark, src, ORDER_LOG), out, ck, available_now=True))
    land(spark, orders, src, 4, 2, 4)
    land(spark, orders, src, 4, 1, 3)  # stored orders again, in new files
    run_until_drained(late_orders.start_late_orders(stream_of(spark, src, ORDER_LOG), out, ck, available_now=True))
    got = _rows(late_orders.late_orders_snapshot(spark, out))
    m = jobs.reports.measured(orders, "sales_heatmap")
    want = _rows(m.select("date", F.col("hour").cast("int"), F.col("rows"),
                          F.coalesce(F.col("revenue_cents"), F.lit(0)) / 100.0))
    ok, why = rows_equal(got, want)
    assert ok, why


def test_current_stock_stream(spark, data_root, scratch):
    d = f"{data_root}/odd"
    log = read_table(spark, d, "warehouse_log")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    land(spark, log, src, 3)
    land(spark, log, src, 3, 0, 2)  # stored restocks again, in new files
    run_until_drained(current_stock.start_current_stock(stream_of(spark, src, WAREHOUSE_LOG), out, ck,
                                                        available_now=True))
    for name in ["warehouse_summary", "current_stock"]:
        ok, why = rows_equal(_rows(published_report(spark, out, name)), _rows(getattr(jobs, name)(spark, d)))
        assert ok, (name, why)
    assert current_stock.current_stock_snapshot(spark, out).count() == jobs.current_stock(spark, d).count()


def test_stream_dashboard_equals_batch(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    orders = read_table(spark, d, "order_log")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    land(spark, orders, src, 3, 0, 1)
    run_until_drained(dashboard.start_stream_dashboard(stream_of(spark, src, ORDER_LOG), out, ck,
                                                       available_now=True))
    land(spark, orders, src, 3, 0, 3)  # with the first part again, in a new file
    run_until_drained(dashboard.start_stream_dashboard(stream_of(spark, src, ORDER_LOG), out, ck,
                                                       available_now=True))
    manifest = {r.report: r for r in dashboard.manifest(spark, out).collect()}
    assert len(manifest) == 14
    for name, row in manifest.items():
        assert row.status == "ok"
        ok, why = rows_equal(_rows(published_report(spark, out, name)), _rows(getattr(jobs, name)(spark, d)))
        assert ok, (name, why)
    again = {r.report: r.row_count for r in dashboard.refresh_dashboard(spark, out).collect()}
    assert again == {k: v.row_count for k, v in manifest.items()}


def test_stream_ledger_with_restart_and_replay(spark, data_root, scratch):
    d = f"{data_root}/odd"
    orders = read_table(spark, d, "order_log")
    catalog = read_table(spark, d, "product_master")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    land(spark, orders, src, 4, 0, 2)
    run_until_drained(stock_ledger.start_stream_stock_ledger(stream_of(spark, src, ORDER_LOG), catalog, out, ck,
                                                             available_now=True))
    land(spark, orders, src, 4, 2, 4)
    land(spark, orders, src, 4, 1, 2)  # the second file again: a replayed batch
    run_until_drained(stock_ledger.start_stream_stock_ledger(stream_of(spark, src, ORDER_LOG), catalog, out, ck,
                                                             available_now=True))
    got = _rows(stock_ledger.ledger_snapshot(spark, out))
    want = _rows(jobs.stock_ledger(spark, d))
    ok, why = rows_equal(got, want)
    assert ok, why
    restocks = spark.read.parquet(f"{out}/restock_topic")
    assert restocks.count() == jobs.restock_events(spark, d).count()


def test_order_ingestion_stream(spark, data_root, scratch):
    d = f"{data_root}/odd"
    messages = read_table(spark, d, "topic_messages")
    src, ck = f"{scratch}/src", f"{scratch}/ck"
    log, rejects = f"{scratch}/order_log", f"{scratch}/rejects"
    ranked = messages.withColumn("seq", F.col("offset_id"))
    land(spark, ranked, src, 3, 0, 1)
    schema = StructType(TOPIC_MESSAGES.fields + [StructField("seq", LongType())])
    run_until_drained(ingest.start_order_ingestion(spark, stream_of(spark, src, schema), log, rejects, ck,
                                                   available_now=True))
    land(spark, ranked, src, 3, 1, 3)
    run_until_drained(ingest.start_order_ingestion(spark, stream_of(spark, src, schema), log, rejects, ck,
                                                   available_now=True))
    got = spark.read.parquet(log)
    want = jobs.order_ingestion(spark, d)
    assert got.count() == want.count()
    assert got.select("seq").distinct().count() == got.count()
    rejected = spark.read.parquet(rejects)
    want_rej = jobs.message_rejects(spark, d).filter(F.col("topic") == "shop.orders")
    assert rejected.count() == want_rej.count()


def test_stream_ledger_starved_policy_small_blocks(spark, data_root, scratch):
    from cartwise.operators.ledger import STARVED_POLICY
    from cartwise.plans import inventory
    d = f"{data_root}/odd"
    orders = read_table(spark, d, "order_log")
    catalog = read_table(spark, d, "product_master")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    land(spark, orders, src, 3)
    run_until_drained(stock_ledger.start_stream_stock_ledger(
        stream_of(spark, src, ORDER_LOG), catalog, out, ck, policy=STARVED_POLICY, available_now=True,
        block_size=5000))
    got = _rows(stock_ledger.ledger_snapshot(spark, out))
    want = _rows(inventory.stock_ledger(orders, catalog, STARVED_POLICY))
    ok, why = rows_equal(got, want)
    assert ok, why


def test_restock_ingestion_stream(spark, data_root, scratch):
    d = f"{data_root}/odd"
    messages = read_table(spark, d, "topic_messages").withColumn("seq", F.col("offset_id"))
    src, ck = f"{scratch}/src", f"{scratch}/ck"
    log, rejects = f"{scratch}/warehouse_log", f"{scratch}/rejects"
    land(spark, messages, src, 2)
    schema = StructType(TOPIC_MESSAGES.fields + [StructField("seq", LongType())])
    run_until_drained(ingest.start_restock_ingestion(spark, stream_of(spark, src, schema), log, rejects, ck,
                                                     available_now=True))
    assert spark.read.parquet(log).count() == jobs.restock_ingestion(spark, d).count()
    want_rej = jobs.message_rejects(spark, d).filter(F.col("topic") == "shop.restocks").count()
    assert spark.read.parquet(rejects).count() == want_rej


def test_stored_orders_after_restart_and_repeated_deliveries(spark, data_root, scratch):
    """Half of the messages, then all of them again: every delivery is stored once, as the batch jobs decide."""
    messages = read_table(spark, f"{data_root}/odd", "topic_messages")
    log, rejects = f"{scratch}/log", f"{scratch}/rejects"
    for arriving in (messages.filter("offset_id % 2 = 0"), messages):
        arriving.write.mode("append").parquet(f"{scratch}/topic")
        run_until_drained(ingest.start_order_ingestion(spark, stream_of(spark, f"{scratch}/topic", TOPIC_MESSAGES), log,
                                                       rejects, f"{scratch}/ck", available_now=True))
    stored = ingest.stored_orders(spark, log, rejects)
    logged = jobs.order_ingestion(spark, f"{data_root}/odd")
    refused = jobs.message_rejects(spark, f"{data_root}/odd").filter("topic = 'shop.orders'").drop("topic")
    for status, want in (("logged", logged), ("rejected", refused)):
        ok, why = rows_equal(_rows(stored.filter(F.col("status") == status).select(*want.columns)), _rows(want))
        assert ok, why


def test_last_value_of_a_repeated_field_counts(spark, scratch):
    # A made-up restock message that names one field twice.
    payload = ('{"category":"Toys","category":"Games","sub_category":"Board","product":"Chess","production_price":1.5,'
               '"old_warehouse_quantity":1,"new_warehouse_quantity":9}')
    row = [("shop.restocks", 0, 7, None, payload)]
    spark.createDataFrame(row, TOPIC_MESSAGES).write.parquet(f"{scratch}/topic")
    run_until_drained(ingest.start_restock_ingestion(spark, stream_of(spark, f"{scratch}/topic", TOPIC_MESSAGES),
                                                     f"{scratch}/log", f"{scratch}/rejects", f"{scratch}/ck", available_now=True))
    assert [r.category for r in spark.read.parquet(f"{scratch}/log").collect()] == ["Games"]


def test_published_messages_take_little_space(spark, scratch):
    # Messages made up for this test.
    value = F.to_json(F.struct(F.concat(F.lit("Client "), F.xxhash64("id") % 5000).alias("last_name"), (F.col("id") % 7).alias("quantity"),
                               F.lit("Standard").alias("ship_mode"), F.lit("Card").alias("method_of_payment")))
    messages = spark.range(0, 20_000, 1, 1).select(F.lit("orders").alias("topic"), F.col("id").cast("string").alias("key"), value.alias("value"))
    messages.write.partitionBy("topic").parquet(f"{scratch}/plain", compression="snappy")
    publish_to_topic(messages, f"{scratch}/published")
    write_batch_partition(messages, f"{scratch}/outbox", 0, MESSAGE_CODEC)
    size = lambda name: sum(file.stat().st_size for file in Path(f"{scratch}/{name}").rglob("*.parquet"))
    assert max(size("published"), size("outbox")) < 0.7 * size("plain")
    assert sorted(_rows(spark.read.parquet(f"{scratch}/published"))) == sorted(_rows(messages.select("key", "value", "topic")))


def test_producer_publishes_each_message_once(spark, data_root, scratch):
    d = f"{data_root}/odd"
    orders, catalog, tariffs = (read_table(spark, d, t) for t in ("order_log", "product_master", "ship_tariffs"))
    src, out = f"{scratch}/src", f"{scratch}/out"
    for first, last in ((0, 2), (1, 4)):  # the second part comes again after the restart
        land(spark, orders, src, 4, first, last)
        run_until_drained(producer.start_producer(stream_of(spark, src, ORDER_LOG), lambda: catalog, read_table(spark, d, "order_contacts"), tariffs,
                                                  out, f"{scratch}/ck", available_now=True))
    messages = producer.published_messages(spark, out)
    for topic, want in ((producer.ORDERS_TOPIC, jobs.producer_order_messages(spark, d)), (producer.RESTOCKS_TOPIC, jobs.restock_events(spark, d))):
        ok, why = rows_equal(_rows(messages.filter(F.col("topic") == topic).select(*want.columns)), _rows(want))
        assert ok, why


def test_changed_price_applies_from_the_next_batch(spark, data_root, scratch):
    d = f"{data_root}/odd"
    orders, tariffs = read_table(spark, d, "order_log"), read_table(spark, d, "ship_tariffs")
    catalog = read_table(spark, d, "product_master")
    dearer, out = catalog.withColumn("price", F.col("price") + 1000), f"{scratch}/out"
    for prices, first, last in ((catalog, 0, 1), (dearer, 0, 2)):
        land(spark, orders, f"{scratch}/src", 2, first, last)
        run_until_drained(producer.start_order_enrichment(stream_of(spark, f"{scratch}/src", ORDER_LOG), lambda: prices, tariffs, out,
                                                          f"{scratch}/ck", available_now=True))
    half = orders.withColumn("part", F.ntile(2).over(Window.orderBy("seq")))
    want = [_rows(jobs.lookups.enrich_orders(half.filter(F.col("part") == k), prices, tariffs)) for k, prices in ((1, catalog), (2, dearer))]
    got = spark.read.parquet(f"{out}/orders").drop("batch_id")
    ok, why = rows_equal(_rows(got), want[0] + want[1])
    assert ok, why


def test_consumer_publishes_what_the_topics_held(spark, data_root, scratch):
    messages = read_table(spark, f"{data_root}/odd", "topic_messages")
    messages.write.parquet(f"{scratch}/topic")
    out = f"{scratch}/out"
    run_until_drained(consumer.start_ingestion(file_stream(spark, f"{scratch}/topic", TOPIC_MESSAGES), out, f"{scratch}/ck",
                                               available_now=True))
    consumer.refresh_from_logs(spark, out)
    orders = jobs.ingestion.order_ingestion(messages).withColumn("seq", jobs.ingestion.arrival_seq())
    status = {r.report: r for r in consumer.refresh_status(spark, out).collect()}
    assert len(status) == 16 and {r.status for r in status.values()} == {"ok"}
    assert status["client_stats"].source_rows == orders.count()
    assert status["current_stock"].source_rows == jobs.ingestion.restock_ingestion(messages).count()
    ok, why = rows_equal(_rows(published_report(spark, f"{out}/dashboard", "client_stats")), _rows(jobs.reports.client_stats(orders)))
    assert ok, why


def test_rows_of_a_batch_are_compared_only_if_some_come_again(spark, scratch):
    seen = SeenRows(spark, f"{scratch}/seen")
    spark.range(100_000).selectExpr("id seq", "id % 7 value").write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    batches = [rows.filter("seq < 50000"), rows.filter("seq >= 50000 and seq < 90000"), rows.filter("seq >= 80000").unionAll(rows.filter("seq >= 99990"))]
    taken = [seen.take(batch, k) for k, batch in enumerate(batches)]
    assert ["Exchange" in t._jdf.queryExecution().executedPlan().toString() for t in taken] == [False, False, True]
    assert sorted(r.seq for t in taken for r in t.collect()) == list(range(100_000))
    assert sorted(r.seq for r in seen.take(batches[1], 1).collect()) == list(range(50_000, 90_000))  # a batch that runs again


def test_orders_are_priced_without_moving_their_product_keys(spark, data_root):
    d = f"{data_root}/odd"
    orders, contacts, catalog, tariffs = (read_table(spark, d, t) for t in ("order_log", "order_contacts", "product_master", "ship_tariffs"))
    ledger, products = stock_ledger_rows(orders, catalog)
    got = priced_orders(orders.drop(*PRODUCT_KEY), ledger, contacts, products, tariffs)
    ok, why = rows_equal(_rows(got), _rows(jobs.producer_order_messages(spark, d)))
    assert ok and got.count(), why
