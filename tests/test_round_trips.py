"""CSV exports, JSON events and catalogue files lose nothing on the way back."""

from pyspark.sql import functions as F

from cartwise import jobs
from cartwise.plans import ingestion
from cartwise.schemas import ORDER_LOG, PRODUCT_MASTER
from cartwise.sources.tables import read_table


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_catalog_csv_round_trip(spark, data_root, scratch):
    for folder in ["sf0.01", "odd"]:
        d = f"{data_root}/{folder}"
        got = jobs.scan_dimension_csv(spark, d, f"{scratch}/{folder}")
        assert got.schema == PRODUCT_MASTER
        assert _sorted(got.collect()) == _sorted(read_table(spark, d, "product_master").collect())


def test_order_log_csv_round_trip(spark, data_root, scratch):
    d = f"{data_root}/odd"
    got = jobs.log_csv_round_trip(spark, d, f"{scratch}/a")
    original = read_table(spark, d, "order_log")
    # An empty string is the one value a CSV file cannot tell from null.
    expected = original.select(*[F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                                 if f.dataType.simpleString() == "string" else F.col(f.name)
                                 for f in ORDER_LOG.fields])
    assert _sorted(got.drop("order_time").collect()) == _sorted(expected.collect())
    valid = got.filter(F.col("order_time").isNotNull()).count()
    assert valid == jobs.orders_over_time(spark, d).agg(F.sum("order_count")).first()[0]
    # A second round trip changes nothing.
    again = jobs.files.log_csv_round_trip(spark, got.drop("order_time"), f"{scratch}/b")
    assert _sorted(again.collect()) == _sorted(got.collect())


def test_published_events_decode_back(spark, data_root):
    d = f"{data_root}/odd"
    orders = read_table(spark, d, "order_log")
    events = ingestion.publish_order_events(orders)
    as_messages = events.select(F.lit("shop.orders").alias("topic"), F.lit(0).alias("partition_id"),
                                F.col("seq").alias("offset_id"), F.current_timestamp().alias("received_at"),
                                F.col("value").alias("payload"))
    decoded = ingestion.order_ingestion(as_messages).withColumnRenamed("offset_id", "seq").drop("partition_id")
    assert decoded.count() == orders.count()
    assert _sorted(decoded.select(*orders.columns).collect()) == _sorted(orders.collect())
    first = events.first().value
    assert first.startswith('{"first_name":')
    assert '"date_of_order":' in first


def test_log_append_is_idempotent(spark, data_root, scratch):
    from cartwise.plans import logs
    messages = read_table(spark, f"{data_root}/odd", "topic_messages")
    log = f"{scratch}/order_log"
    first = logs.append_order_log(spark, messages, log)
    again = logs.append_order_log(spark, messages, log)
    assert again == 0
    stored = spark.read.parquet(log)
    assert stored.count() == first == jobs.order_ingestion(spark, f"{data_root}/odd").count()
    assert stored.select("seq").distinct().count() == first


def test_warehouse_append_and_decoders(spark, data_root, scratch):
    from cartwise.plans import ingestion, logs
    messages = read_table(spark, f"{data_root}/odd", "topic_messages")
    log = f"{scratch}/warehouse_log"
    first = logs.append_warehouse_log(spark, messages, log)
    assert logs.append_warehouse_log(spark, messages, log) == 0
    assert first == jobs.restock_ingestion(spark, f"{data_root}/odd").count()
    # Without dropping repeated deliveries, the decoders keep every accepted copy.
    assert ingestion.decode_restocks(messages).count() >= first
    assert ingestion.decode_orders(messages).count() >= jobs.order_ingestion(spark, f"{data_root}/odd").count()
