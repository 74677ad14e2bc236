"""From raw topic messages to log rows, rejects and lateness figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwise.functions.events import (
    ORDER_MESSAGE_FIELDS, ORDERS_TOPIC, RESTOCKS_TOPIC, TOPIC_FIELDS,
    decoded_fields, encode_event, field_values, json_types, parse_payload, reject_reason, value_column,
)
from cartwise.functions.times import parse_order_time

DELIVERY_KEY = ["topic", "partition_id", "offset_id"]
LATE_AFTER_SECONDS = 7 * 24 * 3600
# Offsets are numbered per partition; seq = offset * SEQ_PARTITIONS + partition keeps
# one partition's arrival order and is unique while partitions stay under this bound.
SEQ_PARTITIONS = 1024


def checked_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages with the parsed payload and the first reject reason of their topic.

    With ``topic`` the messages are first limited to it; without, both topics
    are checked in the same pass. The payload is parsed once and the JSON
    type of every field name is projected once, whichever topic uses it. Of a
    field name repeated within one object, the last value counts; the session is
    set so, for every job that reads messages.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    topics = [topic] if topic else list(TOPIC_FIELDS)
    kinds: dict[str, str] = {}
    for t in topics:
        for name, kind in TOPIC_FIELDS[t]:
            kinds.setdefault(name, kind)
    parsed = messages.filter(F.col("topic").isin(*topics)).withColumn("_v", parse_payload("payload"))
    valued = parsed.select("*", *field_values(F.col("_v"), list(kinds)))
    typed = valued.select("*", *json_types(F.col("_v"), list(kinds.items())))
    reason, field = None, None
    for t in topics:
        r, f = reject_reason(TOPIC_FIELDS[t])
        is_topic = F.col("topic") == t
        reason = F.when(is_topic, r) if reason is None else reason.when(is_topic, r)
        field = F.when(is_topic, f) if field is None else field.when(is_topic, f)
    type_cols = [c for c in typed.columns if c.startswith("_type_")]
    return typed.withColumn("reason", reason).withColumn("field", field).drop(*type_cols)


def arrival_seq() -> F.Column:
    """A unique number per delivery; fails on a partition number that would repeat another's."""
    within = F.col("partition_id").between(0, SEQ_PARTITIONS - 1)
    return F.when(~within, F.raise_error(F.concat(
        F.lit(f"partition numbers must be under {SEQ_PARTITIONS}: "), F.col("partition_id").cast("string"))).cast("long")
    ).otherwise(F.col("offset_id") * F.lit(SEQ_PARTITIONS) + F.col("partition_id"))


def delivery_of_seq() -> list[F.Column]:
    """The partition and offset that ``arrival_seq`` was made from."""
    return [F.pmod("seq", F.lit(SEQ_PARTITIONS)).cast("int").alias("partition_id"),
            F.expr(f"seq div {SEQ_PARTITIONS}").alias("offset_id")]


def _decoded(messages: DataFrame, topic: str) -> DataFrame:
    """Every message of ``topic`` with its reject reason and its typed fields."""
    checked = checked_messages(messages, topic)
    cols = decoded_fields(TOPIC_FIELDS[topic])
    return checked.select("partition_id", "offset_id", "reason", *cols)


def decode_orders(messages: DataFrame) -> DataFrame:
    """Accepted order messages as log rows: delivery key, twelve logged fields."""
    out = _decoded(messages, ORDERS_TOPIC).filter(F.col("reason").isNull()).drop("reason")
    return out.withColumnRenamed("date_of_order", "order_datetime")


def decode_restocks(messages: DataFrame) -> DataFrame:
    """Accepted restock messages as warehouse-log rows with their delivery key."""
    return _decoded(messages, RESTOCKS_TOPIC).filter(F.col("reason").isNull()).drop("reason")


def order_ingestion(topic_messages: DataFrame) -> DataFrame:
    """Distinct order deliveries that decode into an order-log row.

    Copies of a delivery are identical, so messages are decoded where they
    are read and only the decoded columns, not the JSON text, are shuffled
    to drop the copies.
    """
    decoded = _decoded(topic_messages, ORDERS_TOPIC).dropDuplicates(["partition_id", "offset_id"])
    accepted = decoded.filter(F.col("reason").isNull()).drop("reason")
    return accepted.withColumnRenamed("date_of_order", "order_datetime")


def restock_ingestion(topic_messages: DataFrame) -> DataFrame:
    """Distinct restock deliveries that decode into a warehouse-log row (decoded before the copies are dropped)."""
    decoded = _decoded(topic_messages, RESTOCKS_TOPIC).dropDuplicates(["partition_id", "offset_id"])
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def message_rejects(topic_messages: DataFrame) -> DataFrame:
    """Distinct deliveries of both topics that cannot become a log row, with the reason.

    Messages are checked where they are read; only (delivery, reason, field)
    is shuffled to drop the copies, and the filter follows, so the checks run
    once per message.
    """
    checked = checked_messages(topic_messages).select("topic", "partition_id", "offset_id", "reason", "field")
    return checked.dropDuplicates(DELIVERY_KEY).filter(F.col("reason").isNotNull())


def message_lateness(topic_messages: DataFrame) -> DataFrame:
    """How far order times lag behind arrival, per UTC day of arrival."""
    checked = checked_messages(topic_messages, ORDERS_TOPIC)
    order_time = parse_order_time(F.try_variant_get(F.col(value_column("date_of_order")), "$", "string"))
    received = F.timestamp_add("MICROSECOND", F.unix_micros("received_at"), F.lit("1970-01-01").cast("timestamp_ntz"))
    timed = (checked.select("partition_id", "offset_id", "reason", received.alias("_received"),
                            order_time.alias("_order_time"))
             .dropDuplicates(["partition_id", "offset_id"])
             .filter(F.col("reason").isNull() & F.col("_order_time").isNotNull()))
    micros = F.timestamp_diff("MICROSECOND", F.col("_order_time"), F.col("_received"))
    lateness = F.floor(micros / F.lit(1_000_000)).cast("long")
    with_lateness = timed.select(F.to_date("_received").alias("received_date"), lateness.alias("_late"))
    return with_lateness.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_late") > LATE_AFTER_SECONDS).alias("late_messages"),
        F.max("_late").alias("max_lateness_seconds"))


PUBLISHED_ORDER_FIELDS = [name for name, _ in ORDER_MESSAGE_FIELDS]


def publish_order_events(order_log: DataFrame) -> DataFrame:
    """Each logged order as a JSON message for the orders topic (explicit nulls)."""
    msg = order_log.withColumn("date_of_order", F.col("order_datetime"))
    return msg.select("seq", F.lit(ORDERS_TOPIC).alias("topic"),
                      encode_event(PUBLISHED_ORDER_FIELDS).alias("value"))
