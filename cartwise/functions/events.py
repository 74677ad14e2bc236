"""JSON events: strict decoding with reject reasons, and encoding with explicit nulls.

Payloads are parsed into Spark's VARIANT type, which keeps each JSON value's
own type: a field can be told missing (no such key) from JSON null, and an
integer from a fraction, an exponent number, a string or an object. All
checks are built-in expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ORDERS_TOPIC = "shop.orders"
RESTOCKS_TOPIC = "shop.restocks"

# Logged fields of each event, in checking order, with the JSON kind each must have:
# "text" a JSON string, "count" a JSON integer (no fraction or exponent), "price" any JSON number.
ORDER_MESSAGE_FIELDS = [
    ("first_name", "text"), ("last_name", "text"), ("product", "text"), ("category", "text"),
    ("sub_category", "text"), ("quantity", "count"), ("unit_price", "price"),
    ("production_price", "price"), ("method_of_payment", "text"), ("ship_mode", "text"),
    ("ship_type", "text"), ("date_of_order", "text"),
]
RESTOCK_MESSAGE_FIELDS = [
    ("category", "text"), ("sub_category", "text"), ("product", "text"),
    ("production_price", "price"), ("old_warehouse_quantity", "count"),
    ("new_warehouse_quantity", "count"),
]
TOPIC_FIELDS = {ORDERS_TOPIC: ORDER_MESSAGE_FIELDS, RESTOCKS_TOPIC: RESTOCK_MESSAGE_FIELDS}

# Spark SQL type each kind is read as.
_TARGET = {"text": "string", "count": "bigint", "price": "decimal(18,2)"}


def parse_payload(payload: Column | str) -> Column:
    """UTF-8 JSON text to VARIANT; null when the text is not exactly one JSON value.

    The parser stops after the first value, so the text is parsed as the first
    of two array elements; the second, a code of the text, shows that nothing
    else stood between.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    code = F.xxhash64(payload)
    both = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), code.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == code, F.try_variant_get(both, "$[0]", "variant"))


def value_column(name: str) -> str:
    return f"_value_{name}"


def type_column(name: str) -> str:
    return f"_type_{name}"


ROOT_TYPE = "_type_"


def field_values(v: Column, names: list[str]) -> list[Column]:
    """Each field's JSON value as a VARIANT column (null when the field is absent).

    Looked up once per message; the type checks and the typed values both
    read these columns.
    """
    return [F.try_variant_get(v, f"$.{name}", "variant").alias(value_column(name)) for name in names]


def json_types(v: Column, fields: list[tuple[str, str]]) -> list[Column]:
    """The JSON type name of the payload and of each field, one column each.

    Reads the columns of ``field_values``. A missing field gives null, a JSON
    null 'VOID', otherwise the Spark type name of the value ('STRING',
    'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', ...). Projected once, before the
    checks, so each is evaluated once per row.
    """
    return [F.schema_of_variant(v).alias(ROOT_TYPE)] + [
        F.schema_of_variant(F.col(value_column(name))).alias(type_column(name)) for name, _ in fields]


def _type_ok(schema: Column, kind: str) -> Column:
    if kind == "text":
        ok = schema == F.lit("STRING")
    elif kind == "count":
        ok = schema == F.lit("BIGINT")
    else:
        ok = schema.isin("BIGINT", "DOUBLE", "FLOAT") | schema.startswith("DECIMAL")
    return (schema == F.lit("VOID")) | ok


def reject_reason(fields: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(reason, field) of the first failing check, both null for a good message.

    Reads the columns of ``json_types``. 'malformed' when the payload is not
    one JSON object; otherwise the first field, in order, that is absent
    ('missing_field') or of the wrong JSON type ('wrong_type'). Extra fields
    never reject.
    """
    is_object = F.coalesce(F.col(ROOT_TYPE).startswith("OBJECT"), F.lit(False))
    reason = F.when(~is_object, F.lit("malformed"))
    field = F.when(~is_object, F.lit(None).cast("string"))
    for name, kind in fields:
        schema = F.col(type_column(name))
        bad = ~_type_ok(schema, kind)
        reason = reason.when(schema.isNull(), F.lit("missing_field")).when(bad, F.lit("wrong_type"))
        field = field.when(schema.isNull() | bad, F.lit(name))
    return reason, field


def decoded_fields(fields: list[tuple[str, str]]) -> list[Column]:
    """Typed columns of a checked message, from the ``field_values`` columns.

    JSON null becomes SQL NULL. Prices become DECIMAL(18,2), rounding half
    away from zero.
    """
    return [F.try_variant_get(F.col(value_column(name)), "$", _TARGET[kind]).alias(name) for name, kind in fields]


def encode_event(columns: list[str]) -> Column:
    """Row to JSON text with the given keys in order; nulls stay as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
