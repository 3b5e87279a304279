"""Declared schemas of every stored relation; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

# The five event types a shop emits, in funnel order, plus failed payments.
EVENT_TYPES = ("page_view", "add_to_cart", "checkout", "payment_success", "payment_failed")
# The four funnel stages, in order.
FUNNEL_STAGES = ("page_view", "add_to_cart", "checkout", "payment_success")
# Types that count as transactions (everything except a page view).
TRANSACTION_TYPES = ("add_to_cart", "checkout", "payment_success", "payment_failed")
PAID = "payment_success"

TOPIC = T.StructType([
    T.StructField("topic", S), T.StructField("partition", I),
    T.StructField("offset", L), T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# The flat event fields, in Bronze order: (column, JSON path, JSON kind).
# ``kind`` is the JSON type a value must have: "string" or "integer".
FLAT_FIELDS = (
    ("event_id", "event_id", "string"),
    ("event_type", "event_type", "string"),
    ("timestamp", "timestamp", "string"),
    ("session_id", "session_id", "string"),
    ("device", "device", "string"),
    ("platform", "platform", "string"),
    ("user_id", "user.user_id", "string"),
    ("user_name", "user.name", "string"),
    ("user_email", "user.email", "string"),
    ("user_city", "user.city", "string"),
    ("user_age", "user.age", "integer"),
    ("product_id", "product.id", "string"),
    ("product_name", "product.name", "string"),
    ("product_price", "product.price", "integer"),
    ("product_category", "product.category", "string"),
    ("quantity", "quantity", "integer"),
    ("total_amount", "total_amount", "integer"),
)

_EVENT_COLS = [T.StructField(c, L if k == "integer" else S) for c, _, k in FLAT_FIELDS]

FLAT = T.StructType(_EVENT_COLS + [
    T.StructField("ingested_at", S),
    T.StructField("source_partition", I), T.StructField("source_offset", L),
])

BRONZE = T.StructType(_EVENT_COLS + [
    T.StructField("ingested_at", S), T.StructField("batch_date", T.DateType()),
    T.StructField("source_partition", I), T.StructField("source_offset", L),
])

SILVER = T.StructType(
    [f if f.name != "timestamp" else T.StructField("timestamp", T.TimestampNTZType())
     for f in _EVENT_COLS] + [
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("hour", I), T.StructField("date", T.DateType()),
        T.StructField("is_transaction", T.BooleanType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("source_partition", I), T.StructField("source_offset", L),
    ])

# Staging: Silver without ingested_at and the lineage columns, ending in the derived ones.
STAGING_COLUMNS = [c for c, _, _ in FLAT_FIELDS] + ["is_transaction", "hour", "date"]

DEAD_LETTER = T.StructType([
    T.StructField("original_event", S), T.StructField("errors", T.ArrayType(S)),
    T.StructField("failed_at", T.TimestampType()), T.StructField("source_topic", S),
    T.StructField("source_partition", I), T.StructField("source_offset", L),
])

OFFSETS = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("topic", S),
    T.StructField("partition", I), T.StructField("start_offset", L),
    T.StructField("end_offset", L), T.StructField("committed_at", T.TimestampType()),
])

CHECK_RESULT = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("check", S),
    T.StructField("description", S), T.StructField("status", S),
    T.StructField("details", S), T.StructField("failed_rows", L),
    T.StructField("records", L),
])

OFFENDING_VALUES = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("check", S),
    T.StructField("value", S), T.StructField("failed_rows", L),
])

TABLES = {
    "event_messages": TOPIC,
    "bronze_events": BRONZE,
    "silver_events": SILVER,
    "dead_letters": DEAD_LETTER,
    "ingest_offsets": OFFSETS,
}
