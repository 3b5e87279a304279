"""From topic messages to validated, routed and flattened events.

The same functions serve the batch load and the streaming queries: none of
them aggregates, so each runs as a narrow, per-partition projection.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.json_fields import INTEGER_KINDS, event_parts, leaf, message_text, text_value, written_parts
from cartwheel.functions.validation import bronze_extra_errors, event_errors
from cartwheel.schemas import FLAT_FIELDS

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def clock(at: dt.datetime | str | None, default: Column) -> Column:
    """A fixed time when ``at`` is given, else ``default`` (evaluated per batch)."""
    if at is None:
        return default
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    return F.lit(at)


def iso_clock(at: dt.datetime | str | None) -> Column:
    """A run time as ISO-8601 text without zone, as Bronze stores it."""
    if isinstance(at, str):
        return F.lit(at)
    if isinstance(at, dt.datetime):
        return F.lit(at.isoformat())
    return F.date_format(F.localtimestamp(), ISO_FORMAT)


def parse_messages(messages: DataFrame, rule: str = "event") -> DataFrame:
    """Add ``text`` (the value as UTF-8), the parsed parts of the event and
    ``errors``.

    ``rule`` is ``"event"`` for the consumer's rule or ``"bronze"`` for the
    stricter rule that loading into Bronze needs.
    """
    return check_text(messages.withColumn("text", message_text(F.col("value"))), rule)


def check_text(df: DataFrame, rule: str = "event", text_col: str = "text") -> DataFrame:
    """Parse the event text in ``text_col`` and add its ``errors`` under ``rule``.

    The result carries named metrics (messages seen, valid messages) that
    Spark reports per job or micro-batch.  The metrics node also keeps later
    filters on ``errors`` from being pushed below the parse, where each
    reference to a parsed part would parse the text again.
    """
    out = event_parts(df, text_col).withColumn("errors", event_errors())
    if rule == "bronze":
        # Appending the Bronze-only codes in a second step keeps each
        # projection small enough for whole-stage code generation.
        out = out.withColumn("errors", F.concat(F.col("errors"), bronze_extra_errors()))
    return out.observe(f"parsed_messages_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("messages"),
                       F.count_if(F.size("errors") == 0).alias("valid"))


def validate_events(messages: DataFrame) -> DataFrame:
    """Each message's error codes under the consumer's rule (empty = valid)."""
    return parse_messages(messages).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "errors")


def route_events(messages: DataFrame, rule: str = "event") -> DataFrame:
    """Label each message ``valid`` or ``invalid``; every message gets exactly one label."""
    return parse_messages(messages, rule).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.when(F.size("errors") == 0, "valid").otherwise("invalid").alias("route"))


def split_routes(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) halves of a frame from :func:`parse_messages`."""
    return parsed.where(F.size("errors") == 0), parsed.where(F.size("errors") > 0)


def dead_letter_envelopes(invalid: DataFrame, failed_at=None) -> DataFrame:
    """Dead-letter envelopes for parsed invalid messages.

    ``failed_at`` defaults to the current time of the batch.
    """
    return invalid.select(
        F.col("text").alias("original_event"), "errors",
        clock(failed_at, F.current_timestamp()).alias("failed_at"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def _flat_value(name: str, path: str, kind: str) -> Column:
    x = leaf(path)
    if kind == "integer":
        return F.when(F.col("kinds")[name].isin(*INTEGER_KINDS), F.variant_get(x, "$", "bigint"))
    return F.try_variant_get(x, "$", "string")


def flatten_events(valid: DataFrame, ingested_at=None, extra=()) -> DataFrame:
    """Lift ``user.*`` and ``product.*`` of parsed valid messages to prefixed
    Bronze columns, copy text exactly, and stamp ``ingested_at`` (ISO text).
    ``extra`` columns (computed from the message) are appended."""
    cols = [_flat_value(name, path, kind).alias(name) for name, path, kind in FLAT_FIELDS]
    return valid.select(*cols, iso_clock(ingested_at).alias("ingested_at"),
                        F.col("partition").alias("source_partition"),
                        F.col("offset").alias("source_offset"), *extra)


def _amount_text() -> Column:
    amount = F.try_variant_get(leaf("total_amount"), "$", "bigint")
    is_int = F.coalesce(F.col("kinds.total_amount").isin(*INTEGER_KINDS), F.lit(False))
    # integers beyond 64 bits have another kind; their digits are grouped as text
    digits = F.when(F.col("kinds.total_amount").rlike("^(DECIMAL|DOUBLE)"), written_parts(F.col("text"))["total_amount"])
    return F.when(is_int & (amount != 0), F.concat(F.lit("Rp "), F.format_number(amount, 0))) \
        .when(digits.rlike("^-?[1-9][0-9]*$"), F.concat(F.lit("Rp "), F.regexp_replace(digits, r"(?<=\d)(?=(\d{3})+$)", ","))) \
        .otherwise(F.lit("no amount"))


def event_summaries(parsed_valid: DataFrame) -> DataFrame:
    """One readable line per valid message:
    ``[OK] [<offset>] <type> | <user name> | <product name> | <amount>``."""
    line = F.concat(
        F.lit("[OK] ["), F.col("offset").cast("string"), F.lit("] "),
        text_value("event_type", "event_type"), F.lit(" | "),
        text_value("user.name", "user_name"), F.lit(" | "),
        text_value("product.name", "product_name"), F.lit(" | "),
        _amount_text())
    return parsed_valid.select(F.col("partition").alias("source_partition"),
                               F.col("offset").alias("source_offset"), line.alias("summary"))


def event_json() -> Column:
    """The flat columns of a Bronze row as one nested JSON event.

    Null columns are written as JSON ``null`` instead of being dropped, and
    non-ASCII text is written as raw UTF-8, so decoding gives the row back.
    """
    user = F.struct(F.col("user_id").alias("user_id"), F.col("user_name").alias("name"),
                    F.col("user_email").alias("email"), F.col("user_city").alias("city"),
                    F.col("user_age").alias("age"))
    product = F.struct(F.col("product_id").alias("id"), F.col("product_name").alias("name"),
                       F.col("product_price").alias("price"),
                       F.col("product_category").alias("category"))
    event = F.struct("event_id", "event_type", "timestamp", "session_id", "device", "platform",
                     user.alias("user"), product.alias("product"), "quantity", "total_amount")
    return F.to_json(event, {"ignoreNullFields": "false"})


def encode_events(bronze: DataFrame) -> DataFrame:
    """Encode flat Bronze rows as nested JSON event messages."""
    return bronze.select("batch_date", "source_partition", "source_offset", event_json().alias("value"))


# ---- DuckDB statements of the same rules, over a view ``event_messages`` ----

def _duck_has(path: str) -> str:
    return f"json_exists(t, '$.{path}')"


def _duck_type(path: str) -> str:
    return f"json_type(t, '$.{path}')"


def duck_errors(rule: str = "event") -> str:
    """DuckDB expression of the validation codes of message text ``t``
    (``obj`` must say whether ``t`` is one JSON object)."""
    from cartwheel.functions.validation import BRONZE_KEYS, REQUIRED_KEYS, REQUIRED_NESTED
    parts = [f"case when not {_duck_has(k)} then 'missing_field:{k}' end" for k in REQUIRED_KEYS]
    parts += [f"case when {_duck_has(p)} and not (coalesce({_duck_type(p)} = 'OBJECT', false) "
              f"and {_duck_has(p + '.' + k)}) then 'missing_field:{p}.{k}' end" for p, k in REQUIRED_NESTED]
    if rule == "bronze":
        for path in BRONZE_KEYS:
            if "." in path:
                parent = path.split(".")[0]
                parts.append(f"case when coalesce({_duck_type(parent)} = 'OBJECT', false) "
                             f"and not {_duck_has(path)} then 'missing_field:{path}' end")
            else:
                parts.append(f"case when not {_duck_has(path)} then 'missing_field:{path}' end")
        wrong = [f"coalesce({_duck_type(p)} not in ('NULL', "
                 + ("'BIGINT', 'UBIGINT'" if k == "integer" else "'VARCHAR'") + "), false)"
                 for _, p, k in FLAT_FIELDS]
        parts.append(f"case when {' or '.join(wrong)} then 'schema_mismatch' end")
    return (f"case when not obj then ['malformed_json'] "
            f"else list_filter([{', '.join(parts)}], lambda x: x is not null) end")


DUCK_PARSED_MESSAGES = """
with m as (select topic, "partition", "offset", "timestamp", decode(value) as t from event_messages),
p as (select *, case when json_valid(t) then json_type(t) = 'OBJECT' else false end as obj from m)
"""

VALIDATE_EVENTS_SQL = DUCK_PARSED_MESSAGES + f"""
select "partition" as source_partition, "offset" as source_offset, {duck_errors()} as errors from p
"""

ROUTE_EVENTS_SQL = DUCK_PARSED_MESSAGES + f"""
select "partition" as source_partition, "offset" as source_offset,
       case when len({duck_errors()}) = 0 then 'valid' else 'invalid' end as route from p
"""


def _duck_part(path: str) -> str:
    return (f"case when {_duck_type(path)} = 'VARCHAR' then json_extract_string(t, '$.{path}') "
            f"else json_extract(t, '$.{path}')::varchar end")


EVENT_SUMMARIES_SQL = DUCK_PARSED_MESSAGES + f"""
select "partition" as source_partition, "offset" as source_offset,
       '[OK] [' || "offset" || '] ' || {_duck_part('event_type')} || ' | ' || {_duck_part('user.name')}
       || ' | ' || {_duck_part('product.name')} || ' | ' ||
       case when {_duck_type('total_amount')} in ('BIGINT', 'UBIGINT')
                 and json_extract(t, '$.total_amount')::bigint <> 0
            then 'Rp ' || format('{{:,}}', json_extract(t, '$.total_amount')::bigint)
            else 'no amount' end as summary
from p where obj and len({duck_errors()}) = 0
"""

INGEST_RECONCILIATION_SQL = DUCK_PARSED_MESSAGES + f"""
, e as (select "partition", "offset", len({duck_errors('bronze')}) = 0 as ok from p)
select "partition", count(*)::bigint as messages, count(*) filter (where ok)::bigint as valid,
       count(*) filter (where not ok)::bigint as dead_lettered, true as balanced,
       min("offset") as min_offset, max("offset") as max_offset
from e group by "partition"
"""

READ_TOPIC_RANGE_SQL = """
select m.topic, m."partition", m."offset", m."timestamp", m.value
from event_messages m
left join (select topic, "partition", max(end_offset) as s from ingest_offsets group by all) o
  on m.topic = o.topic and m."partition" = o."partition"
where o.s is null or m."offset" >= o.s
"""
