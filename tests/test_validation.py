"""Validation of topic messages: key presence, not null values."""

import json
import os

from pyspark.sql import functions as F

from cartwheel.operators.ingest import parse_messages, validate_events
from tests.rows import BASE_EVENT, full_event, messages


def codes(spark, texts, rule="event"):
    df = parse_messages(messages(spark, texts), rule)
    return [list(r.errors) for r in df.orderBy("offset").collect()]


def test_each_absent_key_has_its_code(spark):
    required = ["event_type", "user", "product", "total_amount"]
    without = [{k: v for k, v in BASE_EVENT.items() if k not in gone} for gone in (["total_amount"], ["product", "event_type"], required)]
    unnamed = {**BASE_EVENT, "user": {"age": 51}, "product": {"price": 7}}
    got = codes(spark, [BASE_EVENT, *without, unnamed])
    assert got == [[], ["missing_field:total_amount"], ["missing_field:event_type", "missing_field:product"],
                   [f"missing_field:{key}" for key in required], ["missing_field:user.name", "missing_field:product.name"]]


def test_trailing_content_is_malformed(spark):
    # Messages with something after the event, broken on purpose for the test.
    one = json.dumps(BASE_EVENT)
    got = codes(spark, [one + one, one + "}", one + " x}", one + "," + one, one + "]", one + "\n" + one, one + ",1", one + " "])
    assert got == [["malformed_json"]] * 7 + [[]]


def test_null_value_is_present_and_broken_text_is_malformed(spark):
    # The broken and truncated messages below are made up for the test.
    page_view = {**BASE_EVENT, "event_type": "page_view", "total_amount": None}
    user_null = {**BASE_EVENT, "user": None}
    wrong_type = {**BASE_EVENT, "total_amount": "x"}
    padded = "\n\t " + json.dumps(BASE_EVENT) + " \r\n"
    got = codes(spark, [page_view, "{bad", "[1]", "null", "", None, user_null, wrong_type, '{"a": 1} x', padded])
    assert got[0] == []
    assert got[1:6] == [["malformed_json"]] * 5
    assert got[6] == ["missing_field:user.name"]
    assert got[7] == []
    assert got[8] == ["malformed_json"]
    assert got[9] == []


def test_bronze_rule_adds_fields_and_types(spark):
    text_amount = full_event(total_amount="x")
    no_city = full_event(user={"user_id": "u", "name": "n", "email": "e", "age": 3})
    age_text = full_event(user={"user_id": "u", "name": "n", "email": "e", "city": "c", "age": "3"})
    null_time = full_event(timestamp=None)
    float_qty = full_event(quantity=1.0)
    no_user = {k: v for k, v in full_event().items() if k != "user"}
    got = codes(spark, [full_event(), text_amount, no_city, age_text, null_time, float_qty, no_user], "bronze")
    assert got[0] == []
    assert got[1] == ["schema_mismatch"]
    assert got[2] == ["missing_field:user.city"]
    assert got[3] == ["schema_mismatch"]
    assert got[4] == []
    assert got[5] == ["schema_mismatch"]
    assert got[6] == ["missing_field:user"]


def _python_rule(text):
    """Brute-force statement of the consumer's rule with Python's json module."""
    if not text:
        return ["malformed_json"]
    try:
        e = json.loads(text)
    except ValueError:
        return ["malformed_json"]
    if not isinstance(e, dict):
        return ["malformed_json"]
    out = [f"missing_field:{k}" for k in ("event_type", "user", "product", "total_amount") if k not in e]
    for parent in ("user", "product"):
        if parent in e and not (isinstance(e[parent], dict) and "name" in e[parent]):
            out.append(f"missing_field:{parent}.name")
    return out


def test_matches_python_rule_on_stored_topic(spark, data_dir):
    from cartwheel.sources.tables import read_table
    for sf in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sf)
        msgs = read_table(spark, root, "event_messages")
        got = validate_events(msgs).join(
            msgs.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                        F.col("value").cast("string").alias("t")), ["source_partition", "source_offset"])
        for r in got.collect():
            assert list(r.errors) == _python_rule(r.t), r.t


def test_repeated_key_keeps_the_last_value(spark):
    # A made-up message that repeats a key; the session built by the library reads the last value.
    text = '{"event_type": "x", "event_type": "page_view", "user": {"name": "a"}, "product": {"name": "b"}, ' \
           '"total_amount": null}'
    assert codes(spark, [text]) == [[]]


def test_summary_parts_that_are_not_text(spark):
    """Made-up messages: objects keep their key order and large integers their digits."""
    from cartwheel.operators.ingest import event_summaries, parse_messages
    texts = ['{"event_type": {"z": 1, "a": 2}, "user": {"name": null}, "product": {"name": 5}, "total_amount": 123456789012345678901}',
             '{"event_type": "x", "user": {"name": "n"}, "product": {"name": "p"}, "total_amount": 1.5}',
             '{"event_type": "x", "user": {"name": "n"}, "product": {"name": "p"}, "total_amount": "15"}']
    rows = [("t", 0, k, bytearray(t.encode())) for k, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    lines = [r.summary for r in event_summaries(parse_messages(messages)).orderBy("source_offset").collect()]
    assert lines == ['[OK] [0] {"z":1,"a":2} | null | 5 | Rp 123,456,789,012,345,678,901',
                     "[OK] [1] x | n | p | no amount", "[OK] [2] x | n | p | no amount"]
