"""Fields of topic messages against a plain walk over the decoded JSON; all messages are made up for the test."""

import datetime as dt
import json

from cartwheel.operators.drift import message_fields

TEXTS = ['{"event_id": "a", "user": {"name": "x", "more": {"deep": 1.5}}, "tags": [{"k": 1}]}',
         '{"event_id": 7, "user": null, "odd key": true, "tags": []}',
         '{"event_id": "b", "event_id": null}', '{"event_id": "a"', "[1]", "null", "", None, "{}"]


def test_every_key_and_type_is_counted(spark):
    start = dt.datetime(2030, 1, 1)
    rows = [("t", 0, k, start + dt.timedelta(hours=k), None if t is None else bytearray(t.encode())) for k, t in enumerate(TEXTS * 2)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = {(r.path, r.json_type): (r.messages, r.first_seen, r.last_seen, r.in_bronze) for r in message_fields(messages).collect()}
    later = len(TEXTS)

    def seen(k, known):
        return 2, start + dt.timedelta(hours=k), start + dt.timedelta(hours=k + later), known

    assert got == {
        ("event_id", "string"): seen(0, True), ("event_id", "number"): seen(1, True), ("event_id", "null"): seen(2, True),
        ("user", "object"): seen(0, True), ("user", "null"): seen(1, True), ("user.name", "string"): seen(0, True),
        ("user.more", "object"): seen(0, False), ("user.more.deep", "number"): seen(0, False),
        ("odd key", "boolean"): seen(1, False),
        ("tags", "array"): (4, start, start + dt.timedelta(hours=1 + later), False)}
    assert json.loads(TEXTS[2]) == {"event_id": None}


def test_no_messages(spark):
    assert message_fields(spark.createDataFrame([], "timestamp timestamp, value binary")).count() == 0
