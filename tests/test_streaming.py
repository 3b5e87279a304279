"""Streams give the batch result, also when stopped and restarted part-way."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from cartwheel.operators.ingest import parse_messages, split_routes
from cartwheel.plans.streams import funnel_rows
from cartwheel.schemas import TOPIC
from cartwheel.streaming import queries as sq
from tests.rows import full_event, messages


def topic_files(spark, root, chunks, start=0):
    """Write chunks[start:] as new topic files, one folder per chunk."""
    for i, texts in list(enumerate(chunks))[start:]:
        messages(spark, texts, partition=i % 2, first_offset=100 * i).coalesce(1) \
            .write.mode("overwrite").parquet(f"{root}/part-{i}")


def stream(spark, root):
    return spark.readStream.schema(TOPIC).option("maxFilesPerTrigger", 1).parquet(f"{root}/*")


def test_running_funnel_counts_survive_restart(spark):
    # Made-up events, one of them deliberately broken.
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks = [[full_event(event_type="page_view")] * 3, [full_event(event_type="add_to_cart"), "{bad"],
              [full_event(event_type="page_view"), full_event(event_type="payment_success")]]
    topic_files(spark, src, chunks[:1])
    sq.await_all(sq.start_funnel_counts(stream(spark, src), f"{out}/counts", f"{out}/ck"))
    topic_files(spark, src, chunks, start=1)
    sq.await_all(sq.start_funnel_counts(stream(spark, src), f"{out}/counts", f"{out}/ck"))
    schema = "page_view bigint, add_to_cart bigint, checkout bigint, payment_success bigint"
    got = [(r.stage, r["count"], r.conversion_rate_pct)
           for r in funnel_rows(spark.read.schema(schema).parquet(f"{out}/counts")).collect()]
    assert got == [("page_view", 4, 100.0), ("add_to_cart", 1, 25.0), ("checkout", 0, 0.0),
                   ("payment_success", 1, 25.0)]


def test_summaries_resume_without_repeats(spark):
    # Made-up events, one of them deliberately broken.
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks = [[full_event(event_id="a", total_amount=150000)], ["{bad", full_event(total_amount=0)]]
    topic_files(spark, src, chunks[:1])
    sq.await_all(sq.start_event_summaries(stream(spark, src), f"{out}/s", f"{out}/ck"))
    topic_files(spark, src, chunks, start=1)
    sq.await_all(sq.start_event_summaries(stream(spark, src), f"{out}/s", f"{out}/ck"))
    got = sorted(r.summary for r in spark.read.parquet(f"{out}/s").collect())
    assert got == ["[OK] [0] payment_success | Budi | Sepatu | Rp 150,000",
                   "[OK] [101] payment_success | Budi | Sepatu | no amount"]


def test_dead_letter_code_counts_survive_restart(spark):
    from cartwheel.schemas import DEAD_LETTER
    import datetime as dt
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    at = dt.datetime(2026, 3, 1)

    def envelopes(i, codes):
        spark.createDataFrame([("{}", c, at, "shop-events", 0, i * 10 + j) for j, c in enumerate(codes)],
                              DEAD_LETTER).coalesce(1).write.parquet(f"{src}/part-{i}")

    def run():
        s = spark.readStream.schema(DEAD_LETTER).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        sq.await_all(sq.start_dlq_error_counts(s, f"{out}/counts", f"{out}/ck"))

    envelopes(0, [["missing_field:user", "missing_field:user"], None, []])
    run()
    envelopes(1, [["malformed_json"], ["missing_field:user", "schema_mismatch"]])
    run()
    got = {r.error_code: r["count"] for r in spark.read.parquet(f"{out}/counts").collect()}
    assert got == {"missing_field:user": 2, "malformed_json": 1, "schema_mismatch": 1}


def test_summaries_can_be_printed(spark):
    # The console sink prints from the JVM; the test checks that the query drains and ends cleanly.
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    topic_files(spark, src, [[full_event(event_id="p", total_amount=2500)]])
    queries = sq.start_event_summaries(stream(spark, src), None, f"{out}/ck", fmt="console")
    sq.await_all(queries)
    assert all(q.exception() is None for q in queries)
    assert queries[0].lastProgress["numInputRows"] == 1


def test_late_events_correct_their_hour(spark, monkeypatch):
    # Made-up events: retries, a late event, one without an id, one without a time, one deliberately broken.
    from cartwheel.streaming import hourly

    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks = [[full_event(event_id="a"), full_event(event_id="a", total_amount=9), full_event(event_id="b", timestamp="2026-03-08 11:00:00")],
              [full_event(event_id="b", timestamp="2026-03-08 11:59:59"), full_event(event_id=None), "{bad", full_event(event_id="x", timestamp="soon")],
              [full_event(event_id="late", timestamp="2026-01-01T10:00:00"), full_event(event_id="c"), full_event(event_id="a", timestamp="2026-03-08 12:00:00")]]
    topic_files(spark, src, chunks[:1])
    sq.await_all(hourly.start_hourly_activity(stream(spark, src), f"{out}/t", f"{out}/ck"))
    topic_files(spark, src, chunks, start=1)
    add, calls = hourly.add_changes, []

    def fail_first(*args):
        calls.append(args[2])
        if len(calls) == 1:
            raise RuntimeError("stopped after the ids")
        add(*args)

    monkeypatch.setattr(hourly, "add_changes", fail_first)
    with pytest.raises(StreamingQueryException, match="stopped after the ids"):
        sq.await_all(hourly.start_hourly_activity(stream(spark, src), f"{out}/t", f"{out}/ck"))
    sq.await_all(hourly.start_hourly_activity(stream(spark, src), f"{out}/t", f"{out}/ck"))
    got = sorted((str(r.date), r.hour, r.total_events) for r in hourly.read_hourly_activity(spark, f"{out}/t").collect())
    assert got == [("2026-01-01", 10, 1), ("2026-03-08", 10, 2), ("2026-03-08", 11, 1), ("2026-03-08", 12, 1)]


def test_counted_ids_of_a_day_share_files(spark):
    # Made-up events: twelve in each hour of one day, each sent twice.
    from cartwheel.streaming import hourly

    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    topic_files(spark, src, [[full_event(event_id=f"{hour}-{i}", timestamp=f"2026-03-08T{hour:02}:{i:02}:00") for hour in range(24) for i in range(12)] * 2])
    sq.await_all(hourly.start_hourly_activity(stream(spark, src), f"{out}/t", f"{out}/ck"))
    assert sorted((r.hour, r.total_events) for r in hourly.read_hourly_activity(spark, f"{out}/t").collect()) == [(hour, 12) for hour in range(24)]
    files = [name for _, _, names in os.walk(f"{out}/t/ids") for name in names if name.endswith(".parquet")]
    assert 1 <= len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ids_stored_by_hour_before_are_not_counted_again(spark):
    # Made-up events, one of them counted by an earlier version.
    from cartwheel.streaming import hourly

    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    spark.sql("select 'a' as event_id, date'2026-03-08' as date, 10 as hour, 'x-0' as load").write.partitionBy("date", "hour", "load").parquet(f"{out}/t/seen")
    topic_files(spark, src, [[full_event(event_id="a"), full_event(event_id="b")], [full_event(event_id="b"), full_event(event_id="a"), full_event(event_id="c")]])
    sq.await_all(hourly.start_hourly_activity(stream(spark, src), f"{out}/t", f"{out}/ck"))
    assert [(r.hour, r.total_events) for r in hourly.read_hourly_activity(spark, f"{out}/t").collect()] == [(10, 2)]


def test_summaries_show_numbers_as_written(spark):
    # Made-up names that are numbers, beside texts that look like JSON.
    from cartwheel.operators.ingest import event_summaries

    text = ('{"event_type": "page_view", "total_amount": null, "user": {"name": %s, "note": "a: 1.50, \\"b\\": 2"}, "product": {"name": %s}}')
    rows = messages(spark, [text % pair for pair in (("1.50", "1e10"), ("-0.10E+5", "7"), ('"1.50"', '{"a": 1}'), ("12345678901234567890123", "true"))])
    got = [r.summary.split(" | ")[1:3] for r in event_summaries(split_routes(parse_messages(rows))[0]).orderBy("source_offset").collect()]
    assert got == [["1.50", "1e10"], ["-0.10E+5", "7"], ["1.50", '{"a":1}'], ["12345678901234567890123", "true"]]
