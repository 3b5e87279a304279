"""Generated inputs: the Spark rules agree with plain-Python statements of them.

All generated events and texts are made up for the tests; many are broken on
purpose.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions.timefmt import parse_event_time
from cartwheel.operators.ingest import parse_messages
from tests.rows import messages
from tests.test_bruteforce import bronze_rule

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

_TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\Z")


def python_time(text):
    """Statement of the event-time rule with Python's datetime."""
    m = _TIME.match(text) if text is not None else None
    if not m or not text.isascii():
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    frac = m.group(3)
    return base.replace(microsecond=int(frac[1:].ljust(6, "0"))) if frac else base


time_text = st.one_of(
    st.builds(lambda y, mo, d, sep, h, mi, s, fr, z: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{fr}{z}",
              st.sampled_from(["2026", "1999", "0001", "9999"]),
              st.sampled_from(["01", "02", "12", "13", "00"]), st.sampled_from(["01", "28", "29", "30", "31", "32"]),
              st.sampled_from(["T", " ", "t", "  "]),
              st.sampled_from(["00", "09", "23", "24"]), st.sampled_from(["00", "59", "60"]),
              st.sampled_from(["00", "59", "60"]),
              st.sampled_from(["", ".1", ".123456", ".1234567", "."]),
              st.sampled_from(["", "Z", "+07:00", "-03:30", "+0700", "z"])),
    st.text(max_size=30),
    st.sampled_from(["2026-03-01T10:00:00\n", "2026-03-01 10:00:00\r\n", "\n2026-03-01T10:00:00"]))


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=40))
def test_event_time_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_event_time(F.col("t")).alias("ts")).collect()]
    assert got == [python_time(t) for t in texts]


scalar = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 6, 10 ** 6), st.floats(allow_nan=False,
                   allow_infinity=False, width=32), st.text(max_size=8))
user = st.one_of(scalar, st.fixed_dictionaries({}, optional={
    k: scalar for k in ("user_id", "name", "email", "city", "age", "Name")}))
product = st.one_of(scalar, st.fixed_dictionaries({}, optional={
    k: scalar for k in ("id", "name", "price", "category", "extra")}))
event = st.fixed_dictionaries({}, optional={
    "event_id": scalar, "event_type": scalar, "timestamp": scalar, "session_id": scalar, "device": scalar,
    "platform": scalar, "user": user, "product": product, "quantity": scalar, "total_amount": scalar,
    "Event_Type": scalar})
message_text = st.one_of(event.map(lambda e: json.dumps(e, ensure_ascii=False)),
                         event.map(lambda e: json.dumps(e)[:-1]), st.sampled_from(["", "[]", "null", "{", "1"]))


def python_event_rule(text):
    codes = bronze_rule(text)
    keep = ("malformed_json", "missing_field:event_type", "missing_field:user", "missing_field:product",
            "missing_field:total_amount", "missing_field:user.name", "missing_field:product.name")
    return [c for c in codes if c in keep]


@SETTINGS
@given(st.lists(message_text, min_size=1, max_size=40))
def test_validation_rules_match_python(spark, texts):
    msgs = messages(spark, texts)
    event = [list(r.errors) for r in parse_messages(msgs).orderBy("offset").collect()]
    bronze = [list(r.errors) for r in parse_messages(msgs, "bronze").orderBy("offset").collect()]
    assert event == [python_event_rule(t) for t in texts]
    assert bronze == [bronze_rule(t) for t in texts]


bronze_row = st.fixed_dictionaries({
    "event_id": st.sampled_from([None, "a", "b", "c", " a", "A"]),
    "event_type": st.sampled_from([None, "page_view", "checkout", "payment_success", "refund", " checkout"]),
    "timestamp": st.sampled_from([None, "2026-03-01T10:00:00", "2026-03-01 23:59:59.5", "01/03/2026 10:00",
                                  "2026-02-30T00:00:00"]),
    "total_amount": st.sampled_from([None, 0, 1000, -1000, 100_000_000, 100_000_001]),
    "quantity": st.sampled_from([None, 0, 1, 1000, 1001]),
    "batch_date": st.sampled_from([dt.date(2026, 3, 1), dt.date(2026, 3, 2)]),
    "source_partition": st.integers(0, 2),
    "source_offset": st.integers(0, 5),
})


def _unique_positions(rows):
    """Give each row a distinct (partition, offset) within its day, as copies are the only repeats."""
    seen, out = set(), []
    for r in rows:
        key = (r["batch_date"], r["source_partition"], r["source_offset"])
        if key not in seen:
            seen.add(key)
            out.append({**r, "ingested_at": "x"})
    return out


@SETTINGS
@given(st.lists(bronze_row, min_size=1, max_size=30).map(_unique_positions))
def test_dedup_keeps_first_row_per_day_and_id(spark, rows):
    from cartwheel.operators.clean import dedup_events
    from tests.rows import bronze_rows
    want = {}
    for r in rows:
        key = (r["batch_date"], r["event_id"])
        if key not in want or (r["source_partition"], r["source_offset"]) < \
                (want[key]["source_partition"], want[key]["source_offset"]):
            want[key] = r
    got = dedup_events(bronze_rows(spark, rows)).collect()
    assert sorted((str(r.batch_date), r.event_id or "", r.source_partition, r.source_offset) for r in got) == \
        sorted((str(k[0]), k[1] or "", v["source_partition"], v["source_offset"]) for k, v in want.items())


@SETTINGS
@given(st.lists(bronze_row, min_size=1, max_size=30).map(_unique_positions))
def test_gate_counts_match_python(spark, rows):
    from cartwheel.operators.clean import clean_events
    from cartwheel.plans.silver import evaluate_gate
    from tests.rows import bronze_rows
    types = {"page_view", "add_to_cart", "checkout", "payment_success", "payment_failed"}
    _, _, results, _ = evaluate_gate(clean_events(bronze_rows(spark, rows), keep_raw_timestamp=True))
    got = {(r.batch_date, r.check): r.failed_rows for r in results.collect()}
    for day in {r["batch_date"] for r in rows}:
        day_rows = [r for r in rows if r["batch_date"] == day]
        ids = [r["event_id"] for r in day_rows]
        amount = [0 if r["total_amount"] is None else r["total_amount"] for r in day_rows]
        qty = [0 if r["quantity"] is None else r["quantity"] for r in day_rows]
        want = {
            "null:event_id": sum(i is None for i in ids),
            "null:event_type": sum(r["event_type"] is None for r in day_rows),
            "duplicate:event_id": len(ids) - len(set(ids)),
            "invalid_value:event_type": sum(r["event_type"] not in types for r in day_rows),
            "out_of_range:total_amount": sum(not 0 <= a <= 100_000_000 for a in amount),
            "out_of_range:quantity": sum(not 0 <= q <= 1000 for q in qty),
            "unparseable:timestamp": sum(r["timestamp"] is not None and python_time(r["timestamp"]) is None
                                         for r in day_rows),
        }
        for check, n in want.items():
            assert got[(day, check)] == n, check
