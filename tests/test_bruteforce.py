"""Queries stamped with a clock, checked against plain-Python statements of
the same rules over the stored tables (clock columns left out)."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cartwheel.plans import jobs, reports

FLAT = [("event_id", "event_id", str), ("event_type", "event_type", str), ("timestamp", "timestamp", str),
        ("session_id", "session_id", str), ("device", "device", str), ("platform", "platform", str),
        ("user_id", "user.user_id", str), ("user_name", "user.name", str), ("user_email", "user.email", str),
        ("user_city", "user.city", str), ("user_age", "user.age", int), ("product_id", "product.id", str),
        ("product_name", "product.name", str), ("product_price", "product.price", int),
        ("product_category", "product.category", str), ("quantity", "quantity", int),
        ("total_amount", "total_amount", int)]
MISSING = object()


def load(text):
    if not text:
        return MISSING
    try:
        return json.loads(text)
    except ValueError:
        return MISSING


def get(e, path):
    cur = e
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return MISSING
        cur = cur[part]
    return cur


def bronze_rule(text):
    e = load(text)
    if not isinstance(e, dict):
        return ["malformed_json"]
    out = [f"missing_field:{k}" for k in ("event_type", "user", "product", "total_amount") if k not in e]
    for p in ("user", "product"):
        if p in e and get(e, f"{p}.name") is MISSING:
            out.append(f"missing_field:{p}.name")
    for path in ("event_id", "timestamp", "session_id", "device", "platform", "user.user_id", "user.email",
                 "user.city", "user.age", "product.id", "product.price", "product.category"):
        parent = path.split(".")[0] if "." in path else None
        if (parent is None or isinstance(e.get(parent), dict)) and get(e, path) is MISSING:
            out.append(f"missing_field:{path}")
    for _, path, kind in FLAT:
        v = get(e, path)
        if v is MISSING or v is None:
            continue
        ok = (isinstance(v, int) and not isinstance(v, bool)) if kind is int else isinstance(v, str)
        if not ok:
            out.append("schema_mismatch")
            break
    return out


def flat_row(e):
    return tuple(None if get(e, p) is MISSING else get(e, p) for _, p, _ in FLAT)


def topic(root):
    con = duckdb.connect()
    return con.sql(f"select topic, \"partition\", \"offset\", decode(value) from "
                   f"read_parquet('{root}/event_messages.parquet')").fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_flatten_and_envelopes(spark, root):
    msgs = topic(root)
    want_flat = sorted((p, o) + flat_row(json.loads(t)) for _, p, o, t in msgs if not bronze_rule(t))
    got = reports.flatten_events(spark, root).select("source_partition", "source_offset",
                                                     *[c for c, _, _ in FLAT]).collect()
    assert sorted(map(tuple, got)) == want_flat
    want_dlq = sorted(repr((t, p, o, tuple(_event_rule(t)))) for tp, p, o, t in msgs if _event_rule(t))
    got = reports.dead_letter_envelopes(spark, root).select("original_event", "source_partition",
                                                            "source_offset", "errors").collect()
    assert sorted(repr((r[0], r[1], r[2], tuple(r[3]))) for r in got) == want_dlq


def _event_rule(text):
    return [c for c in bronze_rule(text) if c in ("malformed_json",) or c in (
        "missing_field:event_type", "missing_field:user", "missing_field:product", "missing_field:total_amount",
        "missing_field:user.name", "missing_field:product.name")]


def test_bronze_load_takes_the_tail_after_saved_offsets(spark, root):
    con = duckdb.connect()
    starts = dict(((t, p), s) for t, p, s in con.sql(
        f"select topic, \"partition\", max(end_offset) from read_parquet('{root}/ingest_offsets.parquet') "
        f"group by all").fetchall())
    tail = [(tp, p, o, t) for tp, p, o, t in topic(root) if o >= starts.get((tp, p), -1)]
    want = sorted((p, o) + flat_row(json.loads(t)) for _, p, o, t in tail if not bronze_rule(t))
    got = jobs.build_bronze_day(spark, root).select("source_partition", "source_offset",
                                                    *[c for c, _, _ in FLAT]).collect()
    assert sorted(map(tuple, got)) == want


def repair(text):
    e = load(text)
    if isinstance(e, dict) and e.get("event_type") == "page_view":
        add = [k for k in ("quantity", "total_amount") if k not in e]
        if add:
            body = text.rstrip()[:-1]
            sep = ", " if e else ""
            return body + sep + ", ".join(f'"{k}": null' for k in add) + "}"
    return text


def test_replay_outcomes(spark, root):
    con = duckdb.connect()
    env = con.sql(f"select source_partition, source_offset, original_event, failed_at from "
                  f"read_parquet('{root}/dead_letters.parquet')").fetchall()
    latest = {}
    for p, o, text, at in env:
        # Latest failure time; ties go to the greatest text (a missing text is smallest).
        if (p, o) not in latest or (at, text is not None, text or "") > \
                (latest[(p, o)][1], latest[(p, o)][0] is not None, latest[(p, o)][0] or ""):
            latest[(p, o)] = (text, at)
    loaded = {r[0] for r in con.sql(
        f"select event_id from read_parquet('{root}/bronze_events.parquet') union "
        f"select event_id from read_parquet('{root}/silver_events.parquet')").fetchall()}
    want = []
    for (p, o), (text, _) in latest.items():
        fixed = repair(text)
        errors = bronze_rule(fixed)
        e = load(fixed)
        eid = get(e, "event_id") if isinstance(e, dict) else MISSING
        eid = eid if isinstance(eid, str) else None
        outcome = "still_invalid" if errors else ("already_loaded" if eid in loaded else "replayed")
        want.append((p, o, eid, outcome, tuple(errors)))
    got = jobs.replay_dead_letters(spark, root).collect()
    assert sorted(repr((r[0], r[1], r[2], r[3], tuple(r[4]))) for r in got) == sorted(map(repr, want))


def test_stream_outputs_equal_batch(spark, root):
    from cartwheel.plans import streams
    dlq = streams.stream_validate_and_route(spark, root).select(
        "original_event", "errors", "source_topic", "source_partition", "source_offset")
    batch = reports.dead_letter_envelopes(spark, root).select(
        "original_event", "errors", "source_topic", "source_partition", "source_offset")
    assert sorted(map(repr, dlq.collect())) == sorted(map(repr, batch.collect()))
    bronze = streams.stream_bronze_ingest(spark, root)
    flat = reports.flatten_events(spark, root)
    cols = [c for c, _, _ in FLAT] + ["source_partition", "source_offset"]
    assert sorted(map(repr, bronze.select(*cols).collect())) == sorted(map(repr, flat.select(*cols).collect()))
    assert bronze.where(F.col("batch_date").isNull()).count() == 0


def test_daily_chain_on_stored_tables(spark, root, tmp_path):
    from cartwheel.plans.silver import BUILD_SILVER_DAY_SQL
    con = duckdb.connect()
    starts = dict(((t, p), s) for t, p, s in con.sql(
        f"select topic, \"partition\", max(end_offset) from read_parquet('{root}/ingest_offsets.parquet') "
        f"group by all").fetchall())
    tail = [(p, o, json.loads(t)) for tp, p, o, t in topic(root)
            if o >= starts.get((tp, p), -1) and not bronze_rule(t)]
    # The expected gate verdict: the DuckDB gate over the loaded rows as one processing day.
    rows = [dict(zip([c for c, _, _ in FLAT], flat_row(e)), source_partition=p, source_offset=o)
            for p, o, e in tail]
    con.sql("create table loaded (" + ", ".join(
        f"{c} {'bigint' if k is int else 'varchar'}" for c, _, k in FLAT) +
        ", source_partition integer, source_offset bigint)")
    if rows:
        con.executemany(f"insert into loaded values ({', '.join('?' for _ in range(len(FLAT) + 2))})",
                        [tuple(r[c] for c, _, _ in FLAT) + (r["source_partition"], r["source_offset"])
                         for r in rows])
    con.sql("create view bronze_events as select *, '2026-03-11T06:00:00' as ingested_at, "
            "date '2026-03-11' as batch_date from loaded")
    verdict = con.sql(BUILD_SILVER_DAY_SQL).fetchall()
    passed = bool(verdict) and all(v[6] == "PASSED" for v in verdict)
    stages = {r.stage: (r.status, r.rows_written) for r in jobs.run_daily_chain(spark, root).collect()}
    assert stages["bronze"] == ("succeeded", len(rows))
    assert stages["silver"][0] == ("succeeded" if passed else "failed")
    if not passed:
        assert stages["gold"] == ("blocked", 0) and stages["marts"] == ("blocked", 0)


def test_replay_by_code_dry_run(spark, root):
    import collections
    con = duckdb.connect()
    env = con.sql(f"select source_partition, source_offset, original_event, failed_at, errors from "
                  f"read_parquet('{root}/dead_letters.parquet')").fetchall()
    latest = {}
    for p, o, text, at, codes in env:
        if (p, o) not in latest or (at, text is not None, text or "") > \
                (latest[(p, o)][1], latest[(p, o)][0] is not None, latest[(p, o)][0] or ""):
            latest[(p, o)] = (text, at, codes)
    loaded = {r[0] for r in con.sql(
        f"select event_id from read_parquet('{root}/bronze_events.parquet') union "
        f"select event_id from read_parquet('{root}/silver_events.parquet')").fetchall()}
    want = collections.Counter()
    for text, _, codes in latest.values():
        fixed = repair(text)
        errors = bronze_rule(fixed)
        e = load(fixed)
        eid = get(e, "event_id") if isinstance(e, dict) else MISSING
        eid = eid if isinstance(eid, str) else None
        outcome = "still_invalid" if errors else ("already_loaded" if eid in loaded else "replayed")
        for code in set(c for c in (codes or []) if c is not None):
            want[(code, outcome)] += 1
    got = {(r.error_code, r.outcome): r.messages for r in reports.dlq_replay_by_code(spark, root).collect()}
    assert got == dict(want)
