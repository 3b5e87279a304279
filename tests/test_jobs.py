"""Jobs: reruns, the gate, completion markers, replay and publishing."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from cartwheel.operators.ingest import encode_events, parse_messages
from cartwheel.plans import gold as gold_job
from cartwheel.plans import jobs
from cartwheel.plans import silver as silver_job
from cartwheel.schemas import BRONZE, OFFSETS, SILVER
from cartwheel.sources.layers import day_path, is_complete, read_layer
from cartwheel.sources.tables import read_table
from tests.rows import bronze_rows, full_event, messages

P = dt.date(2026, 3, 11)
RUN = dt.datetime(2026, 3, 11, 6)


def folder():
    return tempfile.mkdtemp(prefix="cartwheel-job-")


def good_day(spark, day, n=3):
    return bronze_rows(spark, [
        {"event_id": f"{day}-{i}", "event_type": "checkout", "timestamp": "2026-02-01T10:00:00",
         "quantity": 1, "total_amount": 1000, "batch_date": day, "ingested_at": "2026-02-02T06:00:00",
         "source_partition": 0, "source_offset": i} for i in range(n)])


def test_gate_writes_only_passing_days_and_skips_complete_ones(spark):
    root = folder()
    good, bad_day = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    bad = good_day(spark, bad_day).withColumn("event_type", F.lit("refund"))
    bronze = good_day(spark, good).unionByName(bad)
    summary = {r.batch_date: r.overall for r in
               silver_job.build_silver(spark, bronze, f"{root}/silver", f"{root}/reports").collect()}
    assert summary == {good: "PASSED", bad_day: "FAILED"}
    assert is_complete(spark, day_path(f"{root}/silver", good))
    assert not os.path.exists(day_path(f"{root}/silver", bad_day))
    assert read_layer(spark, f"{root}/silver", SILVER).count() == 3
    reports = spark.read.parquet(f"{root}/reports/checks")
    assert reports.where(F.col("batch_date") == bad_day).count() == 11
    again = silver_job.build_silver(spark, bronze, f"{root}/silver", f"{root}/reports")
    assert {r.batch_date for r in again.collect()} == {bad_day}
    forced = silver_job.build_silver(spark, bronze, f"{root}/silver", f"{root}/reports", force=True)
    assert {r.batch_date for r in forced.collect()} == {good, bad_day}
    assert read_layer(spark, f"{root}/silver", SILVER).count() == 3


def test_folder_without_marker_is_rebuilt(spark):
    root = folder()
    os.makedirs(day_path(f"{root}/silver", dt.date(2026, 3, 1)))
    summary = silver_job.build_silver(spark, good_day(spark, dt.date(2026, 3, 1)), f"{root}/silver",
                                      f"{root}/reports")
    assert summary.count() == 1


def test_gold_marker_skips_unless_forced(spark, data_dir):
    root = folder()
    silver = read_table(spark, os.path.join(data_dir, "sf0.001"), "silver_events")
    counts = {r.snapshot: r.row_count for r in gold_job.build_gold(spark, silver, root).collect()}
    assert counts["conversion_funnel"] == 4 and len(counts) == 7
    latest = gold_job.latest_day(silver)
    assert gold_job.held_day(spark, root) == str(latest)
    served = gold_job.serve_funnel(spark, root).collect()
    assert [r.stage for r in served] == ["page_view", "add_to_cart", "checkout", "payment_success"]
    assert gold_job.serve_revenue(spark, folder()).count() == 0


def test_publish_round_trip(spark, data_dir):
    bronze = read_table(spark, os.path.join(data_dir, "odd"), "bronze_events")
    encoded = encode_events(bronze)
    msgs = encoded.select(F.lit("t").alias("topic"), F.col("source_partition").alias("partition"),
                          F.col("source_offset").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"),
                          F.col("value").cast("binary").alias("value"))
    from cartwheel.operators.ingest import flatten_events
    back = flatten_events(parse_messages(msgs, rule="bronze"), ingested_at="x")
    cols = [c for c in BRONZE.fieldNames() if c not in ("ingested_at", "batch_date")]
    a = sorted(map(repr, bronze.select(*cols).collect()))
    b = sorted(map(repr, back.select(*cols).collect()))
    assert a == b
    assert encoded.where(~F.col("value").contains('"total_amount":')).count() == 0


def test_daily_chain_runs_all_stages_on_a_clean_tail(spark, data_dir):
    from cartwheel.plans import jobs
    root = folder()
    clean = [full_event(event_id=f"c{i}", event_type=t, timestamp=f"2026-03-08T0{i}:00:00")
             for i, t in enumerate(["page_view", "add_to_cart", "checkout", "payment_success"])]
    messages(spark, clean + ["{bad"], first_offset=50).write.parquet(f"{root}/event_messages.parquet")
    spark.createDataFrame([(dt.date(2026, 3, 7), "shop-events", 0, 0, 50, RUN)], OFFSETS) \
        .write.parquet(f"{root}/ingest_offsets.parquet")
    read_table(spark, os.path.join(data_dir, "sf0.001"), "silver_events") \
        .write.parquet(f"{root}/silver_events.parquet")
    stages = {r.stage: (r.status, r.rows_written) for r in jobs.run_daily_chain(spark, root).collect()}
    assert stages["bronze"] == ("succeeded", 4)
    assert stages["silver"] == ("succeeded", 4)
    assert stages["gold"][0] == "succeeded" and stages["gold"][1] > 0
    assert stages["marts"][0] == "succeeded" and stages["marts"][1] > 0


def test_daily_chain_blocks_after_a_failed_gate(spark):
    from cartwheel.plans import jobs
    root = folder()
    bad = [full_event(event_id="r1", event_type="refund")]
    messages(spark, bad).write.parquet(f"{root}/event_messages.parquet")
    spark.createDataFrame([], OFFSETS).write.parquet(f"{root}/ingest_offsets.parquet")
    spark.createDataFrame([], SILVER).write.parquet(f"{root}/silver_events.parquet")
    stages = [(r.stage, r.status, r.rows_written) for r in jobs.run_daily_chain(spark, root).collect()]
    assert stages == [("bronze", "succeeded", 1), ("silver", "failed", 0), ("gold", "blocked", 0),
                      ("marts", "blocked", 0)]


def test_strict_gate_raises_after_saving_the_report(spark):
    import pytest
    root = folder()
    bad = good_day(spark, dt.date(2026, 3, 2)).withColumn("quantity", F.lit(5000).cast("bigint"))
    with pytest.raises(silver_job.GateFailed) as err:
        silver_job.build_silver(spark, bad, f"{root}/silver", f"{root}/reports", strict=True)
    assert err.value.failures == {dt.date(2026, 3, 2): ["out_of_range:quantity"]}
    assert spark.read.parquet(f"{root}/reports/summary").count() == 1


def test_query_gold_with_sql_and_missing_snapshot(spark):
    from cartwheel.sources.layers import query_gold, write_gold
    root = folder()
    schema = "stage string, count bigint"
    write_gold(spark.createDataFrame([("page_view", 3), ("checkout", 1)], schema), f"{root}/funnel")
    got = query_gold(spark, f"{root}/funnel", schema, "select sum(count) as n from {t}").first().n
    assert got == 4
    assert query_gold(spark, f"{root}/missing", schema, "select * from {t}").count() == 0


def test_marts_are_registered_tables_and_staging_a_view(spark, data_dir):
    from cartwheel.plans import marts as marts_job
    root = folder()
    silver = read_table(spark, os.path.join(data_dir, "sf0.001"), "silver_events")
    built = {r.relation: (r.kind, r.row_count) for r in marts_job.build_marts(spark, silver, root).collect()}
    assert built["staging_events"] == ("view", silver.count())
    assert spark.table("daily_funnel").count() == built["daily_funnel"][1]
    assert spark.table("daily_revenue").count() == built["daily_revenue"][1]
    assert spark.read.parquet(f"{root}/audit_verdicts").count() == 8


def test_backfill_refreshes_gold_only_from_the_latest_passing_day(spark):
    from cartwheel.plans import jobs
    root = folder()
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    good_day(spark, days[0], 2).unionByName(good_day(spark, days[1], 3)) \
        .write.parquet(f"{root}/bronze_events.parquet")
    got = {r.batch_date: (r.overall, r.rows_written, r.gold_refreshed)
           for r in jobs.backfill_days(spark, root).collect()}
    assert got == {days[0]: ("PASSED", 2, False), days[1]: ("PASSED", 3, True)}


def test_gold_from_empty_silver_builds_nothing(spark):
    root = folder()
    counts = {r.snapshot: r.row_count for r in
              gold_job.build_gold(spark, spark.createDataFrame([], SILVER), root).collect()}
    assert set(counts.values()) == {0} and len(counts) == 7
    assert gold_job.serve_funnel(spark, root).count() == 0


def test_incremental_marts_equal_a_full_rebuild(spark, data_dir):
    from cartwheel.operators import metrics
    from cartwheel.plans import marts as marts_job
    root = folder()
    silver = read_table(spark, os.path.join(data_dir, "odd"), "silver_events")
    days = sorted(r[0] for r in silver.select("batch_date").distinct().collect())
    # All days but the last, then the last one on its own, as a daily run would add it.
    marts_job.update_partials(silver.where(F.col("batch_date") < days[-1]), root)
    marts_job.update_partials(silver.where(F.col("batch_date") == days[-1]), root)
    revenue, funnel = marts_job.marts_from_partials(spark, root)
    assert sorted(map(repr, revenue.collect())) == sorted(map(repr, metrics.daily_revenue(silver).collect()))
    assert sorted(map(repr, funnel.collect())) == sorted(map(repr, metrics.daily_funnel(silver).collect()))
    # Re-running a day replaces its partials instead of adding them twice.
    marts_job.update_partials(silver.where(F.col("batch_date") == days[-1]), root)
    again, _ = marts_job.marts_from_partials(spark, root)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, revenue.collect()))


def test_build_marts_incrementally(spark, data_dir):
    from cartwheel.plans import marts as marts_job
    root = folder()
    silver = read_table(spark, os.path.join(data_dir, "sf0.01"), "silver_events")
    full = {r.relation: r.row_count for r in marts_job.build_marts(spark, silver, f"{root}/full").collect()}
    days = sorted(r[0] for r in silver.select("batch_date").distinct().collect())
    marts_job.build_marts(spark, silver.where(F.col("batch_date") < days[-1]), f"{root}/inc",
                          partials_root=f"{root}/partials")
    inc = {r.relation: r.row_count for r in marts_job.build_marts(
        spark, silver, f"{root}/inc", partials_root=f"{root}/partials", days=[days[-1]]).collect()}
    assert inc == full
    a = spark.read.parquet(f"{root}/full/daily_revenue")
    b = spark.read.parquet(f"{root}/inc/daily_revenue")
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_saved_report_can_be_read_back_per_day(spark):
    root = folder()
    bad_day = dt.date(2026, 3, 2)
    bronze = good_day(spark, dt.date(2026, 3, 1)).unionByName(
        good_day(spark, bad_day).withColumn("total_amount", F.lit(-1).cast("bigint")))
    silver_job.build_silver(spark, bronze, f"{root}/silver", f"{root}/reports")
    checks, summary = silver_job.read_report(spark, f"{root}/reports", bad_day)
    assert [r.overall for r in summary.collect()] == ["FAILED"]
    failing = {r.check: r.failed_rows for r in checks.where(F.col("status") == "FAIL").collect()}
    assert failing == {"out_of_range:total_amount": 3}


def test_forced_day_that_fails_leaves_no_silver(spark):
    root = tempfile.mkdtemp(prefix="cartwheel-stale-")
    day = dt.date(2026, 3, 1)
    row = {"event_id": "a", "event_type": "checkout", "timestamp": "2026-03-01T05:00:00", "batch_date": day, "ingested_at": "2026-03-01T06:00:00",
           "source_partition": 0, "source_offset": 1, "quantity": 1, "total_amount": 5}
    build = lambda rows, force: silver_job.build_silver(spark, bronze_rows(spark, rows), f"{root}/silver", f"{root}/reports", force=force).collect()
    assert [r.overall for r in build([row], False)] == ["PASSED"] and build([row], False) == []
    assert [r.overall for r in build([{**row, "event_type": "refund"}], True)] == ["FAILED"]
    assert read_layer(spark, f"{root}/silver", SILVER, day).count() == 0
    assert [r.overall for r in build([row], False)] == ["PASSED"]  # without a marker, the day is pending again


def test_quiet_day_and_second_run_in_one_folder(spark, data_dir):
    root, folder = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="cartwheel-daily-")
    first, second = ([tuple(r) for r in jobs.run_daily_chain(spark, root, day=day, folder=folder).collect()]
                     for day in (dt.date(2026, 3, 11), dt.date(2026, 3, 12)))
    assert first[0][1] == "succeeded" and first[0][2] > 0
    assert second[:3] == [("bronze", "succeeded", 0), ("silver", "succeeded", 0), ("gold", "succeeded", 0)]
    again = jobs.run_daily_chain(spark, root, day=dt.date(2026, 3, 11), folder=folder).collect()
    assert tuple(again[0]) == first[0]


def test_a_later_day_adds_only_its_own_rows_to_the_marts(spark, tmp_path, monkeypatch):
    import datetime as dt

    from cartwheel.plans import marts
    from tests.rows import silver_rows

    days = [dt.date(2026, 2, d) for d in (1, 2, 3)]
    rows = silver_rows(spark, [{"batch_date": day, "date": dt.date(2026, 1, 31), "event_type": kind, "total_amount": 10 * k, "quantity": 1,
                                "product_category": "c", "product_name": "p"}
                               for k, day in enumerate(days) for kind in ("page_view", "payment_success")])
    update, read = marts.update_partials, []
    monkeypatch.setattr(marts, "update_partials", lambda df, path: (read.append({r[0] for r in df.select("batch_date").collect()}), update(df, path)))
    for k in (2, 3):
        marts.refresh_marts(spark, rows.where(rows.batch_date.isin(days[:k])), f"{tmp_path}/marts", f"{tmp_path}/partials", [days[k - 1]])
    assert read == [set(days[:2]), {days[2]}]
    marts.build_marts(spark, rows, f"{tmp_path}/whole")
    for name in ("daily_revenue", "daily_funnel"):
        got, want = (sorted(map(str, spark.read.parquet(f"{tmp_path}/{root}/{name}").collect())) for root in ("marts", "whole"))
        assert got == want and got
