"""The gate's checks and the audits, each with passing and failing input."""

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.operators import quality
from cartwheel.operators.clean import clean_events
from cartwheel.plans.silver import evaluate_gate
from cartwheel.schemas import EVENT_TYPES
from tests.rows import bronze_rows, silver_rows

DAY = dt.date(2026, 3, 1)


def base(spark):
    """One event of every type on one day, made up for the test."""
    return bronze_rows(spark, [
        {"event_id": f"day-{i}", "event_type": kind, "timestamp": f"2026-02-27T0{i}:30:00", "total_amount": 1250 * i, "quantity": i,
         "batch_date": DAY, "ingested_at": "2026-03-01T06:00:00", "source_partition": 4, "source_offset": 50 + i}
        for i, kind in enumerate(EVENT_TYPES)])


def failing(df):
    """{check: failed_rows} of the failing checks, evaluated without deduplication."""
    _, _, results, _ = evaluate_gate(clean_events(df, keep_raw_timestamp=True))
    return {r.check: r.failed_rows for r in results.where(F.col("status") == "FAIL").collect()}


def test_each_fault_fails_its_own_check(spark):
    good = base(spark)
    assert failing(good) == {}
    first = F.col("source_offset") == 50
    faults = {"invalid_value:event_type": ("event_type", "Refund"), "out_of_range:total_amount": ("total_amount", -1),
              "out_of_range:quantity": ("quantity", 1001), "unparseable:timestamp": ("timestamp", "soon")}
    for check, (column, value) in faults.items():
        assert failing(good.withColumn(column, F.when(first, value).otherwise(F.col(column)))) == {check: 1}
    assert failing(good.unionByName(good.where("source_offset > 51"))) == {"duplicate:event_id": len(EVENT_TYPES) - 2}


def test_null_rules_of_gate_and_audits(spark):
    rows = [{"event_id": None, "event_type": "page_view", "timestamp": "2025-01-01 10:00:00",
             "batch_date": DAY, "ingested_at": "x", "source_partition": 0, "source_offset": i}
            for i in range(2)]
    rows.append({"event_id": "e-3", "event_type": None, "timestamp": "2025-01-01 10:00:00",
                 "batch_date": DAY, "ingested_at": "x", "source_partition": 0, "source_offset": 9})
    got = failing(bronze_rows(spark, rows))
    assert got["null:event_id"] == 2 and got["duplicate:event_id"] == 1
    assert got["null:event_type"] == 1 and got["invalid_value:event_type"] == 1
    silver = silver_rows(spark, [{"event_id": None, "event_type": "page_view"},
                                 {"event_id": None, "event_type": "page_view"},
                                 {"event_id": "x", "event_type": None}])
    assert silver.transform(quality.unique_violations).count() == 0
    assert silver.transform(quality.accepted_value_violations).count() == 0


def test_range_bounds_are_inclusive(spark):
    rows = [{"event_id": f"e{i}", "event_type": "checkout", "timestamp": "2025-01-01T10:00:00Z",
             "total_amount": a, "quantity": q, "batch_date": DAY, "ingested_at": "x",
             "source_partition": 0, "source_offset": i}
            for i, (a, q) in enumerate([(0, 0), (100_000_000, 1000)])]
    assert failing(bronze_rows(spark, rows)) == {}
    over = [{**rows[0], "total_amount": 100_000_001, "quantity": 1001}]
    assert failing(bronze_rows(spark, over)) == {"out_of_range:total_amount": 1, "out_of_range:quantity": 1}


def test_unparseable_but_not_null_timestamp_fails(spark):
    rows = [{"event_id": "a", "event_type": "checkout", "timestamp": "28/02/2026 23:53", "batch_date": DAY,
             "ingested_at": "x", "source_partition": 0, "source_offset": 1},
            {"event_id": "b", "event_type": "checkout", "timestamp": None, "batch_date": DAY,
             "ingested_at": "x", "source_partition": 0, "source_offset": 2}]
    assert failing(bronze_rows(spark, rows)) == {"unparseable:timestamp": 1}


def test_summary_lists_failed_checks_in_order(spark):
    df = base(spark).withColumn("quantity", F.lit(5000).cast("bigint")) \
        .withColumn("event_type", F.lit("refund"))
    _, _, _, summary = evaluate_gate(clean_events(df, keep_raw_timestamp=True))
    row = summary.first()
    assert row.overall == "FAILED" and row.checks_failed == 2 and row.checks_total == 11
    assert list(row.failed_checks) == ["invalid_value:event_type", "out_of_range:quantity"]


def test_profile_counts_nulls_not_empty_strings(spark):
    df = bronze_rows(spark, [{"event_id": "", "batch_date": DAY, "ingested_at": "x", "source_partition": 0,
                              "source_offset": 1}, {"batch_date": DAY, "ingested_at": "x",
                                                    "source_partition": 0, "source_offset": 2}])
    prof = {r.column_name: (r.data_type, r.null_count, r.total_rows)
            for r in quality.profile_columns(df).collect()}
    assert len(prof) == 21
    assert prof["event_id"] == ("string", 1, 2)
    assert prof["source_partition"] == ("int", 0, 2)
    assert prof["batch_date"] == ("date", 0, 2)
    assert prof["user_age"] == ("bigint", 2, 2)


def test_caller_supplied_check_runs_with_the_gate(spark):
    df = clean_events(base(spark), keep_raw_timestamp=True)
    custom = quality.Check("positive:quantity_on_payments", "payments must have a quantity",
                           F.count_if((F.col("event_type") == "payment_success") & (F.col("quantity") <= 0)),
                           "{n} payments without quantity")
    checks = quality.gate_checks(df.columns) + [custom]
    counts = quality.check_counts(df, checks)
    results = {r.check: (r.status, r.details) for r in quality.check_results(counts, checks).collect()}
    assert results["positive:quantity_on_payments"] == ("PASS", "0 payments without quantity")
    summary = quality.check_summary(counts, checks).first()
    assert summary.checks_total == 12 and summary.overall == "PASSED"
