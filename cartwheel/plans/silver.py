"""Bronze to Silver behind the quality gate.

All requested days are handled by one distributed pass: deduplicate and
clean every day, checkpoint the result to the shared folder (the gate and
the write both read it, and a lost executor does not force the dedup
shuffle to run again), aggregate the eleven checks per day, save the report,
and write only the days that pass.  Only the per-day verdicts, one small row
per day, reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.clean import clean_events, dedup_events
from cartwheel.plans.parallel import run_together
from cartwheel.operators.ingest import event_json
from cartwheel.operators.quality import (GATE_CHECKS, check_counts, check_results, check_summary, gate_checks,
                                         offending_values, row_codes)
from cartwheel.schemas import CHECK_RESULT, OFFENDING_VALUES
from cartwheel.sources.layers import clear_day, day_path, is_complete, path_exists, read_layer, write_days, write_marker
from cartwheel.sources.deadletters import write_dead_letters, write_units
from cartwheel.session import shared_dir

log = logging.getLogger("cartwheel")


def prepare_days(bronze: DataFrame) -> DataFrame:
    """Deduplicate then clean Bronze rows, keeping the raw timestamp text."""
    return clean_events(dedup_events(bronze), keep_raw_timestamp=True)


def evaluate_gate(prepared: DataFrame, durable: bool = False):
    """(checks, wide per-day counts, per-check results, per-day summary).

    With ``durable`` the counts (one small row per day) are computed now and
    checkpointed, so the report, the summary and the write decision all reuse
    them instead of aggregating the days again.
    """
    checks = gate_checks(prepared.columns)
    counts = check_counts(prepared, checks)
    if durable:
        counts = _durable(counts)
    return checks, counts, check_results(counts, checks), check_summary(counts, checks)


def _durable(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_report(results: DataFrame, summary: DataFrame, report_root: str) -> None:
    """Save the check results and the run summary of each evaluated day."""
    run_together(lambda: write_days(results, f"{report_root}/checks"),
                 lambda: write_days(summary, f"{report_root}/summary"))


def read_report(spark: SparkSession, report_root: str, day=None) -> tuple[DataFrame, DataFrame]:
    """(check results, summary) saved by a gate run, for all days or one day."""
    checks = read_layer(spark, f"{report_root}/checks", CHECK_RESULT, day)
    summary = read_layer(spark, f"{report_root}/summary", spark.createDataFrame([], summary_schema()).schema, day)
    return checks.select(*CHECK_RESULT.fieldNames()), summary


def save_offending_values(prepared: DataFrame, report_root: str) -> None:
    """Save which values fail the row checks of each day, with their counts."""
    values = offending_values(prepared)
    # every judged day replaces its list, also when nothing fails any more
    judged = prepared.select("batch_date").distinct()
    write_days(judged.join(values, "batch_date", "left").select("check", "value", "failed_rows", "batch_date"), f"{report_root}/values")


def read_offending_values(spark: SparkSession, report_root: str, day=None) -> DataFrame:
    """The values saved by :func:`save_offending_values`, for all days or one day."""
    values = read_layer(spark, f"{report_root}/values", OFFENDING_VALUES, day)
    return values.where("check is not null").select(*OFFENDING_VALUES.fieldNames())


def pending_days(spark: SparkSession, bronze: DataFrame, silver_root: str,
                 force: bool, days=None) -> list[dt.date]:
    """Processing days to build: requested (or all Bronze days), minus the
    days whose Silver is complete unless ``force``.  One small row per day."""
    if days is None:
        days = [r[0] for r in bronze.select("batch_date").distinct().collect()]
    days = sorted(d for d in days if d is not None)
    todo = [d for d in days if force or not is_complete(spark, day_path(silver_root, d))]
    skipped = sorted(set(days) - set(todo))
    if skipped:
        log.info("silver days already complete, skipped: %s", ", ".join(map(str, skipped)))
    return todo


class GateFailed(RuntimeError):
    """The quality gate failed for at least one day; the report is saved."""

    def __init__(self, failures: dict):
        self.failures = failures
        text = "; ".join(f"{d}: {', '.join(c)}" for d, c in sorted(failures.items()))
        super().__init__(f"quality gate failed ({text})")


def build_silver(spark: SparkSession, bronze: DataFrame, silver_root: str, report_root: str,
                 force: bool = False, days=None, strict: bool = False) -> DataFrame:
    """Clean, gate and write Silver for each pending Bronze day.

    Returns one summary row per evaluated day (layer, batch_date, records,
    checks_total, checks_passed, checks_failed, overall, failed_checks).
    A FAILED day keeps its report and gets no Silver, and what an earlier build
    left of it is emptied; a PASSED day replaces
    its Silver partition and then gets its ``_SUCCESS`` marker.  With
    ``strict`` a failed day raises :class:`GateFailed` (naming the failed
    checks) after the report is saved and the passing days are written.
    """
    todo = pending_days(spark, bronze, silver_root, force, days)
    if not todo:
        return spark.createDataFrame([], summary_schema())
    prepared = _durable(prepare_days(bronze.where(F.col("batch_date").isin(todo))))
    return gate_and_write(spark, prepared, silver_root, report_root, strict)


def gate_and_write(spark: SparkSession, prepared: DataFrame, silver_root: str, report_root: str,
                   strict: bool = False) -> DataFrame:
    """Gate prepared (deduplicated, cleaned) days, save the report, write the
    passing days with their markers, and return the per-day summary."""
    _, _, results, summary = evaluate_gate(prepared, durable=True)
    run_together(lambda: save_report(results, summary, report_root), lambda: save_offending_values(prepared, report_root))
    verdicts = summary.select("batch_date", "overall", "records", "failed_checks").collect()
    for v in sorted(verdicts):
        log.info("silver gate %s: %s, %d records%s", v.batch_date, v.overall, v.records,
                 f", failed {', '.join(v.failed_checks)}" if v.failed_checks else "")
    passed = [v.batch_date for v in verdicts if v.overall == "PASSED"]
    if passed:
        # Sorting each file by type and event date (after the day, which the
        # partitioned writer sorts by anyway) makes Parquet min/max statistics
        # useful: readers that want one event type or a few dates skip the
        # other row groups.  It is a local sort; nothing is shuffled.
        rows = prepared.where(F.col("batch_date").isin(passed)).drop("raw_timestamp")
        # Rebalancing gives each day as many files as its size needs.
        rows = rows.hint("rebalance", "batch_date")
        write_days(rows.sortWithinPartitions("batch_date", "event_type", "date"), silver_root)
        for d in passed:
            write_marker(spark, f"{day_path(silver_root, d)}/_SUCCESS")
    for v in verdicts:
        if v.overall == "FAILED" and path_exists(spark, day_path(silver_root, v.batch_date)):
            clear_day(prepared.drop("raw_timestamp"), silver_root, v.batch_date)
    if strict:
        failed = {v.batch_date: list(v.failed_checks) for v in verdicts if v.overall == "FAILED"}
        if failed:
            raise GateFailed(failed)
    return summary


def summary_schema() -> str:
    """Schema of the per-day gate summary, as DDL."""
    return ("layer string, batch_date date, records bigint, checks_total int, checks_passed int, "
            "checks_failed int, overall string, failed_checks array<string>")


def quarantine(spark: SparkSession, bronze: DataFrame, silver_root: str, report_root: str,
               dlq_root: str) -> tuple[DataFrame, DataFrame]:
    """Move row-level offenders out of each day before the gate.

    Offenders go to the dead-letter store with their codes; the kept rows,
    which pass every row-level check by construction, go through the gate
    and into Silver.  Each day's offenders are a unit of their own in the store.
    Returns (quarantined rows, gate summary of kept rows).
    """
    prepared = _durable(prepare_days(bronze).withColumn("errors", row_codes()))
    bad = prepared.where(F.size("errors") > 0)
    # The envelope holds the event as the producer nests it, with its timestamp as it was
    # written, so that a replay can read it.
    envelopes = bad.withColumn("timestamp", F.col("raw_timestamp")).select(
        event_json().alias("original_event"), "errors",
        F.current_timestamp().alias("failed_at"), F.lit("bronze_events").alias("source_topic"),
        "source_partition", "source_offset", F.concat(F.lit("quarantine-"), F.col("batch_date").cast("string")).alias("load"))
    if path_exists(spark, dlq_root):  # an earlier run's offenders go, also where none are left
        for row in prepared.groupBy("batch_date").agg(F.count_if(F.size("errors") > 0).alias("bad")).where("bad = 0").collect():
            if path_exists(spark, f"{dlq_root}/load=quarantine-{row.batch_date}"):
                write_dead_letters(envelopes.limit(0), dlq_root, f"quarantine-{row.batch_date}")
    write_units(envelopes, dlq_root)
    summary = gate_and_write(spark, prepared.where(F.size("errors") == 0).drop("errors"), silver_root,
                             report_root)
    quarantined = bad.select("batch_date", "source_partition", "source_offset", "event_id", "errors")
    return quarantined, summary


# ---- DuckDB statements of the gate over all Bronze days ----

def _duck_prepared() -> str:
    from cartwheel.operators.clean import DEDUP_EVENTS_SQL, duck_clean
    cleaned = duck_clean("d").replace("\nfrom d", ', "timestamp_raw" as raw_timestamp\nfrom d')
    return f"""with d as ({DEDUP_EVENTS_SQL}),
d2 as (select *, "timestamp" as timestamp_raw from d),
c as ({cleaned.replace('from d', 'from d2')}),"""


def _duck_checks() -> str:
    from cartwheel.operators.quality import duck_check_results
    return _duck_prepared() + duck_check_results("c")


RUN_QUALITY_CHECKS_SQL = _duck_checks()

CHECK_FAILURE_RATES_SQL = f"""
select batch_date, "check", failed_rows, records,
       case when records = 0 then null else failed_rows::double / records * 100 end as failure_pct
from ({RUN_QUALITY_CHECKS_SQL}) where "check" not like 'column_exists:%'
"""

BUILD_SILVER_DAY_SQL = f"""
with res as ({RUN_QUALITY_CHECKS_SQL})
select 'silver' as layer, batch_date, max(records)::bigint as records, 11 as checks_total,
       (count(*) filter (where status = 'PASS'))::int as checks_passed,
       (count(*) filter (where status = 'FAIL'))::int as checks_failed,
       case when count(*) filter (where status = 'FAIL') = 0 then 'PASSED' else 'FAILED' end as overall,
       coalesce(list("check" order by i) filter (where status = 'FAIL'), []) as failed_checks
from (select *, list_position([{", ".join("'" + name + "'" for name in GATE_CHECKS)}], "check") as i from res)
group by batch_date
"""

LAYER_COUNTS_SQL = f"""
with s as ({BUILD_SILVER_DAY_SQL}),
b as (select batch_date, count(*)::bigint as rows_read from bronze_events group by batch_date)
select b.batch_date, rows_read, rows_read - s.records as duplicates_removed,
       case when overall = 'PASSED' then s.records else 0 end::bigint as rows_written
from b join s on b.batch_date = s.batch_date
"""

BACKFILL_DAYS_SQL = f"""
with s as ({BUILD_SILVER_DAY_SQL})
select batch_date, overall, case when overall = 'PASSED' then records else 0 end::bigint as rows_written,
       batch_date = (select max(batch_date) from s) and overall = 'PASSED' as gold_refreshed
from s
"""

QUARANTINE_BAD_ROWS_SQL = _duck_prepared() + """
q as (select batch_date, source_partition, source_offset, event_id, list_filter([
  case when event_id is null then 'null:event_id' end,
  case when event_type is null then 'null:event_type' end,
  case when not coalesce(event_type in ('page_view', 'add_to_cart', 'checkout', 'payment_success',
                                        'payment_failed'), false) then 'invalid_value:event_type' end,
  case when not coalesce(total_amount between 0 and 100000000, false) then 'out_of_range:total_amount' end,
  case when not coalesce(quantity between 0 and 1000, false) then 'out_of_range:quantity' end,
  case when raw_timestamp is not null and "timestamp" is null then 'unparseable:timestamp' end],
  lambda x: x is not null) as errors from c)
select * from q where len(errors) > 0
"""

GATE_OFFENDING_VALUES_SQL = _duck_prepared() + """
o as (
  select batch_date, 'null:event_id' as "check", event_id as value from c where event_id is null
  union all select batch_date, 'null:event_type', event_type from c where event_type is null
  union all select batch_date, 'invalid_value:event_type', event_type from c
    where not coalesce(event_type in ('page_view', 'add_to_cart', 'checkout', 'payment_success', 'payment_failed'), false)
  union all select batch_date, 'out_of_range:total_amount', total_amount::varchar from c
    where not coalesce(total_amount between 0 and 100000000, false)
  union all select batch_date, 'out_of_range:quantity', quantity::varchar from c where not coalesce(quantity between 0 and 1000, false)
  union all select batch_date, 'unparseable:timestamp', raw_timestamp from c where raw_timestamp is not null and "timestamp" is null)
select batch_date, "check", value, count(*)::bigint as failed_rows from o group by all
"""
