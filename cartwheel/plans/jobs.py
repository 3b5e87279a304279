"""Runnable jobs over the stored tables, one function per job.

Each function takes ``(spark, root)`` with ``root`` the folder of input
tables, runs the job into a fresh workspace under the cluster's shared
folder (``spark.checkpoint.dir``), and returns the job's result as a
DataFrame.  The input tables are only read.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.timefmt import utc_date
from cartwheel.operators import ingest, visits
from cartwheel.operators.clean import union_batches
from cartwheel.plans import bronze as bronze_job
from cartwheel.plans import catch_up as catch_up_job
from cartwheel.plans import erasure as erasure_job
from cartwheel.plans import event_ids, user_summaries
from cartwheel.plans import gold as gold_job
from cartwheel.plans import marts as marts_job
from cartwheel.plans import replay as replay_job
from cartwheel.plans import silver as silver_job
from cartwheel.schemas import SILVER
from cartwheel.session import new_workspace
from cartwheel.sources.layers import read_layer
from cartwheel.sources.tables import read_table
from cartwheel.sources.topic import read_topic_range, write_messages

log = logging.getLogger("cartwheel")


def scheduled_run(day: dt.date) -> dt.datetime:
    """The daily run starts at 06:00 local time."""
    return dt.datetime.combine(day, dt.time(6, 0))


def next_processing_day(messages: DataFrame, offsets: DataFrame) -> dt.date:
    """The processing day whose run loads what the topic holds now: the day
    after the UTC broker date of the latest message.

    Only the tail after the saved offsets can hold that message, so only the
    tail is scanned (the saved starts prune the scan); with an empty tail the
    day after the last saved load is used.
    """
    tail = read_topic_range(messages, offsets)
    latest = tail.agg(F.max(utc_date(F.col("timestamp")))).first()[0]
    if latest is None:
        latest = offsets.agg(F.max("batch_date")).first()[0]
    return (latest or dt.date.today()) + dt.timedelta(days=1)


class Workspace:
    """Folders of one job run: layers, stores and reports.

    Runs that name the same ``folder`` go on from each other's work; without
    one, each run has a fresh folder.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.root = folder.rstrip("/") if folder else new_workspace(spark, job)
        log.info("%s writes under %s", job, self.root)
        self.bronze = f"{self.root}/bronze"
        self.silver = f"{self.root}/silver"
        self.gold = f"{self.root}/gold"
        self.marts = f"{self.root}/marts"
        # partial sums pay only in a folder that later runs go on in
        self.partials = f"{self.root}/mart_partials" if folder else None
        self.dead_letters = f"{self.root}/dead_letters"
        self.offsets = f"{self.root}/ingest_offsets"
        self.reports = f"{self.root}/quality_reports"
        self.replayed = f"{self.root}/replayed_offsets"
        self.topic = f"{self.root}/topic"


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the eleven gate checks on every cleaned Bronze day and save
    the results as each day's quality report."""
    ws = Workspace(spark, "quality-checks")
    prepared = silver_job.prepare_days(read_table(spark, root, "bronze_events"))
    _, _, results, summary = silver_job.evaluate_gate(prepared, durable=True)
    silver_job.save_report(results, summary, ws.reports)
    return silver_job.read_report(spark, ws.reports)[0]


def gate_offending_values(spark: SparkSession, root: str) -> DataFrame:
    """List the values that fail the gate's row checks on each Bronze day,
    saved beside the day's quality report."""
    ws = Workspace(spark, "offending-values")
    prepared = silver_job.prepare_days(read_table(spark, root, "bronze_events"))
    silver_job.save_offending_values(prepared, ws.reports)
    return silver_job.read_offending_values(spark, ws.reports)


def build_bronze_day(spark: SparkSession, root: str, day: dt.date | None = None,
                     run_time: dt.datetime | None = None, folder: str | None = None) -> DataFrame:
    """Load the topic tail after the saved offsets into Bronze day ``day``
    (default: the day after the latest message), run at ``run_time``
    (default: 06:00 of that day)."""
    ws = Workspace(spark, "bronze", folder)
    messages, offsets = read_table(spark, root, "event_messages"), read_table(spark, root, "ingest_offsets")
    day = day or next_processing_day(messages, offsets)
    return bronze_job.build_bronze_day(spark, messages, offsets, ws.bronze, ws.dead_letters, ws.offsets, day,
                                       run_time or scheduled_run(day))


def build_silver_day(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Gate every Bronze day and write Silver for the days that pass."""
    ws = Workspace(spark, "silver", folder)
    return silver_job.build_silver(spark, read_table(spark, root, "bronze_events"), ws.silver, ws.reports)


def backfill_days(spark: SparkSession, root: str, days=None, force: bool = True, folder: str | None = None) -> DataFrame:
    """Rebuild chosen Bronze days into Silver (all days by default, forced),
    refreshing Gold only from the latest chosen day and only if it passed."""
    ws = Workspace(spark, "backfill", folder)
    bronze = read_table(spark, root, "bronze_events")
    summary = silver_job.build_silver(spark, bronze, ws.silver, ws.reports, force=force, days=days)
    verdicts = summary.select("batch_date", "overall", "records").collect()
    latest = max((r.batch_date for r in verdicts), default=None)
    refreshed = False
    for r in verdicts:
        if r.batch_date == latest and r.overall == "PASSED":
            silver = read_layer(spark, ws.silver, SILVER, latest)
            gold_job.build_gold(spark, silver, ws.gold, day=latest, force=True)
            refreshed = True
    return summary.select(
        "batch_date", "overall",
        F.when(F.col("overall") == "PASSED", F.col("records")).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_written"),
        ((F.col("batch_date") == F.lit(latest)) & F.lit(refreshed)).alias("gold_refreshed"))


def quarantine_bad_rows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Dead-letter row-level offenders of each Bronze day, then gate and write the rest."""
    ws = Workspace(spark, "quarantine", folder)
    quarantined, _ = silver_job.quarantine(spark, read_table(spark, root, "bronze_events"), ws.silver,
                                           ws.reports, ws.dead_letters)
    return quarantined


def build_gold_day(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Build the seven Gold snapshots from the latest Silver day."""
    ws = Workspace(spark, "gold", folder)
    return gold_job.build_gold(spark, read_table(spark, root, "silver_events"), ws.gold)


def _served(spark: SparkSession, root: str, snapshot: str, serve) -> DataFrame:
    ws = Workspace(spark, "serve")
    gold_job.build_gold(spark, read_table(spark, root, "silver_events"), ws.gold, names=[snapshot])
    return serve(spark, ws.gold)


def serve_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Build the latest revenue-by-category snapshot, then serve it."""
    return _served(spark, root, "revenue_by_category", gold_job.serve_revenue)


def serve_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Build the latest conversion-funnel snapshot, then serve it in stage order."""
    return _served(spark, root, "conversion_funnel", gold_job.serve_funnel)


def serve_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Build the latest top-products snapshot, then serve it."""
    return _served(spark, root, "top_products", gold_job.serve_top_products)


def serve_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Build the latest hourly-activity snapshot, then serve it."""
    return _served(spark, root, "hourly_activity", gold_job.serve_hourly_activity)


def build_marts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rebuild staging and the daily marts over all Silver history, then audit."""
    ws = Workspace(spark, "marts", folder)
    return marts_job.build_marts(spark, read_table(spark, root, "silver_events"), ws.marts)


def run_daily_chain(spark: SparkSession, root: str, day: dt.date | None = None, folder: str | None = None) -> DataFrame:
    """Bronze, Silver gate, Gold and marts for one day (default: the day after
    the latest message); a failed stage blocks the rest."""
    ws = Workspace(spark, "daily", folder)
    day = day or next_processing_day(read_table(spark, root, "event_messages"),
                                     read_table(spark, root, "ingest_offsets"))
    def bronze_step():
        rows = bronze_job.build_bronze_day(
            spark, read_table(spark, root, "event_messages"), read_table(spark, root, "ingest_offsets"),
            ws.bronze, ws.dead_letters, ws.offsets, day, scheduled_run(day))
        return True, rows.count()

    def silver_step():
        bronze = bronze_job.read_bronze(spark, ws.bronze, day)
        if bronze.isEmpty():
            return True, 0
        summary = silver_job.build_silver(spark, bronze, ws.silver, ws.reports, days=[day]).collect()
        passed = bool(summary) and all(r.overall == "PASSED" for r in summary)
        return passed, sum(r.records for r in summary)

    def gold_step():
        silver = read_layer(spark, ws.silver, SILVER, day)
        if silver.isEmpty():  # a day without messages leaves the last day's snapshots
            return True, 0
        counts = gold_job.build_gold(spark, silver, ws.gold, day=day)
        return True, counts.agg(F.sum("row_count")).first()[0] or 0

    def marts_step():
        history = union_batches(read_table(spark, root, "silver_events"),
                                read_layer(spark, ws.silver, SILVER, None if ws.partials else day).select(*SILVER.fieldNames()))
        built = (marts_job.refresh_marts(spark, history, ws.marts, ws.partials, [day]) if ws.partials
                 else marts_job.build_marts(spark, history, ws.marts))
        return True, built.where(F.col("kind") == "table").agg(F.sum("row_count")).first()[0] or 0

    # Each step returns (succeeded, rows written); a step that fails or
    # raises marks its stage failed and every later stage blocked.
    stages: list[tuple[str, str, int]] = []
    blocked = False
    for name, step in (("bronze", bronze_step), ("silver", silver_step), ("gold", gold_step),
                       ("marts", marts_step)):
        if blocked:
            stages.append((name, "blocked", 0))
            continue
        try:
            succeeded, rows = step()
        except Exception:
            log.exception("stage %s of processing day %s failed", name, day)
            succeeded, rows = False, 0
        stages.append((name, "succeeded" if succeeded else "failed", rows if succeeded else 0))
        blocked = not succeeded
    return spark.createDataFrame(stages, "stage string, status string, rows_written bigint")


def replay_dead_letters(spark: SparkSession, root: str, day: dt.date | None = None, folder: str | None = None) -> DataFrame:
    """Repair and revalidate dead letters; load those that now pass and are new
    into Bronze day ``day`` (default: the day after the latest message)."""
    ws = Workspace(spark, "replay", folder)
    day = day or next_processing_day(read_table(spark, root, "event_messages"),
                                     read_table(spark, root, "ingest_offsets"))
    loaded = read_table(spark, root, "bronze_events").select("event_id").unionByName(
        read_table(spark, root, "silver_events").select("event_id"))
    return replay_job.replay(spark, read_table(spark, root, "dead_letters"), loaded, ws.bronze,
                             ws.replayed, day, scheduled_run(day))


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Encode Bronze rows as JSON event messages and write them to a text sink."""
    ws = Workspace(spark, "publish")
    encoded = ingest.encode_events(read_table(spark, root, "bronze_events"))
    write_messages(encoded, ws.topic, fmt="text")
    return encoded


def catch_up_days(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring all layers up to date after missed daily runs, then run again to
    confirm that finished days are skipped and nothing changes."""
    ws = Workspace(spark, "catch-up", folder)
    messages, offsets, history = (read_table(spark, root, name) for name in ("event_messages", "ingest_offsets", "silver_events"))
    rows = [row for run in (1, 2) for row in catch_up_job.catch_up(spark, messages, offsets, history, ws, run)]
    return spark.createDataFrame(rows, catch_up_job.CAUGHT_UP)


def erase_account(spark: SparkSession, root: str, user_id: str = "u_ff00c0ffee01", email: str = "bot@qa.example",
                  folder: str | None = None) -> DataFrame:
    """Erase an account (default: the load-test one) from Bronze, Silver and the
    dead letters, and rebuild Gold and the marts without it."""
    ws = Workspace(spark, "erase", folder)
    report = erasure_job.erase_account(
        *(read_table(spark, root, name) for name in ("bronze_events", "silver_events", "dead_letters")),
        user_id, email, ws.bronze, ws.silver, ws.dead_letters)
    silver = read_layer(spark, ws.silver, SILVER).select(*SILVER.fieldNames())
    gold_job.build_gold(spark, silver, ws.gold, force=True)
    marts_job.build_marts(spark, silver, ws.marts)
    return report


def export_account(spark: SparkSession, root: str, user_id: str = "u_ff00c0ffee01", email: str = "bot@qa.example",
                   folder: str | None = None) -> DataFrame:
    """Write everything stored about an account (default: the load-test one) to a folder of its own."""
    ws = Workspace(spark, "export", folder)
    found = erasure_job.export_account(
        *(read_table(spark, root, name) for name in ("event_messages", "bronze_events", "silver_events", "dead_letters")), user_id, email)
    found.write.mode("overwrite").parquet(f"{ws.root}/account_export")
    return spark.read.schema(found.schema).parquet(f"{ws.root}/account_export")


def visit_funnel(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store all visits, cut by 30 minutes without an event, and count per day how many reached each stage."""
    ws = Workspace(spark, "visits", folder)
    found = visits.visits(read_table(spark, root, "silver_events"))
    found.write.mode("overwrite").parquet(f"{ws.root}/visits")
    return visits.visit_funnel(spark.read.schema(found.schema).parquet(f"{ws.root}/visits"))


def rolling_active_users(spark: SparkSession, root: str, day: dt.date | None = None, folder: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users from stored summaries; with ``day``, only that load's events are read."""
    ws = Workspace(spark, "active-users", folder)
    silver = read_table(spark, root, "silver_events")
    user_summaries.update_user_summaries(silver if day is None else silver.where(F.col("batch_date") == F.lit(day)), f"{ws.root}/user_summaries")
    return user_summaries.rolling_active_users(spark.read.parquet(f"{ws.root}/user_summaries/by_date"))


def repeated_event_ids(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Event ids of the latest Silver day that an earlier day has, too, from the bucketed id store.

    In a lasting folder only days that the store lacks, and the latest, are read from Silver.
    """
    ws = Workspace(spark, "event-ids", folder)
    silver = read_table(spark, root, "silver_events")
    latest = gold_job.latest_day(silver)
    if latest is None:
        return event_ids.ids_loaded_before(spark, f"{ws.root}/event_ids", dt.date.min)
    known = [r[0] for r in spark.table(event_ids.id_table(spark, f"{ws.root}/event_ids")).select("batch_date").distinct().collect()]
    event_ids.add_ids(silver.where(~F.col("batch_date").isin(known) | (F.col("batch_date") == F.lit(latest))), f"{ws.root}/event_ids")
    return event_ids.ids_loaded_before(spark, f"{ws.root}/event_ids", latest)
