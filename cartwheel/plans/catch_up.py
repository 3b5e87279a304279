"""Bringing all layers up to date after missed daily runs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.timefmt import utc_date
from cartwheel.plans import bronze as bronze_job
from cartwheel.plans import gold as gold_job
from cartwheel.plans import marts as marts_job
from cartwheel.plans import silver as silver_job
from cartwheel.schemas import DEAD_LETTER, SILVER
from cartwheel.sources.layers import path_exists, read_layer, write_marker
from cartwheel.sources.topic import read_topic_range

log = logging.getLogger("cartwheel")

CAUGHT_UP = ("run int, batch_date date, status string, bronze_rows bigint, dead_lettered bigint, "
             "quarantined bigint, silver_rows bigint")


def stored_counts(spark: SparkSession, ws) -> dict[str, dict]:
    """Rows that the workspace ``ws`` holds of each day, by store; one small row per day."""
    letters = {}
    if path_exists(spark, ws.dead_letters):
        schema = T.StructType([*DEAD_LETTER.fields, T.StructField("load", T.StringType())])
        letters = {r["load"]: r["count"] for r in spark.read.schema(schema).parquet(ws.dead_letters).groupBy("load").count().collect()}

    def by_day(rows: DataFrame) -> dict:
        return {r.batch_date: r["count"] for r in rows.groupBy("batch_date").count().collect()}

    return {"bronze": by_day(bronze_job.read_bronze(spark, ws.bronze)), "silver": by_day(read_layer(spark, ws.silver, SILVER)), "letters": letters}


def catch_up(spark: SparkSession, messages: DataFrame, offsets: DataFrame, history: DataFrame, ws, run: int = 1) -> list[tuple]:
    """Load, clean and publish every day since the last saved offsets.

    A message belongs to the UTC day of its broker time; the last day is the one
    after the latest message.  All missed days go through one pass: the messages
    are read and parsed once and written by day, and the gate judges all days
    together.  Faulty messages and rows go to the dead-letter store.  A day gets
    a marker when all its layers are written, and a later run in the same
    workspace skips it.  Gold and the marts (over ``history`` and the new days)
    are rebuilt once at the end, unless an earlier run has done so for the same
    days.  Returns one row per day, as in CAUGHT_UP.
    """
    tail = read_topic_range(messages, offsets).withColumn("batch_date", utc_date(F.col("timestamp")))
    busy = {r[0] for r in tail.select("batch_date").distinct().collect() if r[0] is not None}
    if not busy:
        return []
    days = [min(busy) + dt.timedelta(days=k) for k in range((max(busy) - min(busy)).days + 2)]
    missed = [day for day in sorted(busy) if not path_exists(spark, f"{ws.root}/finished_days/{day}")]
    if missed:
        # the times are a filter that the scan can use, so finished days are skipped
        since, until = F.lit(f"{missed[0]} 00:00:00 UTC").cast("timestamp"), F.lit(f"{missed[-1] + dt.timedelta(days=1)} 00:00:00 UTC").cast("timestamp")
        rows = bronze_job.build_bronze_days(spark, tail.where((F.col("timestamp") >= since) & (F.col("timestamp") < until)), offsets, ws.bronze,
                                            ws.dead_letters, ws.offsets, missed)
        silver_job.quarantine(spark, rows, ws.silver, ws.reports, ws.dead_letters)
        for day in missed:
            write_marker(spark, f"{ws.root}/finished_days/{day}")
    status = {day: "empty" if day not in busy else "loaded" if day in missed else "skipped" for day in days}
    log.info("catch-up: %d days loaded, %d days in all", len(missed), len(days))
    counts = stored_counts(spark, ws)
    published = f"{ws.root}/published_days/{days[-1]}"
    filled = [day for day in days if counts["silver"].get(day)]
    if missed or not path_exists(spark, published):
        fresh = read_layer(spark, ws.silver, SILVER).select(*SILVER.fieldNames())
        if filled:
            gold_job.build_gold(spark, fresh, ws.gold, day=filled[-1], force=True)
        silver = history.select(*SILVER.fieldNames()).unionByName(fresh)
        if ws.partials:
            marts_job.refresh_marts(spark, silver, ws.marts, ws.partials, missed)
        else:
            marts_job.build_marts(spark, silver, ws.marts)
        write_marker(spark, published)
    return [(run, day, status[day], counts["bronze"].get(day, 0), counts["letters"].get(f"bronze-{day}", 0),
             counts["letters"].get(f"quarantine-{day}", 0), counts["silver"].get(day, 0)) for day in days]
