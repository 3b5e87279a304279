"""Replaying dead letters after a repair.

Each dead-lettered message is taken once (its latest envelope), repaired,
and validated again with the Bronze rule.  Messages that now pass and whose
event is not loaded yet are appended to Bronze; their offsets are recorded
so that a second replay of the same input adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.arrays import present
from cartwheel.functions.json_fields import parse_message
from cartwheel.operators.ingest import check_text, flatten_events
from cartwheel.plans.bronze import read_bronze, replayed_rows
from cartwheel.schemas import BRONZE
from cartwheel.sources.layers import path_exists


def latest_envelopes(dlq: DataFrame) -> DataFrame:
    """One envelope per source message: the one with the latest ``failed_at``;
    among envelopes written at the same instant, the greatest text.

    The maximum is combined before the shuffle, so a message dead-lettered
    many times costs one partial row per task.
    """
    latest = F.max(F.struct("failed_at", "original_event", "errors"))
    return (dlq.groupBy("source_topic", "source_partition", "source_offset").agg(latest.alias("e"))
            .select("source_topic", "source_partition", "source_offset", "e.*"))


def repair_page_view_measures(text: Column) -> Column:
    """Add absent ``quantity`` / ``total_amount`` keys as null to page views.

    Applies only to text that is one JSON object whose ``event_type`` is
    ``page_view``; every other text is returned unchanged.
    """
    v = parse_message(text)
    keys = F.json_object_keys(text)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    fix = is_obj & (F.try_variant_get(v, "$.event_type", "string") == "page_view")
    add = present(
        F.when(~F.array_contains(keys, "quantity"), F.lit('"quantity": null')),
        F.when(~F.array_contains(keys, "total_amount"), F.lit('"total_amount": null')))
    inner = F.regexp_replace(text, r"\}\s*$", "")
    empty_obj = F.size(F.json_object_keys(text)) == 0
    sep = F.when(empty_obj, F.lit("")).otherwise(F.lit(", "))
    repaired = F.concat(inner, sep, F.array_join(add, ", "), F.lit("}"))
    return F.when(fix & (F.size(add) > 0), repaired).otherwise(text)


def replay_outcomes(dlq: DataFrame, loaded_ids: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """What a replay would do, without writing anything.

    One row per dead-lettered source message (its latest envelope):
    source_partition, source_offset, event_id, outcome (still_invalid /
    already_loaded / replayed), errors (Bronze rule on the repaired text),
    original_errors (the envelope's codes), text (repaired) and source_topic.
    ``loaded_ids`` holds event ids already loaded; ``done`` the offsets that
    earlier replays loaded.
    """
    env = latest_envelopes(dlq)
    text = repair_page_view_measures(F.col("original_event"))
    checked = check_text(env.select("source_partition", "source_offset", "source_topic",
                                    F.col("errors").alias("original_errors"), text.alias("text")),
                         rule="bronze")
    checked = checked.withColumn("event_id", F.try_variant_get(F.col("top.event_id"), "$", "string"))
    # Semi-join the loaded ids against the dead letters' ids first: only the
    # matching ids survive the (possibly broadcast) join, and only they are
    # de-duplicated, instead of every id ever loaded.
    wanted = checked.select("event_id").where(F.col("event_id").isNotNull())
    # Messages without an id can't be loaded already; a key of their own keeps them out of one task.
    own = F.concat_ws("/", F.lit(""), "source_partition", "source_offset")
    checked = checked.withColumn("_id", F.coalesce("event_id", own))
    hits = loaded_ids.select("event_id").join(wanted, "event_id", "left_semi").distinct() \
        .select(F.col("event_id").alias("_id"), F.lit(True).alias("_loaded"))
    marked = checked.join(hits, "_id", "left")
    replayed_before = F.lit(False)
    if done is not None:
        marked = marked.join(done.withColumn("_done", F.lit(True)), ["source_topic", "source_partition", "source_offset"], "left")
        replayed_before = F.col("_done").isNotNull()
    outcome = (F.when(F.size("errors") > 0, "still_invalid")
               .when(F.col("_loaded").isNotNull() | replayed_before, "already_loaded")
               .otherwise("replayed"))
    return marked.select("source_partition", "source_offset", "event_id", outcome.alias("outcome"),
                         "errors", "original_errors", "text", "source_topic")


def replay(spark: SparkSession, dlq: DataFrame, loaded_ids: DataFrame, bronze_root: str,
           replay_root: str, day: dt.date, run_time: dt.datetime) -> DataFrame:
    """Replay dead letters into Bronze day ``day``, beside what a load of that day writes.

    ``loaded_ids`` holds the event ids already loaded (Bronze and Silver).
    Returns one row per source message: source_partition, source_offset,
    event_id, outcome (still_invalid / already_loaded / replayed), errors.
    """
    # Events that the target already holds count as loaded, so a rerun after a
    # failure between the Bronze append and the offset record can't append them twice.
    loaded_ids = loaded_ids.select("event_id").unionByName(read_bronze(spark, bronze_root).select("event_id"))
    result = replay_outcomes(dlq, loaded_ids, replayed_offsets(spark, replay_root)).checkpoint(eager=True)
    fresh = result.where(F.col("outcome") == "replayed")
    if not fresh.isEmpty():
        msgs = check_text(fresh.select(F.col("source_partition").alias("partition"),
                                       F.col("source_offset").alias("offset"), "text"), rule="bronze")
        rows = flatten_events(msgs, ingested_at=run_time).withColumn("batch_date", F.lit(day).cast("date"))
        rows.select(*BRONZE.fieldNames()).write.mode("append").partitionBy("batch_date").parquet(replayed_rows(bronze_root))
        fresh.select("source_topic", "source_partition", "source_offset").write.mode("append").parquet(replay_root)
    return result.select("source_partition", "source_offset", "event_id", "outcome", "errors")


def replay_by_code(outcomes: DataFrame) -> DataFrame:
    """Replay outcomes per original error code: a message counts once per code."""
    codes = outcomes.select(F.explode(F.array_distinct("original_errors")).alias("error_code"), "outcome") \
        .where(F.col("error_code").isNotNull())
    return codes.groupBy("error_code", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def replayed_offsets(spark: SparkSession, replay_root: str) -> DataFrame:
    """Offsets already replayed by earlier runs."""
    schema = "source_topic string, source_partition int, source_offset bigint"
    if not path_exists(spark, replay_root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(replay_root)
