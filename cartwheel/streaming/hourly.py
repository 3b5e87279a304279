"""Events per hour from the topic stream, corrected when late events arrive."""

from __future__ import annotations

from zlib import crc32

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.timefmt import parse_event_time
from cartwheel.operators.ingest import flatten_events, parse_messages, split_routes
from cartwheel.sources.layers import path_exists
from cartwheel.streaming.totals import add_changes, read_totals

SEEN = "event_id string, date date, hour int, load string"
ACTIVITY = "date date, hour int, total_events bigint"


def start_hourly_activity(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                          interval: str = "10 seconds") -> list[StreamingQuery]:
    """Keep the number of distinct event ids per hour of event time at ``path``.

    The ids that have been counted are stored by date of the event, with the hour
    as a column: a folder for each hour would make every task write a file for
    every hour.  A micro-batch looks its own ids up there, reading only the dates
    that it touches, and adds the new ones to the hours' totals.  However late an
    event is, its hour is corrected, and no state grows inside the stream.  A
    batch that runs again after a stop ignores the ids that it stored itself.
    Older tables have ids by date and hour under ``seen``; these still count.
    """
    run = f"{crc32(checkpoint.encode()):08x}"

    def write(batch: DataFrame, number: int) -> None:
        spark, unit = batch.sparkSession, f"{run}-{number}"
        valid, _ = split_routes(parse_messages(batch, rule="bronze"))
        at = parse_event_time(F.col("timestamp"))
        rows = flatten_events(valid).select("event_id", at.cast("date").alias("date"), F.hour(at).alias("hour"))
        rows = rows.where("event_id is not null and date is not null").distinct()
        stored = [folder for folder in (f"{path}/ids", f"{path}/seen") if path_exists(spark, folder)]
        if stored:
            touched = [r.date for r in rows.select("date").distinct().collect()]  # event days of one micro-batch
            for folder in stored:
                seen = spark.read.schema(SEEN).parquet(folder).where(F.col("date").isin(touched) & (F.col("load") != unit))
                rows = rows.join(seen, ["date", "hour", "event_id"], "left_anti")
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (rows.select("event_id", "date", "hour", F.lit(unit).alias("load")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("date", "load").parquet(f"{path}/ids"))
            add_changes(rows.groupBy("date", "hour").agg(F.count("*").alias("total_events")), f"{path}/totals", number, ["date", "hour"], ACTIVITY)
        finally:
            rows.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return [writer.start()]


def read_hourly_activity(spark: SparkSession, path: str) -> DataFrame:
    """The table as of the newest micro-batch."""
    return read_totals(spark, f"{path}/totals", ACTIVITY)


def _duck_hourly_activity() -> str:
    from cartwheel.functions.timefmt import EVENT_TIME_PATTERN
    from cartwheel.operators.ingest import DUCK_PARSED_MESSAGES, duck_errors
    pattern = EVENT_TIME_PATTERN.replace("'", "''")
    return DUCK_PARSED_MESSAGES + f""", v as (
  select json_extract_string(case when obj then t end, '$.event_id') as id, json_extract_string(case when obj then t end, '$.timestamp') as written from p where len({duck_errors('bronze')}) = 0),
e as (select id, case when regexp_matches(written, '{pattern}')
                      then try_cast(regexp_extract(written, '{pattern}', 1) || ' ' || regexp_extract(written, '{pattern}', 2) as timestamp) end as moment from v)
select moment::date as "date", hour(moment)::int as hour, count(distinct id)::bigint as total_events from e where moment is not null and id is not null group by all
"""


STREAM_HOURLY_ACTIVITY_SQL = _duck_hourly_activity()
