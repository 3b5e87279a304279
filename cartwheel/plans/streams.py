"""Streaming jobs over the stored tables, run until the input is drained.

Each function reads its table as a stream into a fresh workspace under the
shared folder, runs with an ``availableNow`` trigger (drain and stop, as a
scheduled run would), and returns what the sink holds afterwards.  Running
the same function's queries again on the same checkpoint adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.metrics import funnel_from_counts
from cartwheel.schemas import BRONZE, DEAD_LETTER, FUNNEL_STAGES
from cartwheel.session import new_workspace
from cartwheel.sources.deadletters import read_dead_letters
from cartwheel.sources.tables import stream_table
from cartwheel.streaming import hourly, live_sales
from cartwheel.streaming import queries as sq


def _topic_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, root, "event_messages", max_files)


def stream_validate_and_route(spark: SparkSession, root: str) -> DataFrame:
    """Validate the topic stream; the dead letters it appended."""
    ws = new_workspace(spark, "stream-route")
    sq.await_all(sq.start_validate_and_route(_topic_stream(spark, root), f"{ws}/dead_letters",
                                             f"{ws}/valid", f"{ws}/checkpoints"))
    return read_dead_letters(spark, f"{ws}/dead_letters").select(*DEAD_LETTER.fieldNames())


def stream_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the topic stream into Bronze by arrival day; the Bronze rows."""
    ws = new_workspace(spark, "stream-bronze")
    sq.await_all(sq.start_bronze_ingest(_topic_stream(spark, root), f"{ws}/bronze",
                                        f"{ws}/dead_letters", f"{ws}/checkpoints"))
    return spark.read.schema(BRONZE).parquet(f"{ws}/bronze").select(*BRONZE.fieldNames())


def stream_event_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Summary lines of the topic stream's valid messages."""
    ws = new_workspace(spark, "stream-summaries")
    sq.await_all(sq.start_event_summaries(_topic_stream(spark, root), f"{ws}/summaries",
                                          f"{ws}/checkpoints"))
    return spark.read.schema("source_partition int, source_offset bigint, summary string") \
        .parquet(f"{ws}/summaries")


def funnel_rows(counts: DataFrame) -> DataFrame:
    """Four funnel rows from one row of stage counts (zero when absent)."""
    return funnel_from_counts(counts, FUNNEL_STAGES)


def stream_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running funnel stage counts over the topic stream's valid messages."""
    ws = new_workspace(spark, "stream-funnel")
    sq.await_all(sq.start_funnel_counts(_topic_stream(spark, root), f"{ws}/counts", f"{ws}/checkpoint"))
    schema = ", ".join(f"{s} bigint" for s in FUNNEL_STAGES)
    counts = spark.read.schema(schema).parquet(f"{ws}/counts")
    return funnel_rows(counts)


def stream_dlq_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-code counts over the dead-letter store read as a stream."""
    ws = new_workspace(spark, "stream-dlq-codes")
    stream = stream_table(spark, root, "dead_letters")
    sq.await_all(sq.start_dlq_error_counts(stream, f"{ws}/counts", f"{ws}/checkpoint"))
    return (spark.read.schema("error_code string, count bigint").parquet(f"{ws}/counts")
            .orderBy(F.desc("count"), F.asc("error_code")))


def stream_live_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per event day and category, kept current from the topic stream."""
    ws = new_workspace(spark, "stream-sales")
    sq.await_all(live_sales.start_live_sales(_topic_stream(spark, root), f"{ws}/sales", f"{ws}/checkpoint"))
    return live_sales.read_live_sales(spark, f"{ws}/sales")


def stream_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour of event time, kept current from the topic stream."""
    ws = new_workspace(spark, "stream-hourly")
    sq.await_all(hourly.start_hourly_activity(_topic_stream(spark, root), f"{ws}/activity", f"{ws}/checkpoint"))
    return hourly.read_hourly_activity(spark, f"{ws}/activity")


# ---- DuckDB statements of the drained streams' results ----

def _duck_stream_funnel() -> str:
    from cartwheel.operators.ingest import DUCK_PARSED_MESSAGES, duck_errors
    rows = "\nunion all ".join(
        f"select {i} as i, '{st}' as stage, count(*) filter (where ok and kind = '{st}') as n, "
        f"count(*) filter (where ok and kind = 'page_view') as pv from v"
        for i, st in enumerate(FUNNEL_STAGES))
    return DUCK_PARSED_MESSAGES + f""", v as (
  select len({duck_errors('bronze')}) = 0 as ok,
         case when obj and json_type(t, '$.event_type') = 'VARCHAR'
              then json_extract_string(t, '$.event_type') end as kind from p),
s as ({rows})
select stage, n::bigint as count,
       case when pv = 0 then null else round_even(n::double / pv * 100, 1) end as conversion_rate_pct
from s order by i"""


STREAM_FUNNEL_COUNTS_SQL = _duck_stream_funnel()
