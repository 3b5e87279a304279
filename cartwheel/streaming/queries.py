"""Streaming queries over the topic and the dead-letter store.

Each ``start_*`` function takes a streaming DataFrame and output folders and
returns the started ``StreamingQuery`` list; the caller decides the trigger
(``availableNow`` drains what is there and stops, a processing-time trigger
runs forever).  Sinks are Parquet folders; a Kafka sink needs only another
``format`` and options.
"""

from __future__ import annotations

from zlib import crc32

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.timefmt import utc_date
from cartwheel.operators.ingest import (dead_letter_envelopes, event_summaries, flatten_events,
                                        parse_messages, split_routes)
from cartwheel.schemas import BRONZE, FUNNEL_STAGES, TOPIC


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               interval: str = "10 seconds", partition_by: list[str] | None = None,
               fmt: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """An append-only sink with its own checkpoint: a file folder (exactly
    once through the sink's metadata log), with ``fmt="kafka"`` a topic
    named in ``options`` (at least once; ``df`` must carry ``value``), or
    with ``fmt="console"`` the driver's standard output."""
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if fmt in ("kafka", "console"):
        writer = writer.format(fmt).options(**(options or {}))
    else:
        writer = writer.format(fmt).option("path", path).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, interval).start()


def _route_batches(stream: DataFrame, split, write_invalid, write_valid, checkpoint: str, available_now: bool,
                   interval: str) -> StreamingQuery:
    """Write both sides of every micro-batch from one parse of its messages.

    ``split`` turns a batch into one row per message with its ``errors``, which
    is kept until both writers, called with the rows and the batch's unit, are
    done.  The unit names the checkpoint and the batch: after a stop between the
    two writes, the batch runs again with the same messages and replaces what it
    wrote, so nothing is lost or repeated.
    """
    run = f"{crc32(checkpoint.encode()):08x}"

    def write(batch: DataFrame, number: int) -> None:
        rows = split(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_invalid(rows.where(F.size("errors") > 0), f"{run}-{number}")
            write_valid(rows.where(F.size("errors") == 0), f"{run}-{number}")
        finally:
            rows.unpersist()

    return _trigger(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now, interval).start()


def start_event_summaries(stream: DataFrame, path: str | None, checkpoint: str,
                          available_now: bool = True, fmt: str = "parquet",
                          interval: str = "10 seconds") -> list[StreamingQuery]:
    """Store (or, with ``fmt="console"``, print) one summary line per valid message."""
    valid, _ = split_routes(parse_messages(stream))
    lines = event_summaries(valid)
    if fmt == "console":
        lines = lines.select("summary")
    return [_file_sink(lines, path, checkpoint, available_now, interval, fmt=fmt,
                       options={"truncate": "false"} if fmt == "console" else None)]


def _complete_to_folder(counts: DataFrame, path: str, checkpoint: str, available_now: bool,
                        interval: str = "10 seconds") -> StreamingQuery:
    """Keep a running aggregate in the checkpoint and rewrite its full result
    to ``path`` after every micro-batch (idempotent if a batch is replayed)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, available_now, interval).start()


def start_funnel_counts(stream: DataFrame, path: str, checkpoint: str,
                        available_now: bool = True, interval: str = "10 seconds") -> list[StreamingQuery]:
    """Running count of valid (Bronze rule) messages per funnel stage."""
    valid, _ = split_routes(parse_messages(stream, rule="bronze"))
    kind = F.try_variant_get(F.col("top.event_type"), "$", "string")
    counts = valid.agg(*[F.count_if(kind == F.lit(s)).alias(s) for s in FUNNEL_STAGES])
    return [_complete_to_folder(counts, path, checkpoint, available_now, interval)]


def start_dlq_error_counts(dead_letters: DataFrame, path: str, checkpoint: str,
                           available_now: bool = True, interval: str = "10 seconds") -> list[StreamingQuery]:
    """Running count of envelopes per error code (a code counts once per envelope)."""
    codes = dead_letters.select(F.explode(F.array_distinct("errors")).alias("error_code")) \
        .where(F.col("error_code").isNotNull())
    counts = codes.groupBy("error_code").agg(F.count(F.lit(1)).alias("count"))
    return [_complete_to_folder(counts, path, checkpoint, available_now, interval)]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to drain their input and stop."""
    for q in queries:
        q.awaitTermination()
