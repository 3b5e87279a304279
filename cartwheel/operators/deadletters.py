"""Reports over the dead-letter store.

Per-code counts explode each envelope's distinct codes, so an envelope
counts once per code; the partial aggregation before the shuffle keeps one
row per code and task however many envelopes share a code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.timefmt import utc_date


def _codes(dlq: DataFrame, *keep) -> DataFrame:
    return (dlq.select(*keep, F.explode(F.array_distinct("errors")).alias("error_code"))
            .where(F.col("error_code").isNotNull()))


def dlq_error_breakdown(dlq: DataFrame) -> DataFrame:
    """Envelopes per error code, most frequent first."""
    return (_codes(dlq).groupBy("error_code").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("error_code")))


DLQ_ERROR_BREAKDOWN_SQL = """
select error_code, count(*)::bigint as count from (
  select unnest(list_distinct(errors)) as error_code from dead_letters) x
where error_code is not null group by error_code order by count desc, error_code
"""


def dlq_total(dlq: DataFrame) -> DataFrame:
    """Number of envelopes and of distinct source messages behind them."""
    return dlq.agg(F.count(F.lit(1)).alias("total"),
                   F.count_distinct("source_topic", "source_partition", "source_offset")
                   .alias("distinct_messages"))


DLQ_TOTAL_SQL = """
select count(*)::bigint as total,
       (select count(*) from (select distinct source_topic, source_partition, source_offset
                              from dead_letters))::bigint as distinct_messages
from dead_letters
"""


def dlq_latest(dlq: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent envelopes, oldest of them first."""
    order = ("failed_at", "source_offset", "source_partition")
    last = dlq.orderBy(*[F.desc(c) for c in order]).limit(n)
    return last.orderBy(*order).select("failed_at", "errors", "source_offset")


DLQ_LATEST_SQL = """
select failed_at, errors, source_offset from (
  select * from dead_letters order by failed_at desc, source_offset desc, source_partition desc limit 5)
order by failed_at, source_offset, source_partition
"""


def dlq_daily_trend(dlq: DataFrame) -> DataFrame:
    """Envelopes per UTC failure day and error code."""
    return (_codes(dlq, utc_date(F.col("failed_at")).alias("failed_date"))
            .groupBy("failed_date", "error_code").agg(F.count(F.lit(1)).alias("count")))


DLQ_DAILY_TREND_SQL = """
select failed_date, error_code, count(*)::bigint as count from (
  select (failed_at at time zone 'UTC')::date as failed_date,
         unnest(list_distinct(errors)) as error_code from dead_letters) x
where error_code is not null group by all
"""


def dlq_rate_alert(dlq: DataFrame, bronze: DataFrame, silver: DataFrame,
                   threshold: float = 0.01) -> DataFrame:
    """Flag dead-lettered messages above ``threshold`` of all messages read.

    The message keys of the three inputs are tagged and stacked, and one
    distinct count per tag covers all three: two shuffles in total instead
    of two per input.
    """
    def keys(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.lit(tag).alias("tag"), "source_partition", "source_offset")

    stacked = keys(dlq, "dead").unionByName(keys(bronze, "bronze")).unionByName(keys(silver, "silver"))
    per_tag = stacked.groupBy("tag").agg(F.count_distinct("source_partition", "source_offset").alias("n"))
    zero = F.lit(0).cast("bigint")
    counts = per_tag.agg(
        F.coalesce(F.sum(F.when(F.col("tag") == "dead", F.col("n"))), zero).alias("dead_lettered"),
        F.coalesce(F.sum(F.when(F.col("tag") != "dead", F.col("n"))), zero).alias("loaded"))
    total = F.col("dead_lettered") + F.col("loaded")
    rate = F.when(total != 0, F.col("dead_lettered").cast("double") / total)
    return counts.select("dead_lettered", "loaded", rate.alias("dlq_rate"),
                         F.coalesce(rate > F.lit(threshold), F.lit(False)).alias("alert"))


DLQ_RATE_ALERT_SQL = """
with d as (select count(*) as n from (select distinct source_partition, source_offset from dead_letters)),
b as (select count(*) as n from (select distinct source_partition, source_offset from bronze_events)),
s as (select count(*) as n from (select distinct source_partition, source_offset from silver_events))
select d.n::bigint as dead_lettered, (b.n + s.n)::bigint as loaded,
       case when d.n + b.n + s.n = 0 then null else d.n::double / (d.n + b.n + s.n) end as dlq_rate,
       coalesce(d.n::double / nullif(d.n + b.n + s.n, 0) > 0.01, false) as alert
from d, b, s
"""


def dlq_by_partition(dlq: DataFrame) -> DataFrame:
    """Dead-lettered messages per source partition and error code, with the
    first and last failure time, to spot a producer partition that went bad.
    A message counts once per partition and code, however often it was
    dead-lettered again."""
    codes = _codes(dlq, "source_topic", "source_partition", "source_offset", "failed_at")
    return codes.groupBy("source_topic", "source_partition", "error_code").agg(
        F.count_distinct("source_offset").alias("messages"),
        F.min("failed_at").alias("first_failed_at"), F.max("failed_at").alias("last_failed_at"))


DLQ_BY_PARTITION_SQL = """
select source_topic, source_partition, error_code, count(distinct source_offset)::bigint as messages,
       min(failed_at) as first_failed_at, max(failed_at) as last_failed_at
from (select source_topic, source_partition, source_offset, failed_at,
             unnest(list_distinct(errors)) as error_code from dead_letters) x
where error_code is not null
group by all
"""
