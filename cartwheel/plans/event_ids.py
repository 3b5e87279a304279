"""Event ids of all loads in buckets, so that a new day meets history without a shuffle of history."""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a store, fixed when it is created.
BUCKETS = 32


def id_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> str:
    """The name of the table over the id store at ``root``, registered if this session doesn't know it yet."""
    name = f"event_ids_{crc32(root.encode()):08x}"
    spark.sql(f"""create table if not exists {name} (event_id string, n bigint, batch_date date) using parquet
                  options (partitionOverwriteMode 'dynamic') partitioned by (batch_date)
                  clustered by (event_id) sorted by (event_id) into {buckets} buckets location '{root}'""")
    return name


def add_ids(silver: DataFrame, root: str, buckets: int = BUCKETS) -> str:
    """Store how often each non-null event id occurs in every processing day of ``silver``, replacing these days."""
    name = id_table(silver.sparkSession, root, buckets)
    counts = silver.where("event_id is not null").groupBy("event_id", "batch_date").agg(F.count("*").alias("n"))
    # dealt as the buckets are, each bucket of a day is one file
    counts.repartition(buckets, "event_id").select("event_id", "n", "batch_date").write.insertInto(name, overwrite=True)
    return name


def ids_loaded_before(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Event ids of ``day`` that an earlier day has, too, with that first day and all earlier rows.

    Both sides lie in the same buckets, so neither is shuffled.
    """
    ids = spark.table(id_table(spark, root))
    earlier = ids.where(F.col("batch_date") < F.lit(day)).groupBy("event_id").agg(F.min("batch_date").alias("first_day"), F.sum("n").alias("earlier_rows"))
    return ids.where(F.col("batch_date") == F.lit(day)).join(earlier, "event_id").select("event_id", "batch_date", F.col("n").alias("day_rows"), "first_day", "earlier_rows")


REPEATED_IDS_SQL = """
with d as (select max(batch_date) as day from silver_events),
n as (select event_id, batch_date, count(*) as day_rows from silver_events, d where batch_date = day and event_id is not null group by all)
select n.event_id, n.batch_date, n.day_rows, min(e.batch_date) as first_day, count(*)::bigint as earlier_rows
from n join silver_events e on e.event_id = n.event_id and e.batch_date < n.batch_date group by all
"""
