"""Proof that every stored event was loaded once, by the offsets committed for its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets of one block; stored offsets meet committed slices block by block.
BLOCK = 1024


def audit_loads(bronze: DataFrame, silver: DataFrame, dead_letters: DataFrame, offsets: DataFrame) -> DataFrame:
    """Check each processing day's stored offsets against the slices committed for it.

    Offsets that are also dead letters were replayed or quarantined and are only
    counted.  Of the others, ``uncommitted`` are in no slice, ``wrong_day`` only
    in slices of other days, and ``loaded_before`` stored for an earlier day,
    too.  A day with any of these, or without stored events, needs a check.

    Offsets and slices are joined on partition and block of offsets, so a
    partition's offsets aren't compared with all of its slices.
    """
    keys = ["source_partition", "source_offset"]
    stored = bronze.select("batch_date", *keys).unionByName(silver.select("batch_date", *keys)).distinct()
    stored = stored.withColumn("first_day", F.min("batch_date").over(Window.partitionBy(*keys)))
    stored = stored.join(dead_letters.select(*keys, F.lit(True).alias("rejected")).distinct(), keys, "left")
    slices = offsets.where("end_offset > start_offset").select(
        F.col("batch_date").alias("slice_day"), F.col("partition").alias("slice_partition"), "start_offset", "end_offset",
        F.explode(F.expr(f"sequence(start_offset div {BLOCK}, (end_offset - 1) div {BLOCK})")).alias("slice_block"))
    covered = (F.col("source_partition") == F.col("slice_partition")) & (F.expr(f"source_offset div {BLOCK}") == F.col("slice_block")) \
        & (F.col("source_offset") >= F.col("start_offset")) & (F.col("source_offset") < F.col("end_offset"))
    judged = stored.join(slices, covered, "left").groupBy("batch_date", *keys, "first_day", "rejected").agg(
        F.count("slice_day").alias("slices"), F.count_if(F.col("slice_day") == F.col("batch_date")).alias("own_slices"))
    good = F.col("rejected").isNull()
    counts = judged.groupBy("batch_date").agg(
        F.count("*").alias("stored_offsets"), F.count_if("rejected").alias("also_rejected"), F.count_if(good & (F.col("slices") == 0)).alias("uncommitted"),
        F.count_if(good & (F.col("slices") > 0) & (F.col("own_slices") == 0)).alias("wrong_day"),
        F.count_if(good & (F.col("first_day") < F.col("batch_date"))).alias("loaded_before"))
    days = offsets.select("batch_date").distinct().join(counts, "batch_date", "full").fillna(0)
    faults = F.col("uncommitted") + F.col("wrong_day") + F.col("loaded_before")
    return days.withColumn("status", F.when((F.col("stored_offsets") == 0) | (faults > 0), "CHECK").otherwise("OK"))


AUDIT_LOADS_SQL = """
with s as (select distinct batch_date, source_partition as p, source_offset as o from
           (select batch_date, source_partition, source_offset from bronze_events union all select batch_date, source_partition, source_offset from silver_events)),
j as (select s.*, exists (select 1 from dead_letters d where d.source_partition = p and d.source_offset = o) as rejected,
             exists (select 1 from ingest_offsets i where i."partition" = p and o >= start_offset and o < end_offset) as covered,
             exists (select 1 from ingest_offsets i where i."partition" = p and o >= start_offset and o < end_offset and i.batch_date = s.batch_date) as own,
             exists (select 1 from s e where e.p = s.p and e.o = s.o and e.batch_date < s.batch_date) as before from s),
d as (select batch_date from s union select batch_date from ingest_offsets),
c as (select d.batch_date, count(j.p)::bigint as stored_offsets, (count(*) filter (where rejected))::bigint as also_rejected,
             (count(*) filter (where not rejected and not covered))::bigint as uncommitted,
             (count(*) filter (where not rejected and covered and not own))::bigint as wrong_day,
             (count(*) filter (where not rejected and before))::bigint as loaded_before
      from d left join j on d.batch_date = j.batch_date group by d.batch_date)
select *, case when stored_offsets = 0 or uncommitted + wrong_day + loaded_before > 0 then 'CHECK' else 'OK' end as status from c
"""
