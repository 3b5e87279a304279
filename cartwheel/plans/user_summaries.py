"""Stored summaries of active users that answer any range of dates without the events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.layers import write_days

#: Size of a sketch as a power of two; its usual error is under 1%.
SKETCH_SIZE = 14


def update_user_summaries(silver: DataFrame, root: str) -> None:
    """Summarise the users of the processing days in ``silver`` and refresh the summary of every event date.

    A load's own summaries are stored first, so loading a day again replaces
    them.  Then those of all loads, a few KB each, are merged by event date;
    events of earlier loads aren't read.
    """
    loads = silver.where("date is not null").groupBy("batch_date", "date").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    write_days(loads, f"{root}/by_load")
    merged = silver.sparkSession.read.parquet(f"{root}/by_load").groupBy("date").agg(F.hll_union_agg("users").alias("users"))
    merged.write.mode("overwrite").parquet(f"{root}/by_date")


def active_users(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> int:
    """Estimated distinct users with an event from ``first`` to ``last``."""
    days = spark.read.parquet(f"{root}/by_date").where(F.col("date").between(F.lit(first), F.lit(last)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0))).first()[0]


def rolling_active_users(summaries: DataFrame, windows: dict[str, int] | None = None) -> DataFrame:
    """Estimated distinct users in the days ending with each date of ``summaries`` (date, users)."""
    windows = windows or {"users_1d": 1, "users_7d": 7, "users_28d": 28}
    ages = summaries.select("users", F.col("date").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(max(windows.values()) - 1))).alias("age"))
    counted = ages.select(F.date_add("own", F.col("age")).alias("date"), "age", "users").join(summaries.select("date"), "date")
    return counted.groupBy("date").agg(*(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))), F.lit(0)).alias(name) for name, days in windows.items()))
