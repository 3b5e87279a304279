"""A table of running totals that a stream keeps current, always whole for its readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.layers import path_exists


def add_changes(changes: DataFrame, path: str, batch: int, keys: list[str], schema: str) -> None:
    """Add a micro-batch's ``changes`` to the totals of the batch before.

    The result goes to the other of two slots, so a reader always finds one whole
    slot, and a batch that runs again after a stop starts from the same totals.
    """
    sums = [name for name in changes.columns if name not in keys]
    before = f"{path}/{(batch + 1) % 2}"
    if path_exists(changes.sparkSession, f"{before}/_SUCCESS"):
        changes = changes.unionByName(changes.sparkSession.read.schema(schema).parquet(before))
    totals = changes.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sums))
    totals.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("overwrite").parquet(f"{path}/{batch % 2}")


def read_totals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest totals (without ``batch``); empty before the first batch."""
    stored = [spark.read.schema(f"{schema}, batch bigint").parquet(f"{path}/{slot}") for slot in (0, 1) if path_exists(spark, f"{path}/{slot}/_SUCCESS")]
    if not stored:
        return spark.createDataFrame([], schema)
    both = stored[0] if len(stored) == 1 else stored[0].unionByName(stored[1])
    return both.where(F.col("batch") == F.lit(both.agg(F.max("batch")).first()[0])).drop("batch")
