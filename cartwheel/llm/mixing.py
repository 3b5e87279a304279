"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.columns import boxed, unboxed
from cartwheel.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of every source, from ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times the total.  No target exceeds ``most`` times its
    source; what that cuts off goes to the others by weight.  Sorted by the
    level at which they fill up, the sources before the common level are full
    and the others lie on it, so running sums find the level in one pass.
    The windows see one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int")
    filling = Window.orderBy("full_at", "weight", F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[turn])
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
            .withColumn("full", F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("rest", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.col("total") - F.col("full")) / F.col("rest")))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    return rows.select("source", "source_size", F.least("limit", F.coalesce(level * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, size: Column | None = None, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """Return ``docs`` (doc_id, text, source, ...) with size, source_size, target and copies.

    ``copies`` says how often the mix takes a document: systematic sampling
    lays the expected copies (target over size of the source) of its documents
    end to end from one random offset, and a document is taken once for each
    whole number that it crosses.  ``size`` defaults to the number of words.

    Documents lie in order of size, up to the largest and down again, so that
    the taken words, too, come near the target.  A document's place is counted
    in two steps, within a narrow block of sizes and hashes and over the
    blocks, so a source with a third of all rows is spread over many tasks.
    The same input gives the same copies.  A null source is a source like the
    others; a document without words has size 0, and a source of only such
    documents has target 0 and is not taken.  Equal rows are separate
    documents.  Columns of ``docs`` named like the added ones are replaced.
    """
    size = word_count(F.col("text")) if size is None else size
    step = F.floor(F.log2(size + F.lit(1.0)) * 8).cast("int")
    rows = boxed(docs, source=F.col("source"), size=size, draw=F.xxhash64("doc_id"),
                 block=F.when(step % 2 == 0, step).otherwise(1000 - step) * 32 + F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(32)))
    blocks = rows.groupBy("source", "block").agg(F.count("*").alias("members"), F.sum("size").alias("size"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("source", "block", F.coalesce(F.sum("members").over(earlier), F.lit(0)).alias("before"))
    known = _same(blocks, targets, "source").withColumnsRenamed({"source": "known_source", "block": "known_block"})

    place = F.row_number().over(Window.partitionBy("source", "block").orderBy("draw", "size")) - 1 + F.col("before")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    placed = (rows.join(known, F.col("source").eqNullSafe(F.col("known_source")) & (F.col("block") == F.col("known_block")))
              .withColumn("place", place).withColumn("rate", rate).withColumn("offset", offset))
    crossed = F.floor(F.expr("rate * (place + 1) + offset")) - F.floor(F.expr("rate * place + offset"))
    return unboxed(placed.withColumn("copies", F.least(crossed, F.ceil("rate")).cast("int")), "size", "source_size", "target", "copies")


def _same(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on a key for which null equals null."""
    right = right.withColumnRenamed(key, "right_key")
    return left.join(right, F.col(key).eqNullSafe(F.col("right_key"))).drop("right_key")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes from each one, by source weights 5, 2, 1."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("words")).checkpoint()
    mixed = mix_sources(sizes, size=F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
