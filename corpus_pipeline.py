"""A training corpus from raw documents, in stages that each write Parquet.

Every stage takes (spark, docs, root) and returns the documents that it keeps,
with the columns of ``docs`` and their values as they were; the last one adds
their place in the shards.  An empty table passes through all stages.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.columns import boxed
from cartwheel.llm.decontamination import find_contamination
from cartwheel.llm.jaccard_join import drop_near_duplicates
from cartwheel.llm.language_id import in_known_language
from cartwheel.llm.mixing import mix_sources, word_count
from cartwheel.llm.sharding import assign_shards
from cartwheel.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those in no language that the labelled documents teach.

    Null and empty texts have no letters.  Equal rows are judged alike.  If no
    document has a language, nothing is taught and nothing stays.
    """
    return in_known_language(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of equal rows one stays, and a text of its own stays whatever its id.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Documents are told apart by their text, so one without an id goes like any
    other, and a clean one stays even if it shares its id with one that goes.
    Null texts stay.
    """
    digest = F.sha2("text", 256)
    leaks = find_contamination(docs.select(digest.alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("digest")).distinct()
    return boxed(docs, digest=digest).join(leaks, "digest", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its weight.

    A null source is a source of its own.  Texts without words weigh nothing:
    they are taken as often as others of their source, and not at all where the
    whole source has no words.
    """
    rows = boxed(docs, doc_id=F.col("doc_id"), source=F.col("source"), words=word_count(F.col("text")))
    mixed = mix_sources(rows, size=F.col("words")).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document a shard and its place there, in columns ``shard`` and ``slot``.

    Equal rows, which the mix may have made, take places of their own.
    """
    return assign_shards(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``root``.

    Each stage writes to a new folder in the shared one, and the next reads it.
    What a stage wrote is removed when the next one has finished.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/corpus-{uuid4().hex[:12]}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        if k:
            files.delete(folder.suffix(f"/{k - 1}"), True)
    return docs
