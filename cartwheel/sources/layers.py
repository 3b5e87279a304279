"""Layer storage: day partitions, completion markers, Gold snapshots, marts.

A layer is a Parquet folder partitioned by processing day
(``<root>/batch_date=YYYY-MM-DD``).  A single day is written straight into its
own folder with ``overwrite``, and Spark's committer leaves a ``_SUCCESS``
file only when the write finished.  Several days are written in one job with
dynamic partition overwrite, which replaces only the days present; the job
then writes each day's ``_SUCCESS`` marker itself, after the data.  A day
counts as complete only when its marker exists; a folder left by a failed
write is rebuilt, never skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    """The cluster file system holding ``path`` (HDFS, S3A, local ...), reached
    through the JVM because PySpark has no public file-system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a completion flag)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def day_path(root: str, day: dt.date | str) -> str:
    """The folder of one processing day inside a layer."""
    return f"{root.rstrip('/')}/batch_date={day}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """A day folder or snapshot is complete when its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_layer(df: DataFrame, root: str, day: dt.date | str) -> str:
    """Overwrite one processing-day partition with ``df`` (minus ``batch_date``).

    An empty batch writes nothing, so no empty day appears in the layer.
    """
    body = df.drop("batch_date")
    if body.isEmpty():
        return ""
    path = day_path(root, day)
    body.write.mode("overwrite").parquet(path)
    return path


def write_days(df: DataFrame, root: str) -> None:
    """Write several processing days in one job, replacing only those days.

    Dynamic partition overwrite rewrites the day folders present in ``df``
    and leaves every other day alone.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_date").parquet(root))


def clear_day(rows: DataFrame, root: str, day: dt.date | str) -> None:
    """Replace a day's partition by an empty one of the same columns, without a completion marker."""
    (rows.drop("batch_date").limit(0).write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(day_path(root, day)))


def read_layer(spark: SparkSession, root: str, schema: T.StructType,
               day: dt.date | str | None = None) -> DataFrame:
    """Scan a layer (all days, or one day by partition pruning); one that was never written is empty."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    if day is not None:
        df = df.where(F.col("batch_date") == F.lit(day).cast("date"))
    return df


def write_gold(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Gold snapshot.

    Rebalancing merges small results into one file and leaves large ones, such
    as a row for every product, in several.
    """
    df.hint("rebalance").write.mode("overwrite").parquet(path)


def query_gold(spark: SparkSession, path: str, schema: T.StructType | str, sql: str | None = None) -> DataFrame:
    """Read a Gold snapshot, optionally through SQL that names it ``{t}``.

    A missing snapshot reads as an empty table of ``schema`` instead of an
    error, so a query over it returns no rows.
    """
    if not path_exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    return spark.sql(sql, t=df) if sql else df


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None) -> DataFrame:
    """Expose ``df`` under ``name`` so SQL can refer to it.

    ``kind="view"`` registers a temporary view (recomputed when read);
    ``kind="table"`` fully replaces a Parquet table stored at ``path`` and
    registers it in the session's catalog under ``name``.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.read.schema(df.schema).parquet(path)


def write_once(spark: SparkSession, path: str, build, force: bool = False) -> bool:
    """Run ``build(path)`` unless ``path`` is already complete.

    Returns True when it built.  Completion is the ``_SUCCESS`` marker that
    Spark writes when a write commits, so a half-written folder is rebuilt.
    """
    if not force and is_complete(spark, path):
        return False
    build(path)
    return True
