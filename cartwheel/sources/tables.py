"""Stored input tables, read with their declared schemas.

A table lives at ``<root>/<name>.parquet``: a single file or a folder of
files, optionally partitioned into ``batch_date=YYYY-MM-DD`` sub-folders.
Reads never infer a schema and never name columns they do not need, so
Spark prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Where the stored table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read the stored table ``name`` as a file stream with its declared schema.

    A file stream watches a folder.  When the table is a folder it is
    watched directly; when it is a single file, its parent folder is watched
    with a file-name filter that admits only that file.
    """
    from cartwheel.sources.layers import is_directory
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
