"""Adding columns to a table whose own column names may clash with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def boxed(docs: DataFrame, **more: Column) -> DataFrame:
    """Each row as one struct column ``row``, beside the columns in ``more``."""
    return docs.select(F.struct("*").alias("row"), *(column.alias(name) for name, column in more.items()))


def unboxed(df: DataFrame, *added: str) -> DataFrame:
    """The columns of ``row`` and the ``added`` ones, which replace columns of the same name."""
    taken = {name.lower() for name in added}
    own = [F.col("row").getField(name).alias(name) for name in df.schema["row"].dataType.names if name.lower() not in taken]
    return df.select(*own, *added)
