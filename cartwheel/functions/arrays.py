"""Array helpers that stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ABSENT = ""


def present(*items: Column) -> Column:
    """The non-null string ``items``, in order, as an array.

    Equivalent to ``array_compact(array(...))`` for values that are never
    empty strings, but built from ``array`` and ``array_remove``, which Spark
    compiles into generated code; ``array_compact`` is a higher-order
    function and would push the whole projection out of code generation.
    """
    return F.array_remove(F.array(*[F.coalesce(i, F.lit(_ABSENT)) for i in items]), _ABSENT)
