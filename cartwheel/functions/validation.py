"""Validation rules that decide whether a topic message is dead-lettered.

Two rule sets exist.  ``event_errors`` is the consumer's rule: the keys that
every downstream reader needs.  ``bronze_errors`` adds what flattening into
Bronze needs: every flat field present and of the right JSON type.  Both
return an ``array<string>`` that is empty, never null, for a valid message.

Both read the parts of a parsed message (see
:func:`cartwheel.functions.json_fields.event_parts`): ``top`` (the top-level
keys as variants, null when the text is not one JSON object), ``user`` and
``product`` (their keys, null when the value is not an object) and ``kinds``
(the JSON type name of every flat field, null when absent).
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.arrays import present
from cartwheel.functions.json_fields import INTEGER_KINDS, leaf
from cartwheel.schemas import FLAT_FIELDS

MALFORMED = "malformed_json"
SCHEMA_MISMATCH = "schema_mismatch"

# Top-level keys every event must carry, in the order their codes are reported.
REQUIRED_KEYS = ("event_type", "user", "product", "total_amount")
# Nested keys every event must carry: (parent, key).
REQUIRED_NESTED = (("user", "name"), ("product", "name"))
# Further keys that flattening into Bronze needs, in reporting order.
BRONZE_KEYS = ("event_id", "timestamp", "session_id", "device", "platform",
               "user.user_id", "user.email", "user.city", "user.age",
               "product.id", "product.price", "product.category")


def _missing(path: str) -> Column:
    return F.lit(f"missing_field:{path}")


def _event_codes() -> list[Column]:
    top = F.col("top")
    codes = [F.when(top[k].isNull(), _missing(k)) for k in REQUIRED_KEYS]
    codes += [F.when(top[parent].isNotNull() & leaf(f"{parent}.{key}").isNull(), _missing(f"{parent}.{key}"))
              for parent, key in REQUIRED_NESTED]
    return codes


def _bronze_codes() -> list[Column]:
    codes = []
    for path in BRONZE_KEYS:
        absent = leaf(path).isNull()
        if "." in path:
            absent = F.col(path.split(".")[0]).isNotNull() & absent
        codes.append(F.when(absent, _missing(path)))
    kinds = F.col("kinds")
    wrong = [kinds[name].isNotNull() & (kinds[name] != "VOID")
             & ~kinds[name].isin(*(INTEGER_KINDS if k == "integer" else ("STRING",)))
             for name, _, k in FLAT_FIELDS]
    mismatch = wrong[0]
    for w in wrong[1:]:
        mismatch = mismatch | w
    codes.append(F.when(mismatch, F.lit(SCHEMA_MISMATCH)))
    return codes


def _codes(parts: list[Column]) -> Column:
    return F.when(F.col("top").isNotNull(), present(*parts)) \
        .otherwise(F.array(F.lit(MALFORMED)))


def _once_per_context(build):
    """Build a constant rule expression once per Spark context.

    A rule expression is the same for every batch; constructing it costs a
    few hundred calls into the JVM, so it is built once and reused by every
    DataFrame of the same context.
    """
    cache: dict = {}

    @functools.wraps(build)
    def get() -> Column:
        key = id(SparkContext.getOrCreate())
        if key not in cache:
            cache.clear()
            cache[key] = build()
        return cache[key]
    return get


@_once_per_context
def event_errors() -> Column:
    """Error codes of the consumer's rule.

    ``[malformed_json]`` for null, empty, unparseable or non-object text;
    otherwise ``missing_field:<key>`` for each absent required key, then for
    ``user.name`` / ``product.name`` when the parent is present but is not an
    object holding that key.  A key present with a null value is present.
    """
    return _codes(_event_codes())


@_once_per_context
def bronze_errors() -> Column:
    """Error codes of the Bronze rule: the consumer's codes, then the other
    absent flat fields (nested ones only under an object parent), then one
    ``schema_mismatch`` when any present non-null field has the wrong JSON type."""
    return _codes(_event_codes() + _bronze_codes())


@_once_per_context
def bronze_extra_errors() -> Column:
    """Only the codes that the Bronze rule adds to the consumer's codes
    (empty for text that is not one JSON object).

    This expression is large; measured on 460k messages, evaluating it
    outside generated code (``array_compact`` keeps its projection
    interpreted) was about twice as fast as compiling it into the stage.
    """
    return F.when(F.col("top").isNotNull(), F.array_compact(F.array(*_bronze_codes()))) \
        .otherwise(F.array().cast("array<string>"))
