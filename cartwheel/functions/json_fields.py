"""Reading JSON event text by key presence and JSON type.

Messages are parsed once into Spark's VARIANT type and cast once into a
struct of variants per level (the event, its ``user``, its ``product``).
Unlike ``from_json``, this keeps three cases apart that the event rules
depend on: a key that is absent (a null struct field), a key whose value is
JSON ``null`` (a variant null) and a key with a value of the wrong JSON type
(visible through ``schema_of_variant``).  Keys match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import FLAT_FIELDS

# Top-level, user and product keys of an event, as the producer writes them.
TOP_KEYS = ("event_id", "event_type", "timestamp", "session_id", "device", "platform", "user", "product",
            "quantity", "total_amount")
USER_KEYS = ("user_id", "name", "email", "city", "age")
PRODUCT_KEYS = ("id", "name", "price", "category")
# Variant type names that a JSON integer can take.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def message_text(value: Column) -> Column:
    """The message bytes as UTF-8 text (null stays null)."""
    return value.cast("string")


def parse_message(text: Column) -> Column:
    """The text as a variant; null for null, empty or unparseable text.

    Spark's JSON parser stops after the first complete value.  The text is
    therefore parsed as the first of two array elements, with its own hash as
    the second: anything after the value (``{"a": 1} x``) moves or hides the hash.
    """
    check = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(pair, "$[1]", "bigint") == check) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def _variant_struct(keys) -> str:
    return "struct<" + ", ".join(f"`{k}`: variant" for k in keys) + ">"


def leaf(path: str) -> Column:
    """A flat field's variant from the parsed parts (``user.name`` -> ``user.name``)."""
    return F.col(path) if "." in path else F.col("top")[path]


def event_parts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the parsed parts of the event text in ``text_col``.

    ``event`` (the whole variant), ``top`` (null unless the text is one JSON
    object), ``user`` and ``product`` (null unless objects) and ``kinds`` (the
    JSON type of each flat field).  Each step is its own projection, so every
    part is computed once per row and then only referenced.  Of a repeated key
    the last value counts; this needs a setting, which is turned on for the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    out = df.withColumn("event", parse_message(F.col(text_col)))
    out = out.withColumn("top", F.try_variant_get(F.col("event"), "$", _variant_struct(TOP_KEYS)))
    out = out.withColumn("user", F.try_variant_get(F.col("top.user"), "$", _variant_struct(USER_KEYS))) \
        .withColumn("product", F.try_variant_get(F.col("top.product"), "$", _variant_struct(PRODUCT_KEYS)))
    kinds = F.struct(*[F.schema_of_variant(leaf(path)).alias(name) for name, path, _ in FLAT_FIELDS])
    return out.withColumn("kinds", kinds)


def written_parts(text: Column) -> Column:
    """The parts of a summary line as JSON text, with the keys of objects in their order."""
    return F.from_json(text, "event_type string, user struct<name string>, product struct<name string>, total_amount string")


#: A JSON string, or a number outside of strings.
_STRING_OR_NUMBER = r'("(?:[^"\\]|\\.)*+")|(-?[0-9][0-9.eE+-]*)'


def quoted_numbers(text: Column) -> Column:
    """JSON text with every number as a string of the same characters, as parsers rewrite 1.50 or 1e10."""
    marked = F.regexp_replace(text, _STRING_OR_NUMBER, "$1\u0001$2\u0001")
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def text_value(path: str, kind_of: str) -> Column:
    """A field as text: a JSON string as itself, anything else as its JSON text, numbers as they were written."""
    written, number = written_parts(F.col("text")), written_parts(quoted_numbers(F.col("text")))
    for key in path.split("."):
        written, number = written[key], number[key]
    written = F.when(F.col("kinds")[kind_of].rlike("^(DECIMAL|DOUBLE|FLOAT)"), number).otherwise(written)
    return F.when(F.col("kinds")[kind_of] == "STRING", F.variant_get(leaf(path), "$", "string")).otherwise(F.coalesce(written, F.lit("null")))
