"""Data that changes: the keys and JSON types that messages carry, and how numbers are distributed from day to day."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.json_fields import event_parts, message_text
from cartwheel.schemas import FLAT_FIELDS

#: The paths that flattening into Bronze reads.
KNOWN_PATHS = ("user", "product", *(path for _, path, _ in FLAT_FIELDS))


def json_type(value) -> str:
    """The JSON type of a decoded value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {str: "string", dict: "object", list: "array"}.get(type(value), "number")


def field_types(event: dict) -> set[tuple[str, str]]:
    """(path, JSON type) of every key of an object, at any depth; arrays aren't entered."""
    found, waiting = set(), [("", event)]
    while waiting:
        prefix, node = waiting.pop()
        for key, value in node.items():
            found.add((prefix + key, json_type(value)))
            if isinstance(value, dict):
                waiting.append((f"{prefix}{key}.", value))
    return found


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(*field, *row[1:]) for row in batch.itertuples(index=False) for field in field_types(json.loads(row[0]))]
        yield pd.DataFrame(rows, columns=["path", "json_type", "messages", "first_seen", "last_seen"])


def message_fields(messages: DataFrame) -> DataFrame:
    """Count the messages that hold each key with each JSON type, and when they came.

    Messages that aren't one JSON object are left out.  Messages of the same
    shape (equal keys and types) are counted together first, and one of each
    shape is looked into.
    """
    parsed = event_parts(messages.select("timestamp", message_text(F.col("value")).alias("text"))).where("top is not null")
    shapes = parsed.select("timestamp", F.schema_of_variant("event").alias("shape"), "event").groupBy("shape").agg(
        F.to_json(F.any_value("event")).alias("sample"), F.count("*").alias("messages"),
        F.unix_micros(F.min("timestamp")).alias("first_seen"), F.unix_micros(F.max("timestamp")).alias("last_seen"))
    fields = shapes.drop("shape").mapInPandas(
        _walk, "path string, json_type string, messages bigint, first_seen bigint, last_seen bigint")
    return fields.groupBy("path", "json_type").agg(
        F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first_seen")).alias("first_seen"), F.timestamp_micros(F.max("last_seen")).alias("last_seen"),
    ).withColumn("in_bronze", F.col("path").isin(*KNOWN_PATHS))


NUMBER_COLUMNS = ("user_age", "product_price", "quantity", "total_amount")
#: Values of one block; running shares are summed within blocks and over them.
BLOCK_VALUES = 65_536


def column_drift(bronze: DataFrame) -> DataFrame:
    """Compare each number column with the processing day before.

    ``distance`` is the largest difference between the two days' shares of rows
    up to any value, null being the smallest.  A column has ``drifted`` when the
    distance is over 0.1 and more than chance explains for days of that size.

    Each day is first reduced to a count for each value.  The running shares are
    taken in two steps, within blocks of neighbouring values and over the
    blocks, so a column with very many values isn't one task's work.
    """
    order = Window.orderBy("batch_date")  # one small row a day
    days = bronze.groupBy("batch_date").agg(F.count("*").alias("records")).select(
        "batch_date", "records", F.lag("batch_date").over(order).alias("previous_date"), F.lag("records").over(order).alias("previous_records"),
        F.lead("batch_date").over(order).alias("next_date"))
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in NUMBER_COLUMNS]))
    counts = bronze.select("batch_date", values.alias("v")).groupBy("batch_date", "v.column_name", "v.value").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("bigint")
    both = F.explode(F.array(F.struct(F.col("batch_date").alias("day"), F.col("n").alias("now"), none.alias("before")),
                             F.struct(F.col("next_date").alias("day"), none.alias("now"), F.col("n").alias("before"))))
    steps = (counts.join(days.select("batch_date", "next_date"), "batch_date").select("column_name", "value", both.alias("b")).select("b.*", "column_name", "value")
             .where("day is not null").groupBy("day", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
             .withColumn("block", F.floor(F.col("value") / BLOCK_VALUES)))
    earlier = Window.partitionBy("day", "column_name").orderBy(F.col("block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("day", "column_name", "block").agg(F.sum("now").alias("now"), F.sum("before").alias("before")).select(
        F.col("day").alias("d"), F.col("column_name").alias("c"), F.col("block").alias("b"),
        *(F.coalesce(F.sum(name).over(earlier), none).alias(f"{name}_below") for name in ("now", "before")))
    within = Window.partitionBy("day", "column_name", "block").orderBy("value")
    sums = steps.join(blocks, (F.col("day") == F.col("d")) & (F.col("column_name") == F.col("c")) & F.col("block").eqNullSafe(F.col("b")))
    sums = sums.select(F.col("day").alias("batch_date"), "column_name", *((F.sum(n).over(within) + F.col(f"{n}_below")).alias(n) for n in ("now", "before")))
    apart = F.max(F.abs(F.col("now") / F.col("records") - F.col("before") / F.col("previous_records")))
    found = (sums.join(days.where("previous_date is not null"), "batch_date")
             .groupBy("batch_date", "column_name", "previous_date", "records", "previous_records").agg(apart.alias("distance")))
    chance = 1.63 * F.sqrt(1 / F.col("records") + 1 / F.col("previous_records"))
    return found.withColumn("drifted", (F.col("distance") > 0.1) & (F.col("distance") > chance))


COLUMN_DRIFT_SQL = """
with d as (select batch_date, count(*) as records, lag(batch_date) over (order by batch_date) as previous_date,
                  lag(count(*)) over (order by batch_date) as previous_records from bronze_events group by batch_date),
v as (select batch_date, unnest([{'c': 'user_age', 'v': user_age}, {'c': 'product_price', 'v': product_price},
                                 {'c': 'quantity', 'v': quantity}, {'c': 'total_amount', 'v': total_amount}], recursive := true) from bronze_events),
b as (select d.batch_date, v.c, v.v, (v.batch_date = d.batch_date)::int as now from d join v on v.batch_date in (d.batch_date, d.previous_date)
      where d.previous_date is not null),
s as (select batch_date, c, sum(sum(now)) over w as now, sum(sum(1 - now)) over w as before from b group by batch_date, c, v
      window w as (partition by batch_date, c order by v nulls first)),
m as (select d.batch_date, c as column_name, previous_date, records, previous_records, max(abs(now / records - before / previous_records)) as distance
      from s join d on s.batch_date = d.batch_date group by all)
select *, distance > 0.1 and distance > 1.63 * sqrt(1 / records + 1 / previous_records) as drifted from m
"""
