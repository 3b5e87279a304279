"""A sales table per event day and category that stays current while the topic stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.timefmt import parse_event_time
from cartwheel.operators.ingest import flatten_events, parse_messages, split_routes
from cartwheel.schemas import PAID
from cartwheel.streaming.totals import add_changes, read_totals

FIRST = ("key string, source_partition int, source_offset bigint, paid boolean, date date, product_category string, amount bigint, "
         "arrived bigint, since bigint")
TOTALS = "date date, product_category string, total_orders bigint, total_revenue bigint"


def new_first_copies(stream: DataFrame) -> DataFrame:
    """The messages that became the first copy of their event in this micro-batch.

    Of the valid messages with one event id, the one with the smallest partition
    and offset counts, whichever comes first.  Messages without an id all count.
    ``since`` is null for a new event, else the time from which copies of it are
    known: this copy takes the place of an earlier one.  New events that aren't
    orders change no sales and are left out.
    """
    valid, _ = split_routes(parse_messages(stream, rule="bronze"))
    own = F.concat_ws("/", F.lit("message"), "source_partition", "source_offset")
    now = F.unix_millis(F.current_timestamp())  # the micro-batch's time, also when it runs again
    copies = flatten_events(valid).select(
        F.coalesce(F.concat(F.lit("event/"), "event_id"), own).alias("key"),
        F.struct("source_partition", "source_offset", F.coalesce(F.col("event_type") == PAID, F.lit(False)).alias("paid"),
                 parse_event_time(F.col("timestamp")).cast("date").alias("date"), "product_category",
                 F.coalesce("total_amount", F.lit(0)).alias("amount"), now.alias("arrived")).alias("copy"))
    events = copies.groupBy("key").agg(F.min("copy").alias("first"), F.min("copy.arrived").alias("since"), F.max("copy.arrived").alias("until"))
    known = (F.col("since") != now) | (F.col("until") != now)  # both, as a clock may be set back
    firsts = events.select("key", "first.*", F.when(known, F.col("since")).alias("since"))
    return firsts.where((F.col("arrived") == now) & (F.col("paid") | F.col("since").isNotNull()))


def sales_changes(firsts: DataFrame, batch: int) -> DataFrame:
    """Orders and revenue to add for a micro-batch's first copies, and to take back for those they replace.

    ``firsts`` holds the first copies of all micro-batches by ``load``.
    """
    new = firsts.where(F.col("load") == batch)
    changes = new.withColumn("sign", F.lit(1))
    since = new.agg(F.min("since")).first()[0]
    if since is not None:
        earlier = firsts.where((F.col("load") < batch) & (F.col("arrived") >= since))
        replaced = earlier.join(new.where("since is not null").select("key"), "key", "left_semi").groupBy("key").agg(
            F.min(F.struct(*[name for name in earlier.columns if name != "key"])).alias("first"))
        changes = changes.unionByName(replaced.select("key", "first.*", F.lit(-1).alias("sign")))
    return changes.where("paid").select("date", "product_category", F.col("sign").cast("bigint").alias("total_orders"),
                                        (F.col("sign") * F.col("amount")).alias("total_revenue"))


def read_live_sales(spark: SparkSession, path: str) -> DataFrame:
    """The newest state of the table: days and categories with at least one order."""
    return read_totals(spark, path, TOTALS).where("total_orders > 0")


def start_live_sales(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                     interval: str = "10 seconds") -> list[StreamingQuery]:
    """Keep the sales table at ``path`` current.

    The stream's state holds the first copy of each event.  Those that are new
    are stored by micro-batch under ``firsts``, where a later batch finds the
    orders that it has to take back.
    """
    def write(new: DataFrame, batch: int) -> None:
        new.write.mode("overwrite").parquet(f"{path}/firsts/load={batch}")
        firsts = new.sparkSession.read.schema(f"{FIRST}, load bigint").parquet(f"{path}/firsts")
        add_changes(sales_changes(firsts, batch), path, batch, ["date", "product_category"], TOTALS)

    writer = new_first_copies(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return [writer.start()]


def _duck_live_sales() -> str:
    from cartwheel.functions.timefmt import EVENT_TIME_PATTERN
    from cartwheel.operators.ingest import DUCK_PARSED_MESSAGES, duck_errors
    pattern = EVENT_TIME_PATTERN.replace("'", "''")
    return DUCK_PARSED_MESSAGES + f""", v as (
  select "partition", "offset", json_extract_string(t, '$.event_id') as id, json_extract_string(t, '$.event_type') as kind,
         json_extract_string(t, '$.timestamp') as written, json_extract_string(t, '$.product.category') as product_category,
         coalesce(try_cast(json_extract_string(t, '$.total_amount') as bigint), 0) as amount
  from p where len({duck_errors('bronze')}) = 0),
f as (select *, row_number() over (partition by id order by "partition", "offset") as copy from v)
select case when regexp_matches(written, '{pattern}') then try_cast(regexp_extract(written, '{pattern}', 1) || ' ' || regexp_extract(written, '{pattern}', 2) as timestamp)::date end as "date",
       product_category, count(*)::bigint as total_orders, sum(amount)::bigint as total_revenue
from f where kind = 'payment_success' and (id is null or copy = 1) group by all
"""


STREAM_LIVE_SALES_SQL = _duck_live_sales()
