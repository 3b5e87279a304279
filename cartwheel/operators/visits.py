"""Visits of shoppers, cut by inactivity, and the carts they leave behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.rates import pct_times_hundred_first
from cartwheel.schemas import FUNNEL_STAGES

#: Columns that say whether a visit reached a funnel stage, in order.
REACHED = ("viewed", "carted", "checked_out", "paid")


def visits(silver: DataFrame) -> DataFrame:
    """Each shopper's visits: user_id, started_at, ended_at and the stages reached.

    A visit ends when more than 30 minutes pass without an event.  Events within
    the same half hour of the clock always belong together, so they are combined
    first.  Only these half hours, at most 48 a day for any shopper from one task,
    are sent on and put in order, so a very busy account is no more work than
    others.  Rows without a user or time are left out.
    """
    at = F.col("timestamp")
    stage = F.coalesce(*(F.when(F.col("event_type") == name, F.lit(1 << i)) for i, name in enumerate(FUNNEL_STAGES)), F.lit(0))
    # Spark shuffles session windows by their other keys alone, here the user, which the
    # order below needs, too.  One minute is too short to join two half hours.
    halves = (silver.where("user_id is not null and timestamp is not null").withColumn("half", F.window(at, "30 minutes")["start"])
              .groupBy("user_id", F.session_window("half", "1 minute"))
              .agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.bit_or(stage).alias("stages")))
    order = Window.partitionBy("user_id").orderBy("started_at")
    pause = F.expr("interval 30 minutes")
    marked = halves.withColumns({
        "begins": F.coalesce(F.col("started_at") > F.lag("ended_at").over(order) + pause, F.lit(True)),
        "ends": F.coalesce(F.lead("started_at").over(order) > F.col("ended_at") + pause, F.lit(True)),
    })

    def latest(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("started_at"))).over(order)

    # A visit reached a stage if the shopper's latest half hour with that stage isn't before the visit.
    last = marked.withColumns({"begun": latest(F.col("begins"))} | {name: latest(F.getbit("stages", F.lit(i)) == 1) for i, name in enumerate(REACHED)})
    return last.where("ends").select("user_id", F.col("begun").alias("started_at"), "ended_at",
                                     *(F.coalesce(F.col(name) >= F.col("begun"), F.lit(False)).alias(name) for name in REACHED))


def visit_funnel(found: DataFrame) -> DataFrame:
    """How many of the :func:`visits` begun each day reached each funnel stage, in whatever order."""
    counts = found.groupBy(F.col("started_at").cast("date").alias("start_date")).agg(
        F.count("*").alias("visits"), *(F.count_if(name).alias(name) for name in REACHED))
    return counts.withColumn("paid_pct", pct_times_hundred_first(F.col("paid"), F.col("visits")))


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Products that a shopper put in the cart and hasn't paid for since, with the last step taken.

    The latest time in the cart counts, with its largest amount.  One
    aggregation finds the latest event of each kind for a shopper and product.
    """
    def latest(kind: str):
        return F.max(F.when(F.col("event_type") == kind, F.col("timestamp")))

    pairs = silver.where("user_id is not null and product_id is not null and timestamp is not null").groupBy("user_id", "product_id").agg(
        F.max(F.when(F.col("event_type") == "add_to_cart", F.struct("timestamp", "total_amount"))).alias("cart"),
        latest("checkout").alias("checkout"), latest("payment_success").alias("paid"), latest("payment_failed").alias("failed"))
    carted = F.col("cart.timestamp")
    step = F.when(F.col("failed") >= carted, "payment_failed").when(F.col("checkout") >= carted, "checkout").otherwise("add_to_cart")
    return pairs.where(carted.isNotNull() & ~F.coalesce(F.col("paid") >= carted, F.lit(False))).select(
        "user_id", "product_id", carted.alias("carted_at"), F.col("cart.total_amount").alias("amount"), step.alias("last_step"))


VISIT_FUNNEL_SQL = """
with e as (select user_id, event_type, "timestamp" as t, lag("timestamp") over (partition by user_id order by "timestamp") as p
           from silver_events where user_id is not null and "timestamp" is not null),
n as (select *, sum(case when p is null or t - p > interval 30 minutes then 1 else 0 end) over (partition by user_id order by t, p nulls first rows unbounded preceding) as v from e),
s as (select user_id, v, min(t)::date as start_date, bool_or(event_type = 'page_view') as viewed, bool_or(event_type = 'add_to_cart') as carted,
             bool_or(event_type = 'checkout') as checked_out, bool_or(event_type = 'payment_success') as paid from n group by user_id, v)
select start_date, count(*)::bigint as visits, (count(*) filter (where viewed))::bigint as viewed, (count(*) filter (where carted))::bigint as carted,
       (count(*) filter (where checked_out))::bigint as checked_out, (count(*) filter (where paid))::bigint as paid,
       round((count(*) filter (where paid)) * 100.0::double / count(*), 1) as paid_pct
from s group by start_date
"""

ABANDONED_CARTS_SQL = """
with e as (select user_id, product_id, event_type, "timestamp" as t, total_amount from silver_events
           where user_id is not null and product_id is not null and "timestamp" is not null),
c as (select user_id, product_id, max(t) as carted_at from e where event_type = 'add_to_cart' group by all),
a as (select c.*, max(e.total_amount) as amount from c join e on e.user_id = c.user_id and e.product_id = c.product_id and e.t = c.carted_at
      and e.event_type = 'add_to_cart' group by all),
l as (select a.*, exists (select 1 from e where e.user_id = a.user_id and e.product_id = a.product_id and t >= carted_at and event_type = 'payment_success') as paid,
             exists (select 1 from e where e.user_id = a.user_id and e.product_id = a.product_id and t >= carted_at and event_type = 'payment_failed') as failed,
             exists (select 1 from e where e.user_id = a.user_id and e.product_id = a.product_id and t >= carted_at and event_type = 'checkout') as checkout from a)
select user_id, product_id, carted_at, amount, case when failed then 'payment_failed' when checkout then 'checkout' else 'add_to_cart' end as last_step
from l where not paid
"""
