"""What shoppers do over time: their way to a purchase, their return, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.rates import pct_times_hundred_first
from cartwheel.schemas import FUNNEL_STAGES, PAID

STAGE_TIMES = ("viewed_at", "carted_at", "checked_out_at", "paid_at")
#: Parts into which each shopper's events are split, so that a very active account isn't one task's work.
SLOTS = 8
#: Products of one buyer that are paired in one piece; a buyer of more has them split into blocks of about this many.
PAIRED_AT_ONCE = 256


def shopper_journeys(silver: DataFrame) -> DataFrame:
    """When each shopper first reached each funnel stage, in order.

    A stage counts from the first event of its type that isn't before the
    stage ahead of it; without one, it and all later stages are null.  Rows
    without a user or time are left out, and a shopper who reached no stage
    keeps a row.
    """
    events = silver.where("user_id is not null and timestamp is not null").select("user_id", "event_type", "timestamp")
    first = F.min(F.when(F.col("event_type") == FUNNEL_STAGES[0], F.col("timestamp")))
    journeys = events.groupBy("user_id").agg(first.alias(STAGE_TIMES[0]))
    for stage, before, reached in zip(FUNNEL_STAGES[1:], STAGE_TIMES, STAGE_TIMES[1:]):
        waiting = (journeys.where(F.col(before).isNotNull())
                   .select("user_id", F.col(before).alias("since"), F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot")))
        later = (events.where(F.col("event_type") == stage)
                 .withColumn("slot", F.pmod(F.xxhash64("timestamp"), F.lit(SLOTS)).cast("int"))
                 .join(waiting, ["user_id", "slot"]).where("timestamp >= since")
                 .groupBy("user_id").agg(F.min("timestamp").alias(reached)))
        journeys = journeys.join(later, "user_id", "left")
    last = F.coalesce(*[F.when(F.col(at).isNotNull(), F.lit(stage)) for stage, at in reversed(list(zip(FUNNEL_STAGES, STAGE_TIMES)))])
    return journeys.select("user_id", *STAGE_TIMES, last.alias("last_stage"))


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Share of each week's new shoppers who come back in every later week.

    A shopper belongs to the week (from Monday) of their first event.  Every
    cohort has a row for each week up to the latest one in the data, also when
    nobody came back.
    """
    week = F.date_trunc("week", F.col("date")).cast("date")
    shoppers = (silver.where("user_id is not null and date is not null")
                .groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
                .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    active = shoppers.groupBy("cohort_week", "week").agg(F.count("*").alias("active_users"))
    # from here on, one small row for each pair of weeks
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"))
    latest = active.agg(F.max("week").alias("latest"))
    grid = cohorts.join(latest, F.col("cohort_week") <= F.col("latest")).select(
        "cohort_week", "cohort_users", F.explode(F.expr("sequence(0, cast(datediff(latest, cohort_week) div 7 as int))")).alias("weeks_later"))
    back = active.select("cohort_week", F.expr("cast(datediff(week, cohort_week) div 7 as int)").alias("weeks_later"), "active_users")
    found = F.coalesce("active_users", F.lit(0))
    return grid.join(back, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_users", found.alias("active_users"),
        pct_times_hundred_first(found, F.col("cohort_users")).alias("retention_pct"))


def related_products(silver: DataFrame, most: int = 10, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """The ``most`` products that a product's buyers also bought, by common buyers.

    Repeated purchases count once, so a buyer adds at most one pair of products
    for every two in the catalogue, however many events they have.  Someone who
    bought more than ``at_once`` products, such as a reseller's account, has
    them dealt to blocks, and every two blocks are paired on their own, so that
    no task holds all pairs of one buyer.  Ties go to the smaller product id.
    """
    bought = (silver.where((F.col("event_type") == PAID) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
              .select("user_id", "product_id").distinct())
    heavy = (bought.groupBy("user_id").agg(F.count("*").alias("products")).where(F.col("products") > at_once)
             .select("user_id", F.ceil(F.col("products") / at_once).cast("int").alias("blocks")))
    dealt = (bought.join(heavy, "user_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")))
    # products of a block meet those of the same and of every later block
    low = dealt.select("user_id", F.col("product_id").alias("x"), F.col("block").alias("low"),
                       F.explode(F.expr("sequence(block, blocks - 1)")).alias("high"))
    high = dealt.select("user_id", F.col("product_id").alias("y"), F.explode(F.expr("sequence(0, block)")).alias("low"),
                        F.col("block").alias("high"))
    pairs = (low.join(high, ["user_id", "low", "high"]).where("low < high or x < y")
             .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("common_buyers")))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id")))
    sides = pairs.select(F.inline(both), "common_buyers")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "related_product_id"))
    return (sides.withColumn("position", place).where(F.col("position") <= most)
            .select("product_id", "position", "related_product_id", "common_buyers"))


SHOPPER_JOURNEYS_SQL = """
with e as (select user_id, event_type, "timestamp" as t from silver_events where user_id is not null and "timestamp" is not null),
v as (select user_id, min(t) filter (where event_type = 'page_view') as viewed_at from e group by user_id),
c as (select v.user_id, min(t) as carted_at from v join e on e.user_id = v.user_id
      where event_type = 'add_to_cart' and t >= viewed_at group by v.user_id),
o as (select c.user_id, min(t) as checked_out_at from c join e on e.user_id = c.user_id
      where event_type = 'checkout' and t >= carted_at group by c.user_id),
p as (select o.user_id, min(t) as paid_at from o join e on e.user_id = o.user_id
      where event_type = 'payment_success' and t >= checked_out_at group by o.user_id)
select user_id, viewed_at, carted_at, checked_out_at, paid_at,
       case when paid_at is not null then 'payment_success' when checked_out_at is not null then 'checkout'
            when carted_at is not null then 'add_to_cart' when viewed_at is not null then 'page_view' end as last_stage
from v left join c using (user_id) left join o using (user_id) left join p using (user_id)
"""

COHORT_RETENTION_SQL = """
with e as (select distinct user_id, date_trunc('week', "date")::date as week from silver_events
           where user_id is not null and "date" is not null),
f as (select user_id, min(week) as cohort_week from e group by user_id),
s as (select cohort_week, count(*) as cohort_users from f group by cohort_week),
g as (select cohort_week, cohort_users, unnest(range(0, (date_diff('day', cohort_week, (select max(week) from e)) // 7) + 1)) as weeks_later from s),
a as (select cohort_week, date_diff('day', cohort_week, week) // 7 as weeks_later, count(*) as n from e join f using (user_id) group by all)
select cohort_week, weeks_later::int as weeks_later, cohort_users, coalesce(n, 0)::bigint as active_users,
       round(coalesce(n, 0) * 100.0::double / cohort_users, 1) as retention_pct
from g left join a using (cohort_week, weeks_later)
"""

RELATED_PRODUCTS_SQL = """
with b as (select distinct user_id, product_id from silver_events
           where event_type = 'payment_success' and user_id is not null and product_id is not null),
p as (select x.product_id, y.product_id as related_product_id, count(*) as common_buyers
      from b x join b y on x.user_id = y.user_id and x.product_id <> y.product_id group by all)
select product_id, position::int as position, related_product_id, common_buyers
from (select *, row_number() over (partition by product_id order by common_buyers desc, related_product_id) as position from p)
where position <= 10
"""
