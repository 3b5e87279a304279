"""Gold snapshots, daily marts and dashboard KPIs over Silver events.

Every aggregate is one ``groupBy().agg()`` with conditional aggregates
(``count_if``, ``sum(when(...))``), so Spark reads the input once, combines
partial results before the shuffle, and a hot product or city costs one
partial row per task instead of its share of all rows.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view
named ``silver_events``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.rates import pct_half_even, pct_half_up, pct_times_hundred_first
from cartwheel.schemas import FUNNEL_STAGES, PAID


def is_paid() -> Column:
    """True for a successful payment."""
    return F.col("event_type") == F.lit(PAID)


def paid_amount() -> Column:
    """``total_amount`` of a successful payment, else 0."""
    return F.when(is_paid(), F.col("total_amount")).otherwise(F.lit(0).cast("bigint"))


def filter_event_type(df: DataFrame, kind: str) -> DataFrame:
    """Rows of one event type (compared exactly); pushed down to the scan."""
    return df.where(F.col("event_type") == F.lit(kind))


def of_type(kind: str) -> Column:
    """Number of rows of one event type (compared exactly)."""
    return F.count_if(F.col("event_type") == F.lit(kind))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark runs it as a per-task top-k
    followed by one small merge, never a full sort."""
    return df.orderBy(*order).limit(k)


def revenue_by_category(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Revenue, orders and average order value of successful payments per category.

    ``ordered=False`` skips the final sort (for callers that only total it)."""
    out = (silver.where(is_paid() & F.col("product_category").isNotNull())
           .groupBy("product_category")
           .agg(F.sum("total_amount").alias("total_revenue"),
                F.count("event_id").alias("total_orders")))
    out = out.withColumn("avg_order_value",
                         F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders")))
    return out.orderBy(F.desc("total_revenue"), F.asc("product_category")) if ordered else out


REVENUE_BY_CATEGORY_SQL = """
select product_category, sum(total_amount)::bigint as total_revenue,
       count(event_id)::bigint as total_orders,
       sum(total_amount)::double / nullif(count(event_id), 0) as avg_order_value
from silver_events
where event_type = 'payment_success' and product_category is not null
group by product_category
order by total_revenue desc, product_category
"""


def conversion_funnel(silver: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Always one row per stage: event count and rate against the first stage
    (one decimal, half to even; null when the first stage has no events)."""
    return funnel_from_counts(silver.agg(*[of_type(s).alias(s) for s in stages]), stages)


def funnel_from_counts(counts: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Funnel rows from one row holding a count column per stage (a missing
    count is 0): stage, count and rate against the first stage."""
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("bigint")
                              .alias("count")) for s in stages])
    first = F.coalesce(F.col(stages[0]), F.lit(0))
    out = counts.select(first.alias("_first"), F.inline(rows))
    return out.select("stage", "count",
                      pct_half_even(F.col("count"), F.col("_first")).alias("conversion_rate_pct"))


CONVERSION_FUNNEL_SQL = """
with c as (
  select count(*) filter (where event_type = 'page_view') as pv,
         count(*) filter (where event_type = 'add_to_cart') as ac,
         count(*) filter (where event_type = 'checkout') as co,
         count(*) filter (where event_type = 'payment_success') as ps
  from silver_events),
s as (
  select 1 as i, 'page_view' as stage, pv as n, pv from c union all
  select 2, 'add_to_cart', ac, pv from c union all
  select 3, 'checkout', co, pv from c union all
  select 4, 'payment_success', ps, pv from c)
select stage, n::bigint as count,
       case when pv = 0 then null else round_even(n::double / pv * 100, 1) end as conversion_rate_pct
from s order by i
"""


def top_products(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest payment revenue, with units sold."""
    keys = ["product_id", "product_name", "product_category"]
    grouped = (silver.where(is_paid() & F.col("product_id").isNotNull()
                            & F.col("product_name").isNotNull()
                            & F.col("product_category").isNotNull())
               .groupBy(*keys)
               .agg(F.sum("total_amount").alias("total_revenue"),
                    F.sum("quantity").alias("units_sold")))
    return top_k(grouped, k, F.desc("total_revenue"), *[F.asc(c) for c in keys])


TOP_PRODUCTS_SQL = """
select product_id, product_name, product_category,
       sum(total_amount)::bigint as total_revenue, sum(quantity)::bigint as units_sold
from silver_events
where event_type = 'payment_success' and product_id is not null
  and product_name is not null and product_category is not null
group by all
order by total_revenue desc, product_id, product_name, product_category
limit 5
"""


def hourly_activity(silver: DataFrame) -> DataFrame:
    """Events per hour of day, pooled over all dates; empty hours are absent."""
    return (silver.where(F.col("hour").isNotNull()).groupBy("hour")
            .agg(F.count("event_id").alias("total_events")).orderBy("hour"))


HOURLY_ACTIVITY_SQL = """
select hour::int as hour, count(event_id)::bigint as total_events
from silver_events where hour is not null group by hour order by hour
"""


def city_stats(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest payment revenue, with event and exact
    distinct-user counts.  Cities are compared as stored; null is a group."""
    grouped = silver.groupBy("user_city").agg(
        F.count("event_id").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum(paid_amount()).alias("total_revenue"))
    return top_k(grouped, k, F.desc("total_revenue"), F.asc_nulls_first("user_city"))


CITY_STATS_SQL = """
select user_city, count(event_id)::bigint as total_events,
       count(distinct user_id)::bigint as unique_users,
       sum(case when event_type = 'payment_success' then total_amount else 0 end)::bigint as total_revenue
from silver_events group by user_city
order by total_revenue desc, user_city asc nulls first
limit 5
"""


def approx_city_unique_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city: exact event count and a HyperLogLog++ estimate of distinct users.

    The sketch has a fixed size per group, so the cost does not grow with the
    number of users; ``rsd`` is its relative standard deviation.
    """
    return silver.groupBy("user_city").agg(
        F.count("event_id").alias("total_events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("unique_users_estimate"))


def product_performance(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Views, carts, purchases, revenue and cart conversion per product name
    and category (not id); conversion is 0 without views."""
    out = silver.groupBy("product_name", "product_category").agg(
        of_type("page_view").alias("views"), of_type("add_to_cart").alias("add_to_carts"),
        of_type(PAID).alias("purchases"), F.sum(paid_amount()).alias("revenue"))
    out = out.withColumn("cart_conversion_pct",
                         pct_half_up(F.col("add_to_carts"), F.col("views"), when_zero=0.0))
    return out.orderBy(F.desc("revenue"), F.asc("product_name"), F.asc("product_category")) if ordered else out


PRODUCT_PERFORMANCE_SQL = """
select product_name, product_category,
       count(*) filter (where event_type = 'page_view')::bigint as views,
       count(*) filter (where event_type = 'add_to_cart')::bigint as add_to_carts,
       count(*) filter (where event_type = 'payment_success')::bigint as purchases,
       sum(case when event_type = 'payment_success' then total_amount else 0 end)::bigint as revenue,
       case when count(*) filter (where event_type = 'page_view') = 0 then 0.0
            else round((count(*) filter (where event_type = 'add_to_cart'))::double
                       / (count(*) filter (where event_type = 'page_view')) * 100, 1) end
         as cart_conversion_pct
from silver_events group by product_name, product_category
order by revenue desc, product_name nulls first, product_category nulls first
"""


def device_analysis(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Event count and payment revenue per (device, platform)."""
    out = silver.groupBy("device", "platform").agg(
        F.count("event_id").alias("total_events"), F.sum(paid_amount()).alias("revenue"))
    return out.orderBy(F.desc("total_events"), F.asc("device"), F.asc("platform")) if ordered else out


DEVICE_ANALYSIS_SQL = """
select device, platform, count(event_id)::bigint as total_events,
       sum(case when event_type = 'payment_success' then total_amount else 0 end)::bigint as revenue
from silver_events group by device, platform
order by total_events desc, device nulls first, platform nulls first
"""


def daily_revenue(silver: DataFrame, date_col: str = "date", ordered: bool = True) -> DataFrame:
    """Daily sales mart: successful payments per event date, category and product name.

    ``date_col`` may name ``batch_date`` to group by processing day instead.
    """
    out = (silver.where(is_paid())
           .groupBy(F.col(date_col).alias("date"), "product_category", "product_name")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum("total_amount").alias("total_revenue"),
                F.sum("quantity").alias("total_units_sold")))
    out = out.select("date", "product_category", "product_name", "total_orders", "total_revenue",
                     F.try_divide(F.col("total_revenue").cast("double"),
                                  F.col("total_orders")).alias("avg_order_value"),
                     "total_units_sold")
    return out.orderBy(F.desc("total_revenue")) if ordered else out


DAILY_REVENUE_SQL = """
select "date", product_category, product_name, count(*)::bigint as total_orders,
       sum(total_amount)::bigint as total_revenue,
       sum(total_amount)::double / count(*) as avg_order_value,
       sum(quantity)::bigint as total_units_sold
from silver_events where event_type = 'payment_success'
group by "date", product_category, product_name
order by total_revenue desc
"""


def daily_funnel(silver: DataFrame, date_col: str = "date") -> DataFrame:
    """Daily funnel mart: stage counts per event date and step-to-step rates
    (``n * 100 / previous``, one decimal half up, null on a zero denominator)."""
    out = silver.groupBy(F.col(date_col).alias("date")).agg(
        of_type("page_view").alias("page_views"), of_type("add_to_cart").alias("add_to_carts"),
        of_type("checkout").alias("checkouts"), of_type(PAID).alias("purchases"),
        of_type("payment_failed").alias("failed_payments"))
    return out.select(
        "*",
        pct_times_hundred_first(F.col("add_to_carts"), F.col("page_views")).alias("cart_rate_pct"),
        pct_times_hundred_first(F.col("checkouts"), F.col("add_to_carts")).alias("checkout_rate_pct"),
        pct_times_hundred_first(F.col("purchases"), F.col("checkouts")).alias("purchase_rate_pct"))


DAILY_FUNNEL_SQL = """
with d as (
  select "date",
         count(*) filter (where event_type = 'page_view')::bigint as page_views,
         count(*) filter (where event_type = 'add_to_cart')::bigint as add_to_carts,
         count(*) filter (where event_type = 'checkout')::bigint as checkouts,
         count(*) filter (where event_type = 'payment_success')::bigint as purchases,
         count(*) filter (where event_type = 'payment_failed')::bigint as failed_payments
  from silver_events group by "date")
select *,
       round(add_to_carts * 100.0::double / nullif(page_views, 0), 1) as cart_rate_pct,
       round(checkouts * 100.0::double / nullif(add_to_carts, 0), 1) as checkout_rate_pct,
       round(purchases * 100.0::double / nullif(checkouts, 0), 1) as purchase_rate_pct
from d
"""


def headline_kpis(revenue: DataFrame, funnel: DataFrame) -> DataFrame:
    """One row: total revenue and orders, top category and purchase conversion,
    from the revenue-by-category and conversion-funnel results.

    Both inputs are stacked into one relation and reduced by one global
    aggregate, so no join is needed.
    """
    null_long = F.lit(None).cast("bigint")
    stacked = revenue.select("product_category", "total_revenue", "total_orders",
                             null_long.alias("_views"), null_long.alias("_paid")).unionByName(
        funnel.select(F.lit(None).cast("string").alias("product_category"), null_long.alias("total_revenue"),
                      null_long.alias("total_orders"),
                      F.when(F.col("stage") == "page_view", F.col("count")).alias("_views"),
                      F.when(F.col("stage") == PAID, F.col("count")).alias("_paid")))
    zero = F.lit(0).cast("bigint")
    best = F.min_by("product_category",
                    F.when(F.col("product_category").isNotNull(),
                           F.struct(-F.col("total_revenue"), F.col("product_category"))))
    return stacked.agg(
        F.coalesce(F.sum("total_revenue"), zero).alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), zero).alias("total_orders"),
        best.alias("top_category"),
        pct_half_up(F.coalesce(F.max("_paid"), zero), F.coalesce(F.max("_views"), zero),
                    when_zero=0.0).alias("conversion_pct"))


HEADLINE_KPIS_SQL = """
with r as (
  select product_category, sum(total_amount) as rev, count(event_id) as orders
  from silver_events where event_type = 'payment_success' and product_category is not null
  group by product_category),
f as (
  select count(*) filter (where event_type = 'page_view') as pv,
         count(*) filter (where event_type = 'payment_success') as ps from silver_events)
select coalesce((select sum(rev) from r), 0)::bigint as total_revenue,
       coalesce((select sum(orders) from r), 0)::bigint as total_orders,
       (select product_category from r order by rev desc, product_category limit 1) as top_category,
       case when pv = 0 then 0.0 else round(ps::double / pv * 100, 1) end as conversion_pct
from f
"""


def revenue_reconciliation(silver: DataFrame) -> DataFrame:
    """Compare the revenue total of each aggregate with all successful payments.

    Each aggregate is computed in full (before any top-k) and its revenue
    column summed; ``matches_all_paid`` says whether it equals the sum over
    paid rows.  Revenue by category leaves out null categories, so it may
    legitimately differ.  The revenue columns of all aggregates are stacked
    with their source and summed in one global aggregation.
    """
    sources = [
        ("all_paid", silver.where(is_paid()), "total_amount"),
        ("revenue_by_category", revenue_by_category(silver, ordered=False), "total_revenue"),
        ("product_performance", product_performance(silver, ordered=False), "revenue"),
        ("device_analysis", device_analysis(silver, ordered=False), "revenue"),
        ("daily_revenue", daily_revenue(silver, ordered=False), "total_revenue"),
    ]
    parts = [df.select(F.lit(name).alias("source"), F.col(col).alias("amount")) for name, df, col in sources]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    zero = F.lit(0).cast("bigint")
    totals = stacked.agg(*[F.coalesce(F.sum(F.when(F.col("source") == name, F.col("amount"))), zero).alias(name)
                           for name, _, _ in sources])
    rows = F.array(*[F.struct(F.lit(name).alias("source"), F.col(name).alias("total_revenue"))
                     for name, _, _ in sources])
    return totals.select(F.col("all_paid").alias("_expected"), F.inline(rows)).select(
        "source", "total_revenue", (F.col("total_revenue") == F.col("_expected")).alias("matches_all_paid"))


REVENUE_RECONCILIATION_SQL = """
with p as (select coalesce(sum(total_amount), 0)::bigint as t from silver_events
           where event_type = 'payment_success'),
c as (select coalesce(sum(total_amount), 0)::bigint as t from silver_events
      where event_type = 'payment_success' and product_category is not null),
s as (select 'all_paid' as source, t from p union all
      select 'revenue_by_category', t from c union all
      select 'product_performance', t from p union all
      select 'device_analysis', t from p union all
      select 'daily_revenue', t from p)
select source, t as total_revenue, t = (select t from p) as matches_all_paid from s
"""


def late_arrival_profile(silver: DataFrame, window_hours: int = 168) -> DataFrame:
    """Per processing day: events later than the arrival window, events from
    the future, events without time, and the largest lag in hours."""
    lag = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("ingested_at"))
    limit = F.lit(window_hours * 3_600_000_000)
    return silver.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > limit).alias("late_events"),
        F.count_if(F.col("timestamp") > F.col("ingested_at")).alias("future_events"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamps"),
        (F.max(lag) / F.lit(3_600_000_000.0)).alias("max_lag_hours"))


LATE_ARRIVAL_PROFILE_SQL = """
select batch_date, count(*)::bigint as events,
       count(*) filter (where date_diff('microsecond', "timestamp", ingested_at) > 168 * 3600000000)::bigint
         as late_events,
       count(*) filter (where "timestamp" > ingested_at)::bigint as future_events,
       count(*) filter (where "timestamp" is null)::bigint as null_timestamps,
       max(date_diff('microsecond', "timestamp", ingested_at)) / 3600000000.0 as max_lag_hours
from silver_events group by batch_date
"""


def funnel_by_device(silver: DataFrame) -> DataFrame:
    """Funnel stage counts per (device, platform) with step-to-step rates
    (``n * 100 / previous``, one decimal half up, null on a zero denominator)."""
    out = silver.groupBy("device", "platform").agg(
        of_type("page_view").alias("page_views"), of_type("add_to_cart").alias("add_to_carts"),
        of_type("checkout").alias("checkouts"), of_type(PAID).alias("purchases"))
    return out.select(
        "*",
        pct_times_hundred_first(F.col("add_to_carts"), F.col("page_views")).alias("cart_rate_pct"),
        pct_times_hundred_first(F.col("checkouts"), F.col("add_to_carts")).alias("checkout_rate_pct"),
        pct_times_hundred_first(F.col("purchases"), F.col("checkouts")).alias("purchase_rate_pct"))


FUNNEL_BY_DEVICE_SQL = """
with d as (
  select device, platform,
         count(*) filter (where event_type = 'page_view')::bigint as page_views,
         count(*) filter (where event_type = 'add_to_cart')::bigint as add_to_carts,
         count(*) filter (where event_type = 'checkout')::bigint as checkouts,
         count(*) filter (where event_type = 'payment_success')::bigint as purchases
  from silver_events group by device, platform)
select *,
       round(add_to_carts * 100.0::double / nullif(page_views, 0), 1) as cart_rate_pct,
       round(checkouts * 100.0::double / nullif(add_to_carts, 0), 1) as checkout_rate_pct,
       round(purchases * 100.0::double / nullif(checkouts, 0), 1) as purchase_rate_pct
from d
"""


def payment_failure_rate(silver: DataFrame) -> DataFrame:
    """Per event date and platform: successful and failed payments and the
    share of payment attempts that failed (percent, one decimal half up,
    null without attempts)."""
    out = silver.where(F.col("event_type").isin(PAID, "payment_failed")).groupBy("date", "platform").agg(
        of_type(PAID).alias("payments"), of_type("payment_failed").alias("failed_payments"))
    attempts = F.col("payments") + F.col("failed_payments")
    return out.select("*", pct_times_hundred_first(F.col("failed_payments"), attempts).alias("failure_rate_pct"))


PAYMENT_FAILURE_RATE_SQL = """
select "date", platform,
       count(*) filter (where event_type = 'payment_success')::bigint as payments,
       count(*) filter (where event_type = 'payment_failed')::bigint as failed_payments,
       round((count(*) filter (where event_type = 'payment_failed')) * 100.0::double
             / nullif(count(*), 0), 1) as failure_rate_pct
from silver_events where event_type in ('payment_success', 'payment_failed')
group by "date", platform
"""
