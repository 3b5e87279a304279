"""Sales over time: totals at several levels, days restated by later loads, and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.schemas import PAID

#: Earlier weeks that a day is compared with, and how many of them must have data.
WEEKS, LEAST_WEEKS = 8, 3
#: How many times the usual spread a day's revenue may lie from its baseline.
MOST_SPREADS = 5


def sales_totals(silver: DataFrame) -> DataFrame:
    """Orders, revenue and distinct buyers per day and category, per day, per category and in total.

    ``level`` says which columns a row is grouped by, so a missing category
    differs from a subtotal.  One scan serves all levels: payments are first
    combined by day, category and buyer, so a popular category or a busy
    account reaches the grouping sets as few rows.  Without payments there is still the total.
    """
    buyers = silver.where(F.col("event_type") == PAID).groupBy("date", "product_category", "user_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    levels = buyers.groupingSets([("date", "product_category"), ("date",), ("product_category",), ()], "date", "product_category").agg(
        F.grouping_id().alias("left_out"), F.sum("orders").alias("total_orders"), F.sum("revenue").alias("total_revenue"),
        F.count_distinct("user_id").alias("buyers"))
    names = F.array(*map(F.lit, ("day_category", "day", "category", "total")))
    found = levels.select(names[F.col("left_out").cast("int")].alias("level"), "date", "product_category", "total_orders", "total_revenue", "buyers")
    always = silver.sparkSession.createDataFrame([("total", None, None, 0, 0, 0)], found.schema)
    return found.unionByName(always).groupBy("level", "date", "product_category").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("total_orders", "total_revenue", "buyers")))


def revenue_restatements(silver: DataFrame) -> DataFrame:
    """What every load added to each sales day, and what earlier loads had reported for it.

    Events that arrive late or again change days that were already reported;
    ``restated`` marks these.  The running sums see one row per load and day.
    """
    loads = silver.where(F.col("event_type") == PAID).groupBy("batch_date", "date").agg(
        F.count("*").alias("orders_added"), F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue_added"))
    earlier = Window.partitionBy("date").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    before = {name: F.coalesce(F.sum(added).over(earlier), F.lit(0)) for name, added in (("orders_before", "orders_added"), ("revenue_before", "revenue_added"))}
    return loads.withColumns(before).select("batch_date", "date", "orders_before", "revenue_before", "orders_added", "revenue_added",
                                            (F.col("orders_before") > 0).alias("restated"))


def _median(values: str) -> str:
    """SQL for the median of a short array; null for an empty one."""
    return f"(get(array_sort({values}), (size({values}) - 1) div 2) + get(array_sort({values}), size({values}) div 2)) / 2.0D"


def unusual_sales_days(silver: DataFrame) -> DataFrame:
    """Judge each day's revenue by the same weekday in the weeks before.

    The baseline is the median of up to eight earlier weeks and the spread the
    median distance from it, so one odd week doesn't move either.  Days without
    sales count as 0, and later days never influence an earlier verdict.
    """
    sales = silver.where((F.col("event_type") == PAID) & F.col("date").isNotNull()).groupBy("date").agg(F.sum("total_amount").alias("revenue"))
    # from here on, one small row a day
    days = (sales.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
            .select(F.explode(F.sequence("first", "last")).alias("date")).join(sales, "date", "left").fillna(0, "revenue"))
    earlier = (days.select(F.explode(F.expr(f"transform(sequence(1, {WEEKS}), week -> date_add(date, 7 * week))")).alias("date"), "revenue")
               .groupBy("date").agg(F.collect_list("revenue").alias("earlier")))
    judged = (days.join(earlier, "date", "left").withColumn("earlier", F.coalesce("earlier", F.array().cast("array<bigint>")))
              .withColumn("baseline", F.expr(_median("earlier"))).withColumn("apart", F.expr("transform(earlier, x -> abs(x - baseline))"))
              .withColumn("spread", F.expr(_median("apart"))).withColumn("weeks_used", F.size("earlier")))
    room = MOST_SPREADS * F.col("spread")
    verdict = (F.when(F.col("weeks_used") < LEAST_WEEKS, F.lit(None)).when(F.col("revenue") < F.col("baseline") - room, "low")
               .when(F.col("revenue") > F.col("baseline") + room, "high").otherwise("normal"))
    return judged.select("date", "revenue", "weeks_used", "baseline", "spread", verdict.alias("verdict"))


# ---- DuckDB statements of the same reports ----

SALES_TOTALS_SQL = """
select case grouping("date", product_category) when 0 then 'day_category' when 1 then 'day' when 2 then 'category' else 'total' end as level,
       "date", product_category, count(*)::bigint as total_orders, coalesce(sum(total_amount), 0)::bigint as total_revenue,
       count(distinct user_id)::bigint as buyers
from silver_events where event_type = 'payment_success'
group by grouping sets (("date", product_category), ("date"), (product_category), ())
"""

REVENUE_RESTATEMENTS_SQL = """
with l as (select batch_date, "date", count(*) as n, sum(total_amount) as r from silver_events where event_type = 'payment_success' group by all)
select a.batch_date, a."date", coalesce(sum(b.n), 0)::bigint as orders_before, coalesce(sum(b.r), 0)::bigint as revenue_before,
       a.n::bigint as orders_added, a.r::bigint as revenue_added, coalesce(sum(b.n), 0) > 0 as restated
from l a left join l b on b."date" is not distinct from a."date" and b.batch_date < a.batch_date group by a.batch_date, a."date", a.n, a.r
"""

UNUSUAL_SALES_DAYS_SQL = """
with s as (select "date" as d, sum(total_amount) as r from silver_events where event_type = 'payment_success' and "date" is not null group by all),
c as (select unnest(generate_series((select min(d) from s), (select max(d) from s), interval 1 day))::date as d),
days as (select c.d, coalesce(s.r, 0)::bigint as r from c left join s on c.d = s.d),
e as (select a.d, a.r, coalesce(list(b.r) filter (where b.r is not null), []) as l
      from days a left join days b on b.d < a.d and b.d >= a.d - 56 and (a.d - b.d) % 7 = 0 group by a.d, a.r),
m as (select *, list_aggregate(l, 'median') as baseline from e),
f as (select *, list_aggregate(list_transform(l, lambda x: abs(x - baseline)), 'median') as spread from m)
select d as "date", r as revenue, len(l)::int as weeks_used, baseline::double as baseline, spread::double as spread,
       case when len(l) < 3 then null when r < baseline - 5 * spread then 'low' when r > baseline + 5 * spread then 'high' else 'normal' end as verdict
from f
"""
