"""Gold snapshots of the latest processing day, and serving them.

The seven snapshots read one Silver day, pruned to that day's partition and
to the columns they use.  The day is persisted once (memory, spilling to
disk) because seven aggregations scan it; each snapshot is small and is
written as one file.  The completion marker is written last, so a reader or
a rerun never mistakes a half-written set for a finished one.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators import metrics
from cartwheel.plans.parallel import run_together
from cartwheel.schemas import FUNNEL_STAGES
from cartwheel.sources.layers import is_complete, query_gold, write_gold

SNAPSHOTS = {
    "revenue_by_category": metrics.revenue_by_category,
    "conversion_funnel": metrics.conversion_funnel,
    "top_products": metrics.top_products,
    "hourly_activity": metrics.hourly_activity,
    "city_stats": metrics.city_stats,
    "product_performance": metrics.product_performance,
    "device_analysis": metrics.device_analysis,
}

SNAPSHOT_SCHEMAS = {
    "revenue_by_category": "product_category string, total_revenue bigint, total_orders bigint, "
                           "avg_order_value double",
    "conversion_funnel": "stage string, count bigint, conversion_rate_pct double",
    "top_products": "product_id string, product_name string, product_category string, "
                    "total_revenue bigint, units_sold bigint",
    "hourly_activity": "hour int, total_events bigint",
    "city_stats": "user_city string, total_events bigint, unique_users bigint, total_revenue bigint",
    "product_performance": "product_name string, product_category string, views bigint, "
                           "add_to_carts bigint, purchases bigint, revenue bigint, "
                           "cart_conversion_pct double",
    "device_analysis": "device string, platform string, total_events bigint, revenue bigint",
}

log = logging.getLogger("cartwheel")

_USED = ["event_id", "event_type", "product_id", "product_name", "product_category", "quantity",
         "total_amount", "hour", "user_city", "user_id", "device", "platform"]


def latest_day(silver: DataFrame) -> dt.date | None:
    """The latest processing day present in Silver."""
    return silver.agg(F.max("batch_date")).first()[0]


def held_day(spark: SparkSession, gold_root: str) -> str | None:
    """The processing day whose snapshots Gold holds whole; none while a build is under way."""
    path = f"{gold_root.rstrip('/')}/_held_day"
    row = spark.read.text(path).first() if is_complete(spark, path) else None
    return row[0] if row and row[0] else None


def hold_day(spark: SparkSession, gold_root: str, day) -> None:
    """Record which day's snapshots Gold holds (None: a mixture)."""
    spark.createDataFrame([(str(day or ""),)], "day string").coalesce(1).write.mode("overwrite").text(f"{gold_root.rstrip('/')}/_held_day")


def build_gold(spark: SparkSession, silver: DataFrame, gold_root: str, day=None,
               force: bool = False, names=None) -> DataFrame:
    """Build the seven snapshots from one Silver day (default: the latest).

    Returns one row per snapshot with its row count; an existing marker for
    the day skips the build unless ``force``, and the stored counts are
    returned instead.  ``names`` refreshes only some snapshots; the day's
    completion marker, which vouches for all seven, is then not written.
    """
    day = day if day is not None else latest_day(silver)
    if day is None:
        log.info("gold: Silver holds no processing day, nothing built")
        return snapshot_counts(spark, gold_root)
    if not force and held_day(spark, gold_root) == str(day):
        log.info("gold %s: already held, skipped", day)
        return snapshot_counts(spark, gold_root)
    hold_day(spark, gold_root, None)
    chosen = {n: SNAPSHOTS[n] for n in (names or SNAPSHOTS)}
    rows = silver.where(F.col("batch_date") == F.lit(day).cast("date")).select(*_USED)
    if len(chosen) > 1:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()
    try:
        # The seven aggregations are independent small jobs over the same
        # cached day; submitting them together lets the scheduler run them
        # side by side instead of leaving executors idle between them.
        run_together(*[(lambda b=build, n=name: write_gold(b(rows), f"{gold_root}/{n}"))
                       for name, build in chosen.items()])
    finally:
        rows.unpersist()
    if names is None:
        hold_day(spark, gold_root, day)
    log.info("gold %s: built %s", day, ", ".join(chosen))
    return snapshot_counts(spark, gold_root)


def snapshot_counts(spark: SparkSession, gold_root: str) -> DataFrame:
    """Row count of each stored snapshot (0 when it is missing)."""
    parts = [read_snapshot(spark, gold_root, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("snapshot"), "row_count") for name in SNAPSHOTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_snapshot(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """A stored snapshot with its declared schema (empty when missing)."""
    return query_gold(spark, f"{gold_root}/{name}", SNAPSHOT_SCHEMAS[name])


def _with_row_count(df: DataFrame) -> DataFrame:
    """Attach the number of served rows to every row.

    The count runs over one unpartitioned window: a snapshot holds one row
    per category, stage, hour or top-k entry, so it fits one task.
    """
    return df.withColumn("row_count", F.count(F.lit(1)).over(Window.partitionBy()))


def serve_revenue(spark: SparkSession, gold_root: str) -> DataFrame:
    """Stored revenue by category, highest revenue first."""
    df = read_snapshot(spark, gold_root, "revenue_by_category")
    return _with_row_count(df).orderBy(F.desc("total_revenue"), F.asc("product_category"))


def serve_funnel(spark: SparkSession, gold_root: str) -> DataFrame:
    """Stored conversion funnel in stage order, not file order."""
    df = read_snapshot(spark, gold_root, "conversion_funnel")
    order = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STAGES]), F.col("stage"))
    return _with_row_count(df).orderBy(order).select("stage", "count", "conversion_rate_pct", "row_count")


def serve_top_products(spark: SparkSession, gold_root: str) -> DataFrame:
    """Stored top products by revenue, ties by the group keys."""
    df = read_snapshot(spark, gold_root, "top_products")
    return _with_row_count(df).orderBy(F.desc("total_revenue"), "product_id", "product_name",
                                       "product_category")


def serve_hourly_activity(spark: SparkSession, gold_root: str) -> DataFrame:
    """Stored hourly activity by hour."""
    df = read_snapshot(spark, gold_root, "hourly_activity")
    return _with_row_count(df).orderBy("hour")


# ---- DuckDB statements of the snapshots over the latest Silver day ----

def _duck_latest(sql: str) -> str:
    """Rewrite a statement over ``silver_events`` to read only the latest day."""
    latest = "(select * from silver_events where batch_date = (select max(batch_date) from silver_events))"
    return sql.replace("from silver_events", f"from {latest}")


def _duck_snapshots():
    from cartwheel.operators import metrics as m
    sql = {name: getattr(m, name.upper() + "_SQL") for name in SNAPSHOTS if name != "city_stats"}
    sql["city_stats"] = m.CITY_STATS_SQL
    return {name: _duck_latest(sql[name]) for name in SNAPSHOTS}


BUILD_GOLD_DAY_SQL = "\nunion all ".join(
    f"select '{name}' as snapshot, count(*)::bigint as row_count from ({q})" for name, q in _duck_snapshots().items())

SERVE_REVENUE_SQL = f"select *, count(*) over ()::bigint as row_count from ({_duck_snapshots()['revenue_by_category']})"
SERVE_FUNNEL_SQL = f"select *, count(*) over ()::bigint as row_count from ({_duck_snapshots()['conversion_funnel']})"
SERVE_TOP_PRODUCTS_SQL = f"select *, count(*) over ()::bigint as row_count from ({_duck_snapshots()['top_products']})"
SERVE_HOURLY_ACTIVITY_SQL = (f"select *, count(*) over ()::bigint as row_count "
                             f"from ({_duck_snapshots()['hourly_activity']})")
