"""The staging view, the two daily marts and the audits over all history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.rates import pct_times_hundred_first
from cartwheel.operators import metrics, quality
from cartwheel.operators.clean import staging_events
from cartwheel.plans.parallel import run_together
from cartwheel.sources.layers import materialize, path_exists


def audits(silver: DataFrame, daily_funnel: DataFrame, daily_revenue: DataFrame) -> dict[str, DataFrame]:
    """The four audits other than not-null, as violation relations (zero rows = pass)."""
    return {
        "unique_event_id": quality.unique_violations(silver),
        "accepted_values_event_type": quality.accepted_value_violations(silver),
        "funnel_consistency": quality.funnel_violations(daily_funnel),
        "no_negative_revenue": quality.negative_revenue(daily_revenue),
    }


def audit_verdicts(silver: DataFrame, daily_funnel: DataFrame | None = None,
                   daily_revenue: DataFrame | None = None) -> DataFrame:
    """Verdicts of the eight audits: the four not-null audits from one scan,
    the others from their violation relations (marts given or built)."""
    funnel = daily_funnel if daily_funnel is not None else metrics.daily_funnel(silver)
    revenue = daily_revenue if daily_revenue is not None else metrics.daily_revenue(silver, ordered=False)
    return quality.stacked_audit_verdicts(silver, audits(silver, funnel, revenue))


log = logging.getLogger("cartwheel")


class AuditFailed(RuntimeError):
    """At least one audit found violations (raised only in strict mode)."""


def build_marts(spark: SparkSession, silver: DataFrame, marts_root: str, strict: bool = False,
                partials_root: str | None = None, days=None) -> DataFrame:
    """Rebuild staging (a view) and the daily marts (tables), then audit.

    The marts are fully replaced; the audit verdicts are saved next to them.
    A failing audit does not stop the job unless ``strict``, which raises
    :class:`AuditFailed` after the verdicts are saved.  Returns one row per
    built relation with its kind and row count.

    With ``partials_root`` the marts are maintained incrementally: only the
    processing ``days`` given (all days of ``silver`` when None) have their
    partial aggregates recomputed, and the marts are summed from the stored
    partials; the result equals a full rebuild.
    """
    staging = materialize(staging_events(silver), "staging_events", "view")
    if partials_root is None:
        # A table has no row order, so the mart is written without a global sort.
        revenue_df, funnel_df = metrics.daily_revenue(silver, ordered=False), metrics.daily_funnel(silver)
    else:
        fresh = silver if days is None else silver.where(F.col("batch_date").isin(list(days)))
        update_partials(fresh, partials_root)
        revenue_df, funnel_df = marts_from_partials(spark, partials_root)
    revenue, funnel = run_together(
        lambda: materialize(revenue_df, "daily_revenue", "table", f"{marts_root}/daily_revenue"),
        lambda: materialize(funnel_df, "daily_funnel", "table", f"{marts_root}/daily_funnel"))
    verdicts = audit_verdicts(silver, funnel, revenue)
    verdicts.coalesce(1).write.mode("overwrite").parquet(f"{marts_root}/audit_verdicts")
    failing = sorted(r.test for r in spark.read.parquet(f"{marts_root}/audit_verdicts")
                     .where(F.col("should_error")).collect())
    if failing:
        log.warning("mart audits with violations: %s", ", ".join(failing))
    if strict:
        if failing:
            raise AuditFailed(f"audits failed: {', '.join(failing)}")
    rows = [("staging_events", "view", staging), ("daily_revenue", "table", revenue),
            ("daily_funnel", "table", funnel)]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count")
             for name, kind, df in rows]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _duck_build_marts() -> str:
    from cartwheel.operators.metrics import DAILY_FUNNEL_SQL, DAILY_REVENUE_SQL
    return (f"select 'staging_events' as relation, 'view' as kind, count(*)::bigint as row_count from silver_events"
            f"\nunion all select 'daily_revenue', 'table', count(*)::bigint from ({DAILY_REVENUE_SQL})"
            f"\nunion all select 'daily_funnel', 'table', count(*)::bigint from ({DAILY_FUNNEL_SQL})")


BUILD_MARTS_SQL = _duck_build_marts()


# ---- incremental maintenance of the two daily marts ----
#
# Both marts are sums and counts per event date (and category / product), so
# they can be kept as partial aggregates per processing day: a new day adds
# its own partial rows, and the marts are the partials summed over all days.
# A daily run then reads one Silver day plus the partials, which are at most
# one row per (processing day, event date, category, product), instead of
# all Silver history.

_REVENUE_KEYS = ["date", "product_category", "product_name"]
_FUNNEL_COUNTS = {"page_views": "page_view", "add_to_carts": "add_to_cart", "checkouts": "checkout",
                  "purchases": "payment_success", "failed_payments": "payment_failed"}


def mart_partials(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per processing day: the sums and counts behind each mart row."""
    revenue = (silver.where(metrics.is_paid())
               .groupBy("batch_date", *_REVENUE_KEYS)
               .agg(F.count(F.lit(1)).alias("total_orders"),
                    F.sum("total_amount").alias("total_revenue"),
                    F.sum("quantity").alias("total_units_sold")))
    funnel = silver.groupBy("batch_date", "date").agg(
        *[metrics.of_type(kind).alias(name) for name, kind in _FUNNEL_COUNTS.items()])
    return revenue, funnel


def update_partials(silver: DataFrame, partials_root: str) -> None:
    """Replace the partials of the processing days present in ``silver``."""
    from cartwheel.sources.layers import write_days
    revenue, funnel = mart_partials(silver)
    write_days(revenue, f"{partials_root}/daily_revenue")
    write_days(funnel, f"{partials_root}/daily_funnel")


def refresh_marts(spark: SparkSession, silver: DataFrame, marts_root: str, partials_root: str, days) -> DataFrame:
    """Rebuild the marts after a load of ``days``, from the partial sums kept in ``partials_root``.

    Only the given days and those without partials yet are read for the marts;
    which days there are comes from a scan of one column.  The first refresh
    reads all history.
    """
    known = set()
    if path_exists(spark, f"{partials_root}/daily_funnel"):
        known = {r[0] for r in spark.read.parquet(f"{partials_root}/daily_funnel").select("batch_date").distinct().collect()}
    held = {r[0] for r in silver.select("batch_date").distinct().collect()}
    return build_marts(spark, silver, marts_root, partials_root=partials_root, days=(held - known) | (set(days) & held))


def marts_from_partials(spark: SparkSession, partials_root: str) -> tuple[DataFrame, DataFrame]:
    """(daily_revenue, daily_funnel) summed from the stored partials."""
    revenue = spark.read.parquet(f"{partials_root}/daily_revenue").groupBy(*_REVENUE_KEYS).agg(
        F.sum("total_orders").alias("total_orders"), F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_units_sold").alias("total_units_sold"))
    revenue = revenue.select(
        *_REVENUE_KEYS, "total_orders", "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders")).alias("avg_order_value"),
        "total_units_sold")
    counts = spark.read.parquet(f"{partials_root}/daily_funnel").groupBy("date").agg(
        *[F.sum(name).alias(name) for name in _FUNNEL_COUNTS])
    funnel = counts.select(
        "date", *_FUNNEL_COUNTS,
        pct_times_hundred_first(F.col("add_to_carts"), F.col("page_views")).alias("cart_rate_pct"),
        pct_times_hundred_first(F.col("checkouts"), F.col("add_to_carts")).alias("checkout_rate_pct"),
        pct_times_hundred_first(F.col("purchases"), F.col("checkouts")).alias("purchase_rate_pct"))
    return revenue, funnel
