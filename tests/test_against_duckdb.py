"""Each report equals its DuckDB statement over the same stored tables."""

import pytest

from cartwheel.operators import clean, deadletters, drift, ingest, loads, metrics, quality, sales, shoppers, visits
from cartwheel.plans import erasure, event_ids, gold, jobs, marts, reports, silver, streams
from cartwheel.streaming import hourly, live_sales
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

CASES = {
    "revenue_by_category": (reports.revenue_by_category, metrics.REVENUE_BY_CATEGORY_SQL),
    "conversion_funnel": (reports.conversion_funnel, metrics.CONVERSION_FUNNEL_SQL),
    "top_products": (reports.top_products, metrics.TOP_PRODUCTS_SQL),
    "hourly_activity": (reports.hourly_activity, metrics.HOURLY_ACTIVITY_SQL),
    "city_stats": (reports.city_stats, metrics.CITY_STATS_SQL),
    "product_performance": (reports.product_performance, metrics.PRODUCT_PERFORMANCE_SQL),
    "device_analysis": (reports.device_analysis, metrics.DEVICE_ANALYSIS_SQL),
    "daily_revenue": (reports.daily_revenue, metrics.DAILY_REVENUE_SQL),
    "daily_funnel": (reports.daily_funnel, metrics.DAILY_FUNNEL_SQL),
    "headline_kpis": (reports.headline_kpis, metrics.HEADLINE_KPIS_SQL),
    "revenue_reconciliation": (reports.revenue_reconciliation, metrics.REVENUE_RECONCILIATION_SQL),
    "late_arrival_profile": (reports.late_arrival_profile, metrics.LATE_ARRIVAL_PROFILE_SQL),
    "value_counts_event_type": (reports.value_counts_event_type, quality.VALUE_COUNTS_EVENT_TYPE_SQL),
    "null_violations": (reports.null_violations, quality.NULL_VIOLATIONS_SQL),
    "unique_violations": (reports.unique_violations, quality.UNIQUE_VIOLATIONS_SQL),
    "accepted_value_violations": (reports.accepted_value_violations, quality.ACCEPTED_VALUE_VIOLATIONS_SQL),
    "funnel_violations": (reports.funnel_violations, quality.FUNNEL_VIOLATIONS_SQL),
    "negative_revenue": (reports.negative_revenue, quality.NEGATIVE_REVENUE_SQL),
    "audit_verdicts": (reports.audit_verdicts, quality.AUDIT_VERDICTS_SQL),
    "dlq_error_breakdown": (reports.dlq_error_breakdown, deadletters.DLQ_ERROR_BREAKDOWN_SQL),
    "dlq_total": (reports.dlq_total, deadletters.DLQ_TOTAL_SQL),
    "dlq_latest": (reports.dlq_latest, deadletters.DLQ_LATEST_SQL),
    "dlq_daily_trend": (reports.dlq_daily_trend, deadletters.DLQ_DAILY_TREND_SQL),
    "dlq_rate_alert": (reports.dlq_rate_alert, deadletters.DLQ_RATE_ALERT_SQL),
    "dedup_events": (reports.dedup_events, clean.DEDUP_EVENTS_SQL),
    "clean_events": (reports.clean_events, clean.CLEAN_EVENTS_SQL),
    "staging_events": (reports.staging_events, clean.STAGING_EVENTS_SQL),
    "union_batches": (reports.union_batches, clean.UNION_BATCHES_SQL),
    "profile_columns": (reports.profile_columns, quality.PROFILE_COLUMNS_SQL),
    "check_failure_rates": (reports.check_failure_rates, silver.CHECK_FAILURE_RATES_SQL),
    "layer_counts": (reports.layer_counts, silver.LAYER_COUNTS_SQL),
    "run_quality_checks": (jobs.run_quality_checks, silver.RUN_QUALITY_CHECKS_SQL),
    "build_silver_day": (jobs.build_silver_day, silver.BUILD_SILVER_DAY_SQL),
    "backfill_days": (jobs.backfill_days, silver.BACKFILL_DAYS_SQL),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows, silver.QUARANTINE_BAD_ROWS_SQL),
    "build_gold_day": (jobs.build_gold_day, gold.BUILD_GOLD_DAY_SQL),
    "serve_revenue": (jobs.serve_revenue, gold.SERVE_REVENUE_SQL),
    "serve_funnel": (jobs.serve_funnel, gold.SERVE_FUNNEL_SQL),
    "serve_top_products": (jobs.serve_top_products, gold.SERVE_TOP_PRODUCTS_SQL),
    "serve_hourly_activity": (jobs.serve_hourly_activity, gold.SERVE_HOURLY_ACTIVITY_SQL),
    "build_marts": (jobs.build_marts, marts.BUILD_MARTS_SQL),
    "read_topic_range": (reports.read_topic_range, ingest.READ_TOPIC_RANGE_SQL),
    "validate_events": (reports.validate_events, ingest.VALIDATE_EVENTS_SQL),
    "route_events": (reports.route_events, ingest.ROUTE_EVENTS_SQL),
    "event_summaries": (reports.event_summaries, ingest.EVENT_SUMMARIES_SQL),
    "ingest_reconciliation": (reports.ingest_reconciliation, ingest.INGEST_RECONCILIATION_SQL),
    "stream_event_summaries": (streams.stream_event_summaries, ingest.EVENT_SUMMARIES_SQL),
    "stream_funnel_counts": (streams.stream_funnel_counts, streams.STREAM_FUNNEL_COUNTS_SQL),
    "stream_dlq_error_counts": (streams.stream_dlq_error_counts, deadletters.DLQ_ERROR_BREAKDOWN_SQL),
    "retry_conflicts": (reports.retry_conflicts, quality.RETRY_CONFLICTS_SQL),
    "repeat_events_by_day": (reports.repeat_events_by_day, quality.REPEAT_EVENTS_BY_DAY_SQL),
    "dlq_by_partition": (reports.dlq_by_partition, deadletters.DLQ_BY_PARTITION_SQL),
    "funnel_by_device": (reports.funnel_by_device, metrics.FUNNEL_BY_DEVICE_SQL),
    "payment_failure_rate": (reports.payment_failure_rate, metrics.PAYMENT_FAILURE_RATE_SQL),
    "gate_offending_values": (jobs.gate_offending_values, silver.GATE_OFFENDING_VALUES_SQL),
    "shopper_journeys": (reports.shopper_journeys, shoppers.SHOPPER_JOURNEYS_SQL),
    "cohort_retention": (reports.cohort_retention, shoppers.COHORT_RETENTION_SQL),
    "related_products": (reports.related_products, shoppers.RELATED_PRODUCTS_SQL),
    "erase_account": (jobs.erase_account, erasure.erase_account_sql("u_ff00c0ffee01", "bot@qa.example")),
    "stream_live_sales": (streams.stream_live_sales, live_sales.STREAM_LIVE_SALES_SQL),
    "visit_funnel": (jobs.visit_funnel, visits.VISIT_FUNNEL_SQL),
    "stream_hourly_activity": (streams.stream_hourly_activity, hourly.STREAM_HOURLY_ACTIVITY_SQL),
    "column_drift": (reports.column_drift, drift.COLUMN_DRIFT_SQL),
    "unusual_sales_days": (reports.unusual_sales_days, sales.UNUSUAL_SALES_DAYS_SQL),
    "sales_totals": (reports.sales_totals, sales.SALES_TOTALS_SQL),
    "revenue_restatements": (reports.revenue_restatements, sales.REVENUE_RESTATEMENTS_SQL),
    "abandoned_carts": (reports.abandoned_carts, visits.ABANDONED_CARTS_SQL),
    "audit_loads": (reports.audit_loads, loads.AUDIT_LOADS_SQL),
    "export_account": (lambda spark, root: jobs.export_account(spark, root).drop("content"), erasure.export_account_sql("u_ff00c0ffee01", "bot@qa.example")),
    "repeated_event_ids": (jobs.repeated_event_ids, event_ids.REPEATED_IDS_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {"revenue_by_category", "conversion_funnel", "top_products", "hourly_activity", "city_stats",
           "value_counts_event_type", "dlq_error_breakdown", "dlq_latest", "serve_revenue", "serve_funnel",
           "serve_top_products", "serve_hourly_activity", "stream_funnel_counts", "stream_dlq_error_counts"}


# sf0.001 is the scale where every Bronze day passes the gate; sf0.01 and the
# odd copy exercise failing days, nulls and repeated keys.
@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_dir):
    import os
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, tables, name):
    root, con = tables
    build, sql = CASES[name]
    assert_same(rows_of_spark(build(spark, root)), rows_of_duck(con, sql), ordered=name in ORDERED)
