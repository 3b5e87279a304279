"""Read-only reports over the stored tables, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import clean, deadletters, drift, ingest, loads, metrics, quality, sales, shoppers, visits
from cartwheel.sources import topic
from cartwheel.sources.tables import read_table


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_events")


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Which product categories earn the most, over all Silver history."""
    return metrics.revenue_by_category(_silver(spark, root))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many events reach each funnel stage, against the first stage."""
    return metrics.conversion_funnel(_silver(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products by payment revenue."""
    return metrics.top_products(_silver(spark, root))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """When in the day shoppers are active."""
    return metrics.hourly_activity(_silver(spark, root))


def city_stats(spark: SparkSession, root: str) -> DataFrame:
    """The five cities with the most payment revenue, with their reach."""
    return metrics.city_stats(_silver(spark, root))


def approx_city_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per city, estimated with a fixed-size sketch."""
    return metrics.approx_city_unique_users(_silver(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Views, carts, purchases and revenue per product name and category."""
    return metrics.product_performance(_silver(spark, root))


def device_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Traffic and revenue per device and platform."""
    return metrics.device_analysis(_silver(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales mart over all Silver history."""
    return metrics.daily_revenue(_silver(spark, root))


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The daily funnel mart over all Silver history."""
    return metrics.daily_funnel(_silver(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's headline numbers in one row."""
    silver = _silver(spark, root)
    return metrics.headline_kpis(metrics.revenue_by_category(silver, ordered=False),
                                 metrics.conversion_funnel(silver))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Do the revenue totals of all aggregates agree with all payments?"""
    return metrics.revenue_reconciliation(_silver(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late events arrive at each processing day."""
    return metrics.late_arrival_profile(_silver(spark, root))


# ---- Bronze ----

def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_events")


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """The first row per event id within each Bronze day."""
    return clean.dedup_events(_bronze(spark, root))


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze row typed and enriched."""
    return clean.clean_events(_bronze(spark, root))


def staging_events(spark: SparkSession, root: str) -> DataFrame:
    """All Silver history as the staging relation."""
    return clean.staging_events(_silver(spark, root))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Silver history together with the cleaned Bronze days, duplicates kept."""
    return clean.union_batches(_silver(spark, root), clean.clean_events(_bronze(spark, root)))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Type and null count of every Bronze column."""
    return quality.profile_columns(_bronze(spark, root))


def value_counts_event_type(spark: SparkSession, root: str) -> DataFrame:
    """How often each event type value occurs in Bronze."""
    return quality.value_counts(_bronze(spark, root), "event_type")


def check_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of failing rows per row-level gate check and Bronze day."""
    from cartwheel.plans.silver import evaluate_gate, prepare_days
    _, _, results, _ = evaluate_gate(prepare_days(_bronze(spark, root)))
    return quality.failure_rates(results)


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per Bronze day: rows read, duplicates removed, rows the gated build writes."""
    from cartwheel.plans.silver import evaluate_gate, prepare_days
    bronze = _bronze(spark, root)
    _, _, _, summary = evaluate_gate(prepare_days(bronze))
    read = bronze.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows_read"))
    return read.join(summary, "batch_date", "left").select(
        "batch_date", "rows_read", (F.col("rows_read") - F.col("records")).alias("duplicates_removed"),
        F.when(F.col("overall") == "PASSED", F.col("records")).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_written"))


# ---- audits ----

def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows that break a not-null audit, once per broken column."""
    return quality.null_violations(_silver(spark, root))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Event ids carried by more than one Silver row."""
    return quality.unique_violations(clean.staging_events(_silver(spark, root)))


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Event types outside the accepted five."""
    return quality.accepted_value_violations(clean.staging_events(_silver(spark, root)))


def funnel_violations(spark: SparkSession, root: str) -> DataFrame:
    """Days where checkouts exceed add-to-carts."""
    return quality.funnel_violations(metrics.daily_funnel(_silver(spark, root)))


def negative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales mart rows with negative revenue."""
    return quality.negative_revenue(metrics.daily_revenue(_silver(spark, root), ordered=False))


def audit_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail of the eight audits."""
    from cartwheel.plans.marts import audit_verdicts as verdicts
    return verdicts(_silver(spark, root))


# ---- dead letters ----

def _dlq(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dead_letters")


def dlq_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Dead-lettered messages per error code."""
    return deadletters.dlq_error_breakdown(_dlq(spark, root))


def dlq_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of envelopes and of distinct messages behind them."""
    return deadletters.dlq_total(_dlq(spark, root))


def dlq_latest(spark: SparkSession, root: str) -> DataFrame:
    """The five most recent envelopes, oldest first."""
    return deadletters.dlq_latest(_dlq(spark, root))


def dlq_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per failure day and error code."""
    return deadletters.dlq_daily_trend(_dlq(spark, root))


def dlq_rate_alert(spark: SparkSession, root: str) -> DataFrame:
    """Whether dead letters exceed one percent of all messages read."""
    return deadletters.dlq_rate_alert(_dlq(spark, root), _bronze(spark, root), _silver(spark, root))


# ---- topic ----

def _topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_messages")


def read_topic_range(spark: SparkSession, root: str) -> DataFrame:
    """Messages after the last saved offset range of each partition."""
    return topic.read_topic_range(_topic(spark, root), read_table(spark, root, "ingest_offsets"))


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Each message's validation codes (empty for a valid message)."""
    return ingest.validate_events(_topic(spark, root))


def route_events(spark: SparkSession, root: str) -> DataFrame:
    """Each message labelled valid or invalid."""
    return ingest.route_events(_topic(spark, root))


def dead_letter_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes for the invalid messages, stamped with the current time."""
    _, invalid = ingest.split_routes(ingest.parse_messages(_topic(spark, root)))
    return ingest.dead_letter_envelopes(invalid)


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages as flat Bronze rows, stamped with the current time."""
    valid, _ = ingest.split_routes(ingest.parse_messages(_topic(spark, root), rule="bronze"))
    return ingest.flatten_events(valid)


def event_summaries(spark: SparkSession, root: str) -> DataFrame:
    """A readable summary line per valid message."""
    valid, _ = ingest.split_routes(ingest.parse_messages(_topic(spark, root)))
    return ingest.event_summaries(valid)


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: valid plus dead-lettered messages equal all messages."""
    parsed = ingest.parse_messages(_topic(spark, root), rule="bronze")
    out = parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.size("errors") == 0).alias("valid"),
        F.count_if(F.size("errors") > 0).alias("dead_lettered"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return out.select("partition", "messages", "valid", "dead_lettered",
                      ((F.col("valid") + F.col("dead_lettered")) == F.col("messages")).alias("balanced"),
                      "min_offset", "max_offset")


def retry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Bronze event ids with several copies in a day and how their amounts differ."""
    return quality.retry_conflicts(_bronze(spark, root))


def repeat_events_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per Silver day: events repeated from earlier days and the revenue they add."""
    return quality.repeat_events_by_day(_silver(spark, root))


def dlq_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Dead-lettered messages per source partition and error code."""
    return deadletters.dlq_by_partition(_dlq(spark, root))


def funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts and step rates per device and platform."""
    return metrics.funnel_by_device(_silver(spark, root))


def payment_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Failed against successful payments per event date and platform."""
    return metrics.payment_failure_rate(_silver(spark, root))


def dlq_replay_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of a replay: per original error code, how many dead-lettered
    messages would be replayed, are already loaded, or stay invalid."""
    from cartwheel.plans.replay import replay_by_code, replay_outcomes
    loaded = _bronze(spark, root).select("event_id").unionByName(_silver(spark, root).select("event_id"))
    return replay_by_code(replay_outcomes(_dlq(spark, root), loaded))


def shopper_journeys(spark: SparkSession, root: str) -> DataFrame:
    """How far each shopper came in the funnel, and when."""
    return shoppers.shopper_journeys(_silver(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's new shoppers who come back later."""
    return shoppers.cohort_retention(_silver(spark, root))


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten that most of its buyers also bought."""
    return shoppers.related_products(_silver(spark, root))


def message_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every key and JSON type in the topic, to notice new or changed fields."""
    return drift.message_fields(_topic(spark, root))


def column_drift(spark: SparkSession, root: str) -> DataFrame:
    """Bronze number columns that are distributed unlike the processing day before."""
    return drift.column_drift(_bronze(spark, root))


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and buyers per day and category, per day, per category and in total."""
    return sales.sales_totals(_silver(spark, root))


def unusual_sales_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose revenue is unusually low or high for their weekday."""
    return sales.unusual_sales_days(_silver(spark, root))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Sales days already reported that each load changed, and by how much."""
    return sales.revenue_restatements(_silver(spark, root))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products left in the cart and never paid for since."""
    return visits.abandoned_carts(_silver(spark, root))


def audit_loads(spark: SparkSession, root: str) -> DataFrame:
    """Whether every stored event was loaded once, by the offsets committed for its day."""
    return loads.audit_loads(_bronze(spark, root), _silver(spark, root), _dlq(spark, root), read_table(spark, root, "ingest_offsets"))
