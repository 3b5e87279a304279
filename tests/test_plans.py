"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from cartwheel.plans import reports


def formatted(df) -> str:
    """The text of ``df.explain("formatted")``."""
    mode = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_filters_and_columns_reach_the_scan(spark, root):
    text = formatted(reports.revenue_by_category(spark, root))
    assert "EqualTo(event_type,payment_success)" in text
    assert "ReadSchema: struct<event_id:string,event_type:string,product_category:string,total_amount:bigint>" in text


def test_aggregates_combine_before_the_shuffle(spark, root):
    for build in (reports.city_stats, reports.product_performance, reports.daily_funnel):
        text = formatted(build(spark, root))
        assert "partial_" in text, build.__name__


def test_top_k_is_not_a_full_sort(spark, root):
    assert "TakeOrderedAndProject" in formatted(reports.top_products(spark, root))


def test_dedup_limits_each_group_before_the_shuffle(spark, root):
    text = formatted(reports.dedup_events(spark, root))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_topic_tail_read_prunes_the_scan_and_broadcasts_starts(spark, root):
    text = formatted(reports.read_topic_range(spark, root))
    assert "GreaterThanOrEqual(offset," in text
    assert "BroadcastHashJoin" in text


def test_no_python_in_the_hot_path(spark, root):
    for build in (reports.validate_events, reports.flatten_events, reports.event_summaries,
                  reports.clean_events, reports.check_failure_rates):
        text = formatted(build(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, build.__name__


def test_validation_runs_in_generated_code(spark, root):
    df = reports.validate_events(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    projects = [line.strip(" +-:") for line in plan.split("\n") if "Project [" in line]
    assert projects and all(p.startswith("*(") for p in projects), projects


def _shuffles(spark, df) -> int:
    import re
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)",
                          df._jdf.queryExecution().executedPlan().toString()))


@pytest.mark.parametrize("name, most", [("revenue_reconciliation", 5), ("audit_verdicts", 5),
                                        ("dlq_rate_alert", 3), ("headline_kpis", 3), ("validate_events", 0),
                                        ("null_violations", 0), ("daily_funnel", 1)])
def test_shuffle_budget(spark, root, name, most):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _shuffles(spark, getattr(reports, name)(spark, root)) <= most
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
