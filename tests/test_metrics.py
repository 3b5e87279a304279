"""Aggregates on hand-built Silver rows: rounding, ties, nulls, empty input."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from cartwheel.operators import metrics
from tests.rows import silver_rows


def views_and_carts(spark, views, carts, product="Sepatu", category="Apparel", day=dt.date(2026, 2, 3)):
    rows = [{"event_type": "page_view", "product_name": product, "product_category": category, "date": day}
            for _ in range(views)]
    rows += [{"event_type": "add_to_cart", "product_name": product, "product_category": category, "date": day}
             for _ in range(carts)]
    return silver_rows(spark, rows)


def test_rounding_rules_differ_by_report(spark):
    df = views_and_carts(spark, 16, 1)
    funnel = {r.stage: r.conversion_rate_pct for r in metrics.conversion_funnel(df).collect()}
    assert funnel["add_to_cart"] == 6.2
    assert metrics.product_performance(df).first().cart_conversion_pct == 6.3
    assert metrics.daily_funnel(df).first().cart_rate_pct == 6.3


def test_zero_denominators(spark):
    df = views_and_carts(spark, 0, 3)
    funnel = metrics.conversion_funnel(df).collect()
    assert [r.conversion_rate_pct for r in funnel] == [None] * 4
    assert metrics.product_performance(df).first().cart_conversion_pct == 0.0
    assert metrics.daily_funnel(df).first().cart_rate_pct is None
    kpi = metrics.headline_kpis(metrics.revenue_by_category(df), metrics.conversion_funnel(df)).first()
    assert (kpi.total_revenue, kpi.total_orders, kpi.top_category, kpi.conversion_pct) == (0, 0, None, 0.0)


def test_empty_input(spark):
    df = silver_rows(spark, [])
    assert [(r.stage, r["count"]) for r in metrics.conversion_funnel(df).collect()] == [
        ("page_view", 0), ("add_to_cart", 0), ("checkout", 0), ("payment_success", 0)]
    assert metrics.revenue_by_category(df).count() == 0


def test_top_products_ties_go_to_lowest_ids(spark):
    rows = [{"event_type": "payment_success", "product_id": f"P0000{i}", "product_name": "X",
             "product_category": "C", "total_amount": 1000, "quantity": 1} for i in range(6, 0, -1)]
    got = [r.product_id for r in metrics.top_products(silver_rows(spark, rows)).collect()]
    assert got == ["P00001", "P00002", "P00003", "P00004", "P00005"]


def test_null_category_payment(spark):
    df = silver_rows(spark, [{"event_type": "payment_success", "product_id": "P1", "product_name": "N",
                              "product_category": None, "total_amount": 500, "date": dt.date(2026, 2, 1)}])
    assert metrics.revenue_by_category(df).count() == 0
    assert metrics.top_products(df).count() == 0
    assert metrics.product_performance(df).first().revenue == 500
    assert metrics.daily_revenue(df).first().total_revenue == 500
    recon = {r.source: r.matches_all_paid for r in metrics.revenue_reconciliation(df).collect()}
    assert recon == {"all_paid": True, "revenue_by_category": False, "product_performance": True,
                     "device_analysis": True, "daily_revenue": True}


def test_city_groups_as_stored_with_null_first_on_ties(spark):
    rows = [{"user_city": c, "user_id": u, "event_type": "page_view"}
            for c, u in [("Lumora", "u1"), (" lumora ", "u1"), (None, "u2"), (None, None)]]
    got = [(r.user_city, r.total_events, r.unique_users) for r in metrics.city_stats(silver_rows(spark, rows)).collect()]
    assert got == [(None, 2, 1), (" lumora ", 1, 1), ("Lumora", 1, 1)]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    import os
    from cartwheel.sources.tables import read_table
    silver = read_table(spark, os.path.join(data_dir, "sf0.01"), "silver_events")
    for build in (metrics.revenue_by_category, metrics.product_performance, metrics.daily_funnel):
        a = sorted(map(repr, build(silver).collect()))
        b = sorted(map(repr, build(silver.repartition(13, "user_id")).collect()))
        assert a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_approx_distinct_users_within_five_percent(spark, data_dir, scale):
    import os
    from cartwheel.sources.tables import read_table
    silver = read_table(spark, os.path.join(data_dir, scale), "silver_events")
    exact = {r.user_city: r.n for r in silver.groupBy("user_city").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.user_city: r.unique_users_estimate for r in metrics.approx_city_unique_users(silver).collect()}
    assert set(exact) == set(est)
    for city, n in exact.items():
        assert (est[city] == 0) if n == 0 else abs(est[city] - n) <= 0.05 * n


def test_one_batch_spanning_three_event_dates(spark):
    days = [dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)]
    rows = [{"event_type": "page_view", "date": d, "batch_date": dt.date(2026, 2, 4)} for d in days]
    assert sorted(r.date for r in metrics.daily_funnel(silver_rows(spark, rows)).collect()) == days


def test_null_event_time(spark):
    rows = [{"event_type": "page_view", "hour": None, "date": None},
            {"event_type": "page_view", "hour": 5, "date": dt.date(2026, 2, 1)}]
    df = silver_rows(spark, rows)
    assert [(r.hour, r.total_events) for r in metrics.hourly_activity(df).collect()] == [(5, 1)]
    funnel = {r.date: r.page_views for r in metrics.daily_funnel(df).collect()}
    assert funnel == {None: 1, dt.date(2026, 2, 1): 1}
