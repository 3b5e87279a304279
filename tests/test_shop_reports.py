"""Visits, active users, sales levels, unusual days and drift against plain statements, on made-up events."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cartwheel.operators import drift, sales, shoppers, visits
from cartwheel.plans import event_ids, user_summaries
from tests.rows import bronze_rows, collect_sorted, silver_rows

DAY = dt.date(2026, 2, 2)


def test_visits_equal_a_walk_over_each_users_events(spark):
    draw = random.Random(4)
    start = dt.datetime(2026, 2, 1, 22)
    kinds = ["page_view", "add_to_cart", "checkout", "payment_success", "payment_failed"]
    events = [(f"u{draw.randrange(6)}", start + dt.timedelta(minutes=draw.choice([0, 15, 30, 45]) + 30 * draw.randrange(90)), draw.choice(kinds)) for _ in range(400)]
    events += events[:50] + [(None, start, "page_view"), ("u1", None, "page_view"), ("u9", start, "payment_failed")]
    rows = silver_rows(spark, [{"user_id": u, "timestamp": t, "event_type": k} for u, t, k in events])
    wanted = []
    for user in {u for u, t, _ in events if u}:
        own = sorted((t, k) for u, t, k in events if u == user and t)
        visit = []
        for t, k in own + [(dt.datetime.max, None)]:
            if visit and t - visit[-1][0] > dt.timedelta(minutes=30):
                wanted.append((user, visit[0][0], visit[-1][0], *(stage in {kind for _, kind in visit} for stage in kinds[:4])))
                visit = []
            visit.append((t, k))
    found = visits.visits(rows)
    assert collect_sorted(found) == sorted(wanted)
    got = {r.start_date: r for r in visits.visit_funnel(found).collect()}
    for day in {w[1].date() for w in wanted}:
        own = [w for w in wanted if w[1].date() == day]
        assert (got[day].visits, got[day].viewed, got[day].paid) == (len(own), sum(w[3] for w in own), sum(w[6] for w in own))


def test_visits_shuffle_the_events_once(spark):
    at = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999)  # half hours before 1970 count down to it
    times = [at, at, at + dt.timedelta(minutes=30), at + dt.timedelta(minutes=60, microseconds=1)]
    found = visits.visits(silver_rows(spark, [{"user_id": "u", "timestamp": t, "event_type": None if t == at else "checkout"} for t in times]))
    assert collect_sorted(found) == [("u", times[0], times[2], False, False, True, False), ("u", times[3], times[3], False, False, True, False)]
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange") == 1


@pytest.mark.parametrize("at_once", [3, 7, 1000])
def test_related_products_count_every_buyer_however_many_products_they_bought(spark, at_once):
    draw = random.Random(9)
    bought = [("reseller", f"p{i}") for i in range(40)] + [(f"u{draw.randrange(12)}", f"p{draw.randrange(40)}") for _ in range(90)]
    events = [(u, p, "payment_success") for u, p in bought + bought[:30]]
    events += [(None, "p1", "payment_success"), ("u1", None, "payment_success"), ("u1", "p99", "page_view"), ("alone", "p77", "payment_success")]
    rows = silver_rows(spark, [{"user_id": u, "product_id": p, "event_type": k} for u, p, k in events])
    buyers = defaultdict(set)
    for user, product in bought:
        buyers[product].add(user)
    wanted = []
    for product, own in buyers.items():
        common = sorted((-len(own & theirs), other) for other, theirs in buyers.items() if other != product and own & theirs)
        wanted += [(product, place, other, -n) for place, (n, other) in enumerate(common[:10], 1)]
    assert collect_sorted(shoppers.related_products(rows, at_once=at_once)) == sorted(wanted)


def test_user_summaries_answer_any_range(spark, tmp_path):
    draw = random.Random(5)
    root = str(tmp_path)
    events = [(DAY + dt.timedelta(days=draw.randrange(40)), f"u{draw.randrange(3000)}", DAY + dt.timedelta(days=50 + k % 2)) for k in range(12_000)]
    events += [(DAY + dt.timedelta(days=60), None, DAY + dt.timedelta(days=50))]
    rows = silver_rows(spark, [{"date": d, "user_id": u, "batch_date": b} for d, u, b in events])
    for load in (50, 51, 51):  # a load that runs again changes nothing
        user_summaries.update_user_summaries(rows.where(rows.batch_date == DAY + dt.timedelta(days=load)), root)
    got = user_summaries.rolling_active_users(spark.read.parquet(f"{root}/by_date")).collect()
    assert {r.date for r in got} == {d for d, _, _ in events}
    for r in got:
        for days, value in ((1, r.users_1d), (7, r.users_7d), (28, r.users_28d)):
            exact = len({u for d, u, _ in events if u and r.date - dt.timedelta(days=days) < d <= r.date})
            assert value == pytest.approx(exact, rel=0.05) and (exact > 0 or value == 0)
    first, last = DAY + dt.timedelta(days=3), DAY + dt.timedelta(days=16)
    assert user_summaries.active_users(spark, root, first, last) == pytest.approx(len({u for d, u, _ in events if u and first <= d <= last}), rel=0.05)
    assert user_summaries.active_users(spark, root, dt.date(2020, 1, 1), dt.date(2020, 1, 2)) == 0


def test_new_ids_meet_history_without_a_shuffle(spark, tmp_path):
    root = f"{tmp_path}/ids"
    days = [DAY + dt.timedelta(days=k) for k in range(3)]
    rows = silver_rows(spark, [{"event_id": i, "batch_date": days[k]} for k, own in enumerate((["a", "b"], ["a", "c", "c"], ["a", "c", "d"])) for i in own])
    event_ids.add_ids(rows.where(rows.batch_date < days[2]), root, buckets=4)
    for _ in range(2):  # adding a day again replaces it
        event_ids.add_ids(rows.where(rows.batch_date == days[2]), root, buckets=4)
    found = event_ids.ids_loaded_before(spark, root, days[2])
    assert collect_sorted(found) == [("a", days[2], 1, days[0], 2), ("c", days[2], 1, days[1], 2)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a day too large to broadcast
    try:
        plan = event_ids.ids_loaded_before(spark, root, days[2])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_a_missing_category_differs_from_a_subtotal(spark):
    paid = [(DAY, None, "u1", 5), (DAY, "c", "u1", 7), (None, "c", None, 11)]
    rows = silver_rows(spark, [{"event_type": "payment_success", "date": d, "product_category": c, "user_id": u, "total_amount": a} for d, c, u, a in paid])
    got = {(r.level, r.date, r.product_category): tuple(r)[3:] for r in sales.sales_totals(rows).collect()}
    assert got == {("day_category", DAY, None): (1, 5, 1), ("day_category", DAY, "c"): (1, 7, 1), ("day_category", None, "c"): (1, 11, 0),
                   ("day", DAY, None): (2, 12, 1), ("day", None, None): (1, 11, 0), ("category", None, None): (1, 5, 1), ("category", None, "c"): (2, 18, 1),
                   ("total", None, None): (3, 23, 1)}
    assert collect_sorted(sales.sales_totals(rows.limit(0))) == [("total", None, None, 0, 0, 0)]


def test_a_planted_drop_is_found_and_later_days_change_nothing(spark):
    amounts = {DAY + dt.timedelta(days=k): 1000 * (1 + (k % 7)) + k for k in range(70)}
    drop, quiet = DAY + dt.timedelta(days=60), DAY + dt.timedelta(days=50)
    amounts[drop] = 10
    del amounts[quiet]
    rows = silver_rows(spark, [{"event_type": "payment_success", "date": d, "total_amount": a} for d, a in amounts.items()])
    got = {r.date: r for r in sales.unusual_sales_days(rows).collect()}
    assert len(got) == 70 and got[quiet].revenue == 0
    assert {d for d, r in got.items() if r.verdict == "low"} == {drop, quiet}
    assert got[DAY].weeks_used == 0 and got[DAY].baseline is None and got[DAY].verdict is None
    before = {r.date: r for r in sales.unusual_sales_days(rows.where(rows.date <= drop)).collect()}
    assert all(before[d] == got[d] for d in before)
    assert sales.unusual_sales_days(rows.limit(0)).collect() == []


def test_drift_is_the_largest_distance_between_running_shares(spark, monkeypatch):
    monkeypatch.setattr(drift, "BLOCK_VALUES", 7)  # shares are summed over many blocks
    draw = random.Random(6)
    days = {DAY + dt.timedelta(days=k): [(draw.choice([None, *range(-5, 60)]), draw.randrange(100) * (1000 if k == 3 else 1)) for _ in range(400)] for k in (0, 1, 3)}
    rows = bronze_rows(spark, [{"batch_date": d, "user_age": age, "total_amount": amount} for d, own in days.items() for age, amount in own])
    got = {(r.batch_date, r.column_name): r for r in drift.column_drift(rows).collect()}
    assert len(got) == 8
    for before, day in zip(list(days), list(days)[1:]):
        for k, name in enumerate(("user_age", "total_amount")):
            a, b = ([-10 ** 9 if v[k] is None else v[k] for v in days[d]] for d in (before, day))
            exact = max(abs(sum(v <= x for v in a) / 400 - sum(v <= x for v in b) / 400) for x in {*a, *b})
            assert got[day, name].distance == pytest.approx(exact) and got[day, name].previous_date == before
    assert [key for key, r in got.items() if r.drifted] == [(DAY + dt.timedelta(days=3), "total_amount")]


def test_restatements_sum_to_the_days_revenue(spark):
    draw = random.Random(7)
    rows = [{"event_type": "payment_success", "date": draw.choice([None, DAY, DAY + dt.timedelta(days=1)]), "total_amount": draw.randrange(9),
             "batch_date": DAY + dt.timedelta(days=draw.randrange(4))} for _ in range(60)]
    added, before = Counter(), defaultdict(int)
    for r in sorted(sales.revenue_restatements(silver_rows(spark, rows)).collect(), key=lambda r: r.batch_date):
        assert r.revenue_before == before[r.date] and r.restated == (added[r.date] > 0)
        before[r.date] += r.revenue_added
        added[r.date] += r.orders_added
    assert added == Counter(r["date"] for r in rows)
