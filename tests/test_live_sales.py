"""Live sales over several micro-batches and a restart; all messages are made up for the test."""

import datetime as dt
import json

from cartwheel.schemas import TOPIC
from cartwheel.streaming.live_sales import new_first_copies, read_live_sales, start_live_sales


def message(offset, event_id, amount, kind="payment_success", category="Toys", at="2030-01-02T03:04:05", partition=0):
    event = {"event_id": event_id, "event_type": kind, "timestamp": at, "session_id": "s", "device": "d", "platform": "p",
             "user": {"user_id": "u", "name": "n", "email": "e", "city": "c", "age": 30},
             "product": {"id": "i", "name": "n", "price": 1, "category": category}, "quantity": 1, "total_amount": amount}
    return "t", partition, offset, dt.datetime(2030, 1, 2), bytearray(json.dumps(event).encode())


def test_each_order_counts_once_however_it_arrives(spark, tmp_path):
    batches = [
        [message(5, "a", 100), message(6, "a", 150), message(7, None, 7), message(8, None, 7)],
        [message(2, "a", 90, category="Books"), message(3, "b", 10, at="no time"), message(4, "c", 20, category=None)],
        [message(1, "b", None, kind="checkout"), message(9, "c", 99), message(0, "d", None)],
    ]
    source = str(tmp_path / "topic")

    def drain(rows):
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(source)
        for query in start_live_sales(spark.readStream.schema(TOPIC).parquet(source), str(tmp_path / "sales"), str(tmp_path / "state")):
            query.awaitTermination()
        return {(str(r.date), r.product_category): (r.total_orders, r.total_revenue) for r in read_live_sales(spark, str(tmp_path / "sales")).collect()}

    day = "2030-01-02"
    assert drain(batches[0]) == {(day, "Toys"): (3, 114)}
    assert drain(batches[1]) == {(day, "Toys"): (2, 14), (day, "Books"): (1, 90), ("None", "Toys"): (1, 10), (day, None): (1, 20)}
    assert drain(batches[2]) == {(day, "Toys"): (3, 14), (day, "Books"): (1, 90), (day, None): (1, 20)}


def test_an_order_is_taken_back_once_when_ever_earlier_copies_arrive(spark, tmp_path):
    batches = [
        ([message(9, "a", 9), message(9, "b", 5, kind="checkout", partition=1), message(9, "c", 1, partition=1)], (2, 10)),
        ([message(8, "a", 8, kind="checkout"), message(8, "b", 4)], (2, 5)),
        ([message(7, "a", 7, kind="checkout"), message(9, "b", 3, partition=2), message(8, "c", 2), message(7, "c", 3)], (2, 7)),
        ([message(6, "a", 6), message(6, "c", 1, kind="checkout")], (2, 10)),
    ]
    source = str(tmp_path / "topic")
    for rows, expected in batches:
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(source)
        for query in start_live_sales(spark.readStream.schema(TOPIC).parquet(source), str(tmp_path / "sales"), str(tmp_path / "state")):
            query.awaitTermination()
        assert [(r.total_orders, r.total_revenue) for r in read_live_sales(spark, str(tmp_path / "sales")).collect()] == [expected]


def test_first_copies_are_found_without_a_python_call_for_each_event(spark, tmp_path):
    spark.createDataFrame([message(1, "a", 1)], TOPIC).write.parquet(str(tmp_path / "topic"))
    plan = new_first_copies(spark.readStream.schema(TOPIC).parquet(str(tmp_path / "topic")))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan
