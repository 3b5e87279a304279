"""Small hand-built inputs for tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cartwheel.schemas import BRONZE, SILVER, TOPIC

BASE_EVENT = {"event_type": "checkout", "total_amount": 48500, "product": {"name": "Lantern"}, "user": {"name": "Ottla"}}


def full_event(**overrides):
    """A complete event with every field the Bronze layer needs."""
    e = {"event_id": "e-1", "event_type": "payment_success", "timestamp": "2026-03-08T10:11:12.123456",
         "session_id": "s-1", "device": "mobile", "platform": "android",
         "user": {"user_id": "u_000000000001", "name": "Budi", "email": "budi@example.test", "city": "Lumora",
                  "age": 30},
         "product": {"id": "P00001", "name": "Sepatu", "price": 75000, "category": "Apparel"},
         "quantity": 2, "total_amount": 150000}
    e.update(overrides)
    return e


def messages(spark, texts, partition=0, first_offset=0, topic="shop-events"):
    """Topic messages from texts (str, dict, or None for a tombstone)."""
    rows = []
    for i, t in enumerate(texts):
        if isinstance(t, dict):
            t = json.dumps(t, ensure_ascii=False)
        value = None if t is None else bytearray(t.encode("utf-8"))
        rows.append((topic, partition, first_offset + i, dt.datetime(2026, 3, 8, 1, 0, i % 60), value))
    return spark.createDataFrame(rows, TOPIC)


def bronze_rows(spark, rows):
    """Bronze rows from dicts; missing columns are null."""
    names = BRONZE.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], BRONZE)


def silver_rows(spark, rows):
    """Silver rows from dicts; missing columns are null except the required ones."""
    names = SILVER.fieldNames()
    filled = []
    for i, r in enumerate(rows):
        r = {"event_id": f"e-{i}", "quantity": 0, "total_amount": 0, "is_transaction": False,
             "batch_date": dt.date(2026, 2, 1), "ingested_at": dt.datetime(2026, 2, 1, 6),
             "source_partition": 0, "source_offset": i, **r}
        filled.append(tuple(r.get(c) for c in names))
    return spark.createDataFrame(filled, SILVER)


def collect_sorted(df, *cols):
    return [tuple(r) for r in df.orderBy(*[F.col(c) for c in cols]).collect()] if cols else \
        sorted(tuple(r) for r in df.collect())
