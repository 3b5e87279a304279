"""Dead-letter reports on a small made-up store."""

import datetime as dt

from cartwheel.operators import deadletters
from cartwheel.schemas import DEAD_LETTER

# Error codes per source offset, made up for the test.
CODES = {
    71: ["schema_mismatch"],
    74: ["missing_field:timestamp", "schema_mismatch"],
    75: ["malformed_json"],
    80: ["missing_field:timestamp", "missing_field:device"],
    93: ["schema_mismatch", "missing_field:device"],
    94: ["missing_field:user.city"],
}


def store(spark):
    rows = [("{}", codes, dt.datetime(2026, 3, 5, 12, i), "shop-events", 3, offset) for i, (offset, codes) in enumerate(CODES.items())]
    return spark.createDataFrame(rows, DEAD_LETTER)


def test_breakdown_total_and_latest(spark):
    dlq = store(spark)
    got = [(r.error_code, r["count"]) for r in deadletters.dlq_error_breakdown(dlq).collect()]
    assert got == [("schema_mismatch", 3), ("missing_field:device", 2), ("missing_field:timestamp", 2), ("malformed_json", 1),
                   ("missing_field:user.city", 1)]
    assert tuple(deadletters.dlq_total(dlq).first()) == (6, 6)
    assert [r.source_offset for r in deadletters.dlq_latest(dlq).collect()] == [74, 75, 80, 93, 94]


def test_repeated_codes_and_empty_errors(spark):
    at = dt.datetime(2026, 3, 1)
    dlq = spark.createDataFrame([("x", ["malformed_json", "malformed_json"], at, "t", 0, 1),
                                 ("y", None, at, "t", 0, 2), ("z", [], at, "t", 0, 2)], DEAD_LETTER)
    assert [(r.error_code, r["count"]) for r in deadletters.dlq_error_breakdown(dlq).collect()] == \
        [("malformed_json", 1)]
    assert tuple(deadletters.dlq_total(dlq).first()) == (3, 2)
