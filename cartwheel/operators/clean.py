"""Bronze to Silver: deduplicate, type and enrich events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.timefmt import parse_event_time
from cartwheel.schemas import STAGING_COLUMNS, TRANSACTION_TYPES


def dedup_events(df: DataFrame, keys=("batch_date", "event_id"),
                 order=("source_partition", "source_offset")) -> DataFrame:
    """Keep the first row per ``keys``; first means the smallest ``order``.

    All null ids of a day form one group, as in the gate's uniqueness rule.
    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key: a hot key, such
    as a day's null ids, cannot pile its rows onto one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_events(df: DataFrame, keep_raw_timestamp: bool = False) -> DataFrame:
    """Type and enrich Bronze rows, one output row per input row.

    Parses ``timestamp`` and ``ingested_at`` to ``timestamp_ntz`` (bad text
    gives null), derives ``hour`` and ``date`` from event time, turns null
    ``quantity`` and ``total_amount`` into 0 and sets ``is_transaction`` for
    the four non-view types.  ``keep_raw_timestamp`` keeps the original text
    as ``raw_timestamp`` for the gate's parse check.
    """
    ts = parse_event_time(F.col("timestamp"))
    typed = df.withColumn("raw_timestamp", F.col("timestamp")) if keep_raw_timestamp else df
    typed = typed.withColumns({
        "timestamp": ts,
        "ingested_at": parse_event_time(F.col("ingested_at")),
        "quantity": F.coalesce(F.col("quantity"), F.lit(0).cast("bigint")),
        "total_amount": F.coalesce(F.col("total_amount"), F.lit(0).cast("bigint")),
    })
    typed = typed.withColumns({
        "hour": F.hour("timestamp"),
        "date": F.to_date("timestamp"),
        "is_transaction": F.coalesce(F.col("event_type").isin(*TRANSACTION_TYPES), F.lit(False)),
    })
    event_cols = [c for c in df.columns if c not in ("ingested_at", "batch_date", "source_partition",
                                                     "source_offset")]
    lineage = [c for c in ("batch_date", "source_partition", "source_offset") if c in df.columns]
    extra = ["raw_timestamp"] if keep_raw_timestamp else []
    return typed.select(*event_cols, "ingested_at", "hour", "date", "is_transaction", *lineage, *extra)


def staging_events(silver: DataFrame) -> DataFrame:
    """The 20-column staging relation that the marts and audits read."""
    return silver.select(*STAGING_COLUMNS)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union by column name: duplicates and nulls are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- DuckDB statements of the same steps ----

_DUCK_TIME = (r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
              r"(?:Z|[+-]\d{2}:\d{2})?\z'")


def duck_event_time(col: str) -> str:
    """DuckDB expression parsing event-time text like :func:`parse_event_time`."""
    return (f"case when regexp_matches({col}, {_DUCK_TIME}) then try_cast("
            f"regexp_extract({col}, {_DUCK_TIME}, 1) || ' ' || regexp_extract({col}, {_DUCK_TIME}, 2)"
            f" as timestamp) end")


DEDUP_EVENTS_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by batch_date, event_id
                               order by source_partition, source_offset) as rn
  from bronze_events) where rn = 1
"""


def duck_clean(source: str) -> str:
    """DuckDB statement of :func:`clean_events` over relation ``source``."""
    ts = duck_event_time('"timestamp"')
    return f"""
select event_id, event_type, {ts} as "timestamp", session_id, device, platform, user_id, user_name,
       user_email, user_city, user_age, product_id, product_name, product_price, product_category,
       coalesce(quantity, 0) as quantity, coalesce(total_amount, 0) as total_amount,
       {duck_event_time('ingested_at')} as ingested_at, hour({ts})::int as hour, ({ts})::date as "date",
       coalesce(event_type in ('add_to_cart', 'checkout', 'payment_success', 'payment_failed'), false)
         as is_transaction,
       batch_date, source_partition, source_offset
from {source}"""


CLEAN_EVENTS_SQL = duck_clean("bronze_events")

STAGING_EVENTS_SQL = f"select {', '.join(chr(34) + c + chr(34) for c in STAGING_COLUMNS)} from silver_events"

UNION_BATCHES_SQL = f"select * from silver_events union all ({CLEAN_EVENTS_SQL})"
