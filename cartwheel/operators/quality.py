"""Data-quality rules: the gate before Silver and the audits after the marts.

The gate treats a null type as invalid and repeated null ids as duplicates;
the audits ignore nulls in both cases.  Both families are kept, each with
its own null rule.

All gate checks of all days come from one ``groupBy("batch_date").agg``
pass: a wide row of counts per day, turned into one row per check with
``inline``.  The run summary is derived from the same wide row, so the
failing checks keep their fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.arrays import present
from cartwheel.schemas import EVENT_TYPES

REQUIRED_COLUMNS = ("event_id", "event_type", "timestamp", "total_amount")
AMOUNT_RANGE = (0, 100_000_000)
QUANTITY_RANGE = (0, 1000)


@dataclass(frozen=True)
class Check:
    """A gate check: a name, a description, and how to count failing rows.

    ``failing`` is an aggregate expression giving the number of failing rows
    of a group; ``details`` turns that number into a short text.
    """

    name: str
    description: str
    failing: Column
    details: str


def _outside(col: str, lo: int, hi: int) -> Column:
    return ~F.coalesce(F.col(col).between(lo, hi), F.lit(False))


def invalid_type() -> Column:
    """True when ``event_type`` is null or not exactly one of the five types."""
    return ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))


#: The gate's checks in report order; each name says what is wrong with which column.
GATE_CHECKS = (*(f"column_exists:{column}" for column in REQUIRED_COLUMNS), "null:event_id", "null:event_type", "duplicate:event_id",
               "invalid_value:event_type", "out_of_range:total_amount", "out_of_range:quantity", "unparseable:timestamp")
#: ``{n}`` becomes the number of failing rows.
DETAILS = "failing rows: {n}"


def describe(name: str) -> str:
    """What a check asks of its column, as a condition that a good row meets."""
    kind, _, column = name.partition(":")
    lo, hi = AMOUNT_RANGE if column == "total_amount" else QUANTITY_RANGE
    return {"column_exists": f"{column} in columns", "null": f"{column} is not null", "duplicate": f"{column} distinct within batch_date",
            "invalid_value": f"{column} in ({', '.join(EVENT_TYPES)})", "out_of_range": f"{lo} <= {column} <= {hi}",
            "unparseable": f"{column} null or parsed"}[kind]


def row_failure(name: str) -> Column:
    """Whether one row fails the row-level check ``name`` (never null)."""
    kind, _, col = name.partition(":")
    if kind == "null":
        return F.col(col).isNull()
    if kind == "invalid_value":
        return invalid_type()
    if kind == "out_of_range":
        lo, hi = AMOUNT_RANGE if col == "total_amount" else QUANTITY_RANGE
        return _outside(col, lo, hi)
    if kind == "unparseable":
        return F.col("raw_timestamp").isNotNull() & F.col("timestamp").isNull()
    raise ValueError(f"{name} is not a row-level check")


# Checks that look at one row on its own, in report order (the quarantine's codes).
ROW_CHECKS = tuple(name for name in GATE_CHECKS
                   if not name.startswith(("column_exists:", "duplicate:")))


def offending_values(cleaned: DataFrame) -> DataFrame:
    """The values that fail each row-level check of each day, with their number of rows.

    A time that can't be read is listed as its text; null is a value of its own.
    """
    def held(name: str) -> Column:
        col = name.partition(":")[2]
        return F.col("raw_timestamp" if col == "timestamp" else col).cast("string")

    found = F.array(*[F.when(row_failure(name), F.struct(F.lit(name).alias("check"), held(name).alias("value"))) for name in ROW_CHECKS])
    return (cleaned.select("batch_date", F.explode(found).alias("found")).where("found is not null")
            .groupBy("batch_date", "found.check", "found.value").agg(F.count(F.lit(1)).alias("failed_rows")))


def _failing(name: str, present: set[str]) -> Column:
    kind, _, col = name.partition(":")
    if kind == "column_exists":
        return F.lit(0).cast("bigint") if col in present else F.count(F.lit(1))
    if kind == "duplicate":
        # Rows minus distinct ids, all nulls counting as one id.  Counting the
        # plain column keeps the distinct step keyed on (day, id), which the
        # deduplication has already partitioned the rows by: no extra shuffle.
        any_null = F.max(F.when(F.col(col).isNull(), F.lit(1)).otherwise(F.lit(0)))
        return F.count(F.lit(1)) - F.count_distinct(col) - any_null
    return F.count_if(row_failure(name))


def gate_checks(columns: Sequence[str]) -> list[Check]:
    """The eleven gate checks in report order, for a frame with ``columns``.

    The frame is the cleaned day and must carry ``raw_timestamp`` (the
    timestamp text before parsing) for the parse check.  A missing required
    column fails its existence check with every row counted.
    """
    return [Check(name, describe(name), _failing(name, set(columns)), DETAILS) for name in GATE_CHECKS]


def _with_missing_columns(df: DataFrame) -> DataFrame:
    """Add absent checked columns as nulls, so a missing column fails its
    dependent checks instead of stopping the evaluation."""
    need = ("event_id", "event_type", "total_amount", "quantity", "timestamp", "raw_timestamp")
    missing = {c: F.lit(None).cast("string") for c in need if c not in df.columns}
    return df.withColumns(missing) if missing else df


def check_counts(cleaned: DataFrame, checks: list[Check] | None = None,
                 by: str = "batch_date") -> DataFrame:
    """One wide row per day: ``records`` and one failing-row count per check."""
    checks = checks or gate_checks(cleaned.columns)
    df = _with_missing_columns(cleaned)
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("records"),
                              *[c.failing.cast("bigint").alias(c.name) for c in checks])


def check_results(counts: DataFrame, checks: list[Check], by: str = "batch_date") -> DataFrame:
    """One row per (day, check): status PASS / FAIL, details and counts."""
    rows = F.array(*[
        F.struct(F.lit(c.name).alias("check"), F.lit(c.description).alias("description"),
                 F.col(f"`{c.name}`").alias("failed_rows"), F.lit(c.details).alias("_details"))
        for c in checks])
    out = counts.select(by, "records", F.inline(rows))
    details = F.replace(F.col("_details"), F.lit("{n}"), F.col("failed_rows").cast("string"))
    return out.select(
        by, "check", "description",
        F.when(F.col("failed_rows") == 0, "PASS").otherwise("FAIL").alias("status"),
        details.alias("details"), "failed_rows", "records")


def check_summary(counts: DataFrame, checks: list[Check], layer: str = "silver",
                  by: str = "batch_date") -> DataFrame:
    """One row per day: totals of passed and failed checks and the verdict."""
    failed = present(*[F.when(F.col(f"`{c.name}`") > 0, F.lit(c.name)) for c in checks])
    n = len(checks)
    out = counts.select(F.lit(layer).alias("layer"), by, "records", failed.alias("failed_checks"))
    n_failed = F.size("failed_checks")
    return out.select(
        "layer", by, "records", F.lit(n).alias("checks_total"),
        (F.lit(n) - n_failed).cast("int").alias("checks_passed"),
        n_failed.cast("int").alias("checks_failed"),
        F.when(n_failed == 0, "PASSED").otherwise("FAILED").alias("overall"),
        "failed_checks")


def failure_rates(results: DataFrame) -> DataFrame:
    """Percentage of failing rows for each row-level check (unrounded)."""
    return results.where(~F.col("check").startswith("column_exists:")).select(
        "batch_date", "check", "failed_rows", "records",
        F.when(F.col("records") != 0,
               F.col("failed_rows").cast("double") / F.col("records") * F.lit(100.0))
        .alias("failure_pct"))


def row_codes() -> Column:
    """The gate's row-level failures of one row, as codes in check order."""
    return present(*[F.when(row_failure(name), F.lit(name)) for name in ROW_CHECKS])


# ---- audits after the marts (nulls are ignored where the gate counts them) ----

AUDITED_NOT_NULL = ("event_id", "event_type", "user_id", "total_amount")


def null_violations(silver: DataFrame, columns=AUDITED_NOT_NULL) -> DataFrame:
    """One row per (audited column, row) where the column is null, in one scan."""
    names = present(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (silver.select(F.explode(names).alias("audited_column"), "event_id", "batch_date",
                          "source_partition", "source_offset"))


NULL_VIOLATIONS_SQL = "\nunion all\n".join(
    f"select '{c}' as audited_column, event_id, batch_date, source_partition, source_offset "
    f"from silver_events where {c} is null" for c in AUDITED_NOT_NULL)


def unique_violations(staging: DataFrame) -> DataFrame:
    """Non-null event ids carried by more than one row, with their row count."""
    return (staging.where(F.col("event_id").isNotNull()).groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
            .select(F.col("event_id").alias("unique_field"), "n_records"))


UNIQUE_VIOLATIONS_SQL = """
select event_id as unique_field, count(*)::bigint as n_records from silver_events
where event_id is not null group by event_id having count(*) > 1
"""


def accepted_value_violations(staging: DataFrame, values=EVENT_TYPES) -> DataFrame:
    """Non-null event types outside the accepted list, with their row count."""
    return (staging.where(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*values))
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.col("event_type").alias("value_field"), "n_records"))


ACCEPTED_VALUE_VIOLATIONS_SQL = """
select event_type as value_field, count(*)::bigint as n_records from silver_events
where event_type is not null
  and event_type not in ('page_view', 'add_to_cart', 'checkout', 'payment_success', 'payment_failed')
group by event_type
"""


def funnel_violations(daily_funnel: DataFrame) -> DataFrame:
    """Days of the funnel mart where checkouts exceed add-to-carts."""
    return daily_funnel.where(F.col("checkouts") > F.col("add_to_carts")).select(
        "date", "page_views", "add_to_carts", "checkouts", "purchases", "failed_payments")


FUNNEL_VIOLATIONS_SQL = """
select "date",
       count(*) filter (where event_type = 'page_view')::bigint as page_views,
       count(*) filter (where event_type = 'add_to_cart')::bigint as add_to_carts,
       count(*) filter (where event_type = 'checkout')::bigint as checkouts,
       count(*) filter (where event_type = 'payment_success')::bigint as purchases,
       count(*) filter (where event_type = 'payment_failed')::bigint as failed_payments
from silver_events group by "date"
having count(*) filter (where event_type = 'checkout') > count(*) filter (where event_type = 'add_to_cart')
"""


def negative_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Rows of the sales mart with negative revenue."""
    return daily_revenue.where(F.col("total_revenue") < 0)


NEGATIVE_REVENUE_SQL = """
select * from (
  select "date", product_category, product_name, count(*)::bigint as total_orders,
         sum(total_amount)::bigint as total_revenue,
         sum(total_amount)::double / count(*) as avg_order_value,
         sum(quantity)::bigint as total_units_sold
  from silver_events where event_type = 'payment_success'
  group by "date", product_category, product_name) where total_revenue < 0
"""


def audit_verdicts(violations: dict[str, DataFrame]) -> DataFrame:
    """Per audit: the number of violating rows and whether to warn or fail.

    ``violations`` maps audit names to violation relations, which are
    counted one by one; :func:`stacked_audit_verdicts` counts them together.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test"), "failures")
             for name, df in violations.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    flag = F.col("failures") != 0
    return out.select("test", "failures", flag.alias("should_warn"), flag.alias("should_error"))


def stacked_audit_verdicts(silver: DataFrame, violations: dict[str, DataFrame],
                           columns=AUDITED_NOT_NULL) -> DataFrame:
    """Verdicts of the not-null audits on ``silver`` and of the given
    violation relations, counted together.

    Every violation row is reduced to its audit name, all are stacked, and
    one global aggregation counts them per audit, so the audits cost one
    shuffle each for their own grouping plus one in total for the counts.
    """
    names = [f"not_null_{c}" for c in columns] + list(violations)
    nulls = silver.select(F.explode(present(*[F.when(F.col(c).isNull(), F.lit(f"not_null_{c}"))
                                              for c in columns])).alias("test"))
    stacked = nulls
    for name, df in violations.items():
        stacked = stacked.unionByName(df.select(F.lit(name).alias("test")))
    counts = stacked.agg(*[F.count_if(F.col("test") == n).alias(n) for n in names])
    rows = F.array(*[F.struct(F.lit(n).alias("test"), F.col(f"`{n}`").alias("failures")) for n in names])
    flag = F.col("failures") != 0
    return counts.select(F.inline(rows)).select("test", "failures", flag.alias("should_warn"),
                                                flag.alias("should_error"))


AUDIT_VERDICTS_SQL = f"""
with n as (
  select 'not_null_event_id' as test, count(*) filter (where event_id is null) as failures from silver_events
  union all select 'not_null_event_type', count(*) filter (where event_type is null) from silver_events
  union all select 'not_null_user_id', count(*) filter (where user_id is null) from silver_events
  union all select 'not_null_total_amount', count(*) filter (where total_amount is null) from silver_events
  union all select 'unique_event_id', count(*) from ({UNIQUE_VIOLATIONS_SQL})
  union all select 'accepted_values_event_type', count(*) from ({ACCEPTED_VALUE_VIOLATIONS_SQL})
  union all select 'funnel_consistency', count(*) from ({FUNNEL_VIOLATIONS_SQL})
  union all select 'no_negative_revenue', count(*) from ({NEGATIVE_REVENUE_SQL}))
select test, failures::bigint as failures, failures <> 0 as should_warn, failures <> 0 as should_error from n
"""


# ---- runbook diagnostics ----

def profile_columns(df: DataFrame) -> DataFrame:
    """Type name and null count of every column, from one aggregation pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                      for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("null_count"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(rows), F.col("_total").alias("total_rows"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value of ``col``, most frequent first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(col)))


VALUE_COUNTS_EVENT_TYPE_SQL = """
select event_type, count(*)::bigint as count from bronze_events where event_type is not null
group by event_type order by count desc, event_type
"""


def _duck_count_failing() -> list[str]:
    """DuckDB aggregate per gate check, in check order, over a cleaned relation
    that also carries ``raw_timestamp``."""
    types = ", ".join(f"'{t}'" for t in EVENT_TYPES)
    return ["0"] * 4 + [
        "count(*) filter (where event_id is null)",
        "count(*) filter (where event_type is null)",
        "count(*) - count(distinct event_id) - max(case when event_id is null then 1 else 0 end)",
        f"count(*) filter (where not coalesce(event_type in ({types}), false))",
        f"count(*) filter (where not coalesce(total_amount between {AMOUNT_RANGE[0]} and {AMOUNT_RANGE[1]}, false))",
        f"count(*) filter (where not coalesce(quantity between {QUANTITY_RANGE[0]} and {QUANTITY_RANGE[1]}, false))",
        "count(*) filter (where raw_timestamp is not null and \"timestamp\" is null)",
    ]


def duck_check_results(cleaned: str) -> str:
    """DuckDB statement of the per-day check results over relation ``cleaned``."""
    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"
    counts = _duck_count_failing()
    aggs = ", ".join(f"({c})::bigint as n{i}" for i, c in enumerate(counts))
    branches = "\nunion all ".join(
        f"select batch_date, records, {i} as i, {q(name)} as \"check\", {q(describe(name))} as description, "
        f"n{i} as n, {q(DETAILS)} as details_t from k"
        for i, name in enumerate(GATE_CHECKS))
    return f"""
k as (select batch_date, count(*)::bigint as records, {aggs} from {cleaned} group by batch_date),
r as ({branches})
select batch_date, "check", description, case when n = 0 then 'PASS' else 'FAIL' end as status,
       replace(details_t, '{{n}}', n::varchar) as details, n as failed_rows, records
from r"""


def duck_profile(table: str, schema) -> str:
    """DuckDB statement of :func:`profile_columns` for a table of ``schema``."""
    return "\nunion all ".join(
        f"select '{f.name}' as column_name, '{f.dataType.simpleString()}' as data_type, "
        f"count(*) filter (where \"{f.name}\" is null)::bigint as null_count, count(*)::bigint as total_rows "
        f"from {table}" for f in schema.fields)


# ---- duplicate diagnostics ----

def retry_conflicts(bronze: DataFrame) -> DataFrame:
    """Event ids that occur more than once in a Bronze day, with how their
    copies differ: the number of copies, of distinct amounts, the amount of
    the copy that deduplication keeps (lowest partition and offset) and the
    largest amount seen.  Null ids are left out (the gate reports them)."""
    first = F.min_by("total_amount", F.struct("source_partition", "source_offset"))
    return (bronze.where(F.col("event_id").isNotNull())
            .groupBy("batch_date", "event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("total_amount").alias("distinct_amounts"),
                 first.alias("kept_amount"), F.max("total_amount").alias("max_amount"))
            .where(F.col("copies") > 1))


RETRY_CONFLICTS_SQL = """
select batch_date, event_id, count(*)::bigint as copies, count(distinct total_amount)::bigint as distinct_amounts,
       arg_min_null(total_amount, (source_partition, source_offset)) as kept_amount, max(total_amount) as max_amount
from bronze_events where event_id is not null
group by batch_date, event_id having count(*) > 1
"""


def repeat_events_by_day(silver: DataFrame) -> DataFrame:
    """Per processing day: events, events whose id was already loaded on an
    earlier day, and the payment revenue those repeats add to the marts.

    Copies are first combined per (event id, day), so the window that finds
    each id's first day sees at most one row per day, however often a
    producer retried one event.
    """
    from pyspark.sql import Window
    per_day = silver.groupBy("event_id", "batch_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("event_type") == "payment_success", F.col("total_amount"))
              .otherwise(F.lit(0).cast("bigint"))).alias("paid"))
    first_day = F.min("batch_date").over(Window.partitionBy("event_id"))
    marked = per_day.withColumn("repeat", F.col("batch_date") > first_day)
    return marked.groupBy("batch_date").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(F.col("repeat"), F.col("n"))), F.lit(0)).cast("bigint").alias("repeated_events"),
        F.coalesce(F.sum(F.when(F.col("repeat"), F.col("paid"))), F.lit(0)).cast("bigint").alias("repeated_revenue"))


REPEAT_EVENTS_BY_DAY_SQL = """
with f as (select event_id, min(batch_date) as first_day from silver_events group by event_id)
select s.batch_date, count(*)::bigint as events,
       count(*) filter (where s.batch_date > f.first_day)::bigint as repeated_events,
       coalesce(sum(case when s.batch_date > f.first_day and event_type = 'payment_success'
                         then total_amount else 0 end), 0)::bigint as repeated_revenue
from silver_events s join f on s.event_id = f.event_id
group by s.batch_date
"""


def _bronze_profile_sql() -> str:
    from cartwheel.schemas import BRONZE
    return duck_profile("bronze_events", BRONZE)


PROFILE_COLUMNS_SQL = _bronze_profile_sql()
