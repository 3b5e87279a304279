"""Erasing one account's personal data from the stored layers, and handing it out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.timefmt import utc_date
from cartwheel.plans.parallel import run_together
from cartwheel.sources.deadletters import write_dead_letters


def owns_row(user_id: str, email: str) -> Column:
    """Whether a Bronze or Silver row belongs to the account; a null belongs to nobody."""
    return F.coalesce(F.col("user_id") == user_id, F.lit(False)) | F.coalesce(F.col("user_email") == email, F.lit(False))


def owns_letter(user_id: str, email: str) -> Column:
    """Whether a dead letter names the account between double quotes, in whole or broken JSON."""
    named = [F.coalesce(F.contains(F.col("original_event"), F.lit(f'"{value}"')), F.lit(False)) for value in (user_id, email)]
    return named[0] | named[1]


def erasure_counts(source: str, rows: DataFrame, day: Column, owned: Column) -> DataFrame:
    """Rows of each day before, of the account, and left."""
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(owned).alias("rows_erased"), F.count_if(~owned).alias("rows_left"),
    ).select(F.lit(source).alias("source"), "day", "rows_before", "rows_erased", "rows_left")


def erase_account(bronze: DataFrame, silver: DataFrame, dead_letters: DataFrame, user_id: str, email: str,
                  bronze_root: str, silver_root: str, dlq_root: str) -> DataFrame:
    """Write the three stores without the account's rows and report what was erased.

    The stores are written whole to folders of their own, never over what is
    being read, so a stop part-way loses nothing; point the readers at the new
    folders once the job has finished.
    """
    row, letter = owns_row(user_id, email), owns_letter(user_id, email)

    def rewrite(df: DataFrame, root: str):
        days = df.where(~row).hint("rebalance", "batch_date").write.mode("overwrite").partitionBy("batch_date")
        return lambda: days.parquet(root)

    run_together(rewrite(bronze, bronze_root), rewrite(silver, silver_root),
                 lambda: write_dead_letters(dead_letters.where(~letter), dlq_root, "kept"))
    return (erasure_counts("bronze_events", bronze, F.col("batch_date"), row)
            .unionByName(erasure_counts("silver_events", silver, F.col("batch_date"), row))
            .unionByName(erasure_counts("dead_letters", dead_letters, utc_date(F.col("failed_at")), letter)))


def export_account(messages: DataFrame, bronze: DataFrame, silver: DataFrame, dead_letters: DataFrame, user_id: str, email: str) -> DataFrame:
    """Everything stored about an account, by the offset that it came from.

    ``content`` has one line for each stored record: its table, then its fields
    or its text as it was received.
    """
    row = owns_row(user_id, email)
    text = messages.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), F.col("value").cast("string").alias("original_event"))

    def records(name: str, rows: DataFrame, content: Column) -> DataFrame:
        return rows.select("source_partition", "source_offset", F.lit(name).alias("found_in"), F.concat(F.lit(f"{name}: "), content).alias("content"))

    found = [records("event_messages", text.where(owns_letter(user_id, email)), F.col("original_event")),
             records("bronze_events", bronze.where(row), F.to_json(F.struct("*"))), records("silver_events", silver.where(row), F.to_json(F.struct("*"))),
             records("dead_letters", dead_letters.where(owns_letter(user_id, email)), F.to_json(F.struct("*")))]
    together = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
    return together.groupBy("source_partition", "source_offset").agg(
        F.array_sort(F.collect_set("found_in")).alias("found_in"), F.count("*").alias("records"),
        F.array_join(F.array_sort(F.collect_list("content")), "\n").alias("content"))


def _duck_counts(source: str, day: str, owned: str) -> str:
    return (f"select '{source}' as source, {day} as day, count(*)::bigint as rows_before, "
            f"(count(*) filter (where {owned}))::bigint as rows_erased, (count(*) filter (where not {owned}))::bigint as rows_left "
            f"from {source} group by all")


def erase_account_sql(user_id: str, email: str) -> str:
    """DuckDB statement of the report for one account."""
    row = f"(coalesce(user_id = '{user_id}', false) or coalesce(user_email = '{email}', false))"
    letter = f"""(coalesce(contains(original_event, '"{user_id}"') or contains(original_event, '"{email}"'), false))"""
    return " union all ".join([_duck_counts("bronze_events", "batch_date", row), _duck_counts("silver_events", "batch_date", row),
                               _duck_counts("dead_letters", "(failed_at at time zone 'UTC')::date", letter)])


def export_account_sql(user_id: str, email: str) -> str:
    """DuckDB statement of which records an export holds."""
    row = f"user_id = '{user_id}' or user_email = '{email}'"
    named = f"""contains(t, '"{user_id}"') or contains(t, '"{email}"')"""
    return f"""
with r as (select 'event_messages' as found_in, "partition" as p, "offset" as o from (select *, decode(value) as t from event_messages) where {named}
           union all select 'bronze_events', source_partition, source_offset from bronze_events where {row}
           union all select 'silver_events', source_partition, source_offset from silver_events where {row}
           union all select 'dead_letters', source_partition, source_offset from (select *, original_event as t from dead_letters) where {named})
select p as source_partition, o as source_offset, list_sort(list(distinct found_in)) as found_in, count(*)::bigint as records from r group by all"""
