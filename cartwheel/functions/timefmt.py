"""Event-time parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, 'T' or space, time with up to six fraction digits, optional zone suffix.
# Anchored with \z (the very end), since $ would also accept a trailing line break.
EVENT_TIME_PATTERN = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
                      r"(?:Z|[+-]\d{2}:\d{2})?\z")
_MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """Parse zone-less event time text to ``timestamp_ntz``.

    Accepts ``yyyy-MM-dd`` then ``T`` or a space, ``HH:mm:ss`` with an optional
    fraction of up to six digits, and an optional ``Z`` / ``+hh:mm`` suffix
    that is ignored: the wall-clock time is kept as written.  Anything else,
    including impossible dates, gives null instead of failing the job.
    """
    wall = F.concat(F.regexp_extract(text, EVENT_TIME_PATTERN, 1), F.lit(" "),
                    F.regexp_extract(text, EVENT_TIME_PATTERN, 2))
    return F.when(text.rlike(EVENT_TIME_PATTERN), wall.try_cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
