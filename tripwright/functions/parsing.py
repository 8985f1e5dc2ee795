"""Parsing text columns of stored extracts: timestamps and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Duration text as pandas writes a timedelta: "D days [+]HH:MM:SS[.fffffffff]".
# The sign belongs to the days only: "-1 days +23:59:00" is minus 60 seconds.
DURATION_TEXT = r"^([-+]?[0-9]+) days \+?([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?$"


def timestamp_from_text(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a zone-less timestamp; null if invalid."""
    stamp = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return F.when(F.regexp_like(text, F.lit(TIMESTAMP_TEXT)), stamp)


def duration_seconds(text: Column) -> Column:
    """Seconds in a duration text; null for text of any other form."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    ok = F.regexp_like(t, F.lit(DURATION_TEXT))

    def part(i: int) -> Column:
        return F.regexp_extract(t, DURATION_TEXT, i)

    days = part(1).cast("double")
    clock = part(2).cast("double") * 3600 + part(3).cast("double") * 60 + part(4).cast("double")
    fraction = F.when(part(5) != "", F.concat(F.lit("0"), part(5)).cast("double")).otherwise(0.0)
    return F.when(ok, days * 86400 + clock + fraction)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as double; negative when end is earlier."""
    return F.timestamp_diff("SECOND", start, end).cast("double")
