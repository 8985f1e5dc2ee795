"""Run dates, monthly file names and daily file names.

A daily job runs for a run date D. It reads the monthly trip file named for
D's year and month and keeps trips whose pickup *day of month* equals D's
day, whatever the pickup's own month: a late 28 December trip stored in the
January file counts for 28 January. Over a range of dates the same rule
gives every stored trip exactly one run date: the day of its file's month
with the pickup's day number, or none when that day does not exist in the
month (31 in a 30-day month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FILE_PATTERN = r"yellow_tripdata_(\d{4})-(\d{2})\.csv"
MONTH_FILE_GLOB = "yellow_tripdata_*.csv"
DAILY_FILE_PATTERN = r"(\d{4})_(\d{2})_(\d{2})_df\.csv"


def as_date(value: str | dt.date) -> dt.date:
    """A run date from ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def previous_day(logical_date: str | dt.date) -> dt.date:
    """The data date of a scheduled run: its logical date minus one day."""
    return as_date(logical_date) - dt.timedelta(days=1)


def month_file_name(run_date: str | dt.date) -> str:
    """``yellow_tripdata_YYYY-MM.csv`` for the month of a run date."""
    d = as_date(run_date)
    return f"yellow_tripdata_{d.year:04d}-{d.month:02d}.csv"


def daily_file_name(run_date: str | dt.date) -> str:
    """``YYYY_MM_DD_df.csv``, the daily extract file of a run date."""
    d = as_date(run_date)
    return f"{d.year:04d}_{d.month:02d}_{d.day:02d}_df.csv"


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of every month that overlaps ``[start, end]``."""
    out = []
    cur = dt.date(start.year, start.month, 1)
    while cur <= end:
        out.append(cur)
        cur = dt.date(cur.year + (cur.month // 12), cur.month % 12 + 1, 1)
    return out


def month_files(start: dt.date, end: dt.date) -> list[str]:
    """Names of the monthly files whose rows can have a run date in range."""
    return [month_file_name(m) for m in month_starts(start, end)]


def file_month(source_file: Column) -> Column:
    """First day of the month named in a monthly file name, else null."""
    year = F.regexp_extract(source_file, MONTH_FILE_PATTERN, 1)
    month = F.regexp_extract(source_file, MONTH_FILE_PATTERN, 2)
    return F.try_to_date(F.concat_ws("-", year, month, F.lit("01")), "yyyy-MM-dd")


def daily_file_date(source_file: Column) -> Column:
    """The date named by a daily file ``YYYY_MM_DD_df.csv``; null if none."""
    text = F.regexp_extract(source_file, DAILY_FILE_PATTERN, 0)
    return F.try_to_date(F.substring(text, 1, 10), "yyyy_MM_dd")


def run_date_in_month(month_start: Column, day: Column) -> Column:
    """The date with day number ``day`` in the month starting at ``month_start``.

    Null when the month has no such day. ``date_add`` is used instead of
    ``make_date`` so that impossible days give null rather than an error.
    """
    fits = (day >= 1) & (day <= F.dayofmonth(F.last_day(month_start)))
    return F.when(fits, F.date_add(month_start, day - 1))


def trip_run_date(source_file: Column, pickup: Column) -> Column:
    """Run date of a stored trip: its file's month, its pickup's day number."""
    return run_date_in_month(file_month(source_file), F.dayofmonth(pickup))
