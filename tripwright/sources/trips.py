"""Reading typed trip records and selecting the trips of run dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.dates import (
    as_date,
    month_file_name,
    month_files,
    month_starts,
    run_date_in_month,
)
from tripwright.schemas import TRIP_SCHEMA


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Typed trip records: the 18 trip columns plus ``source_file``.

    The schema is given, not inferred, so a drifted file fails loudly
    instead of being read with other types.
    """
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def scan_month_file(trips: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Rows of the monthly file a run date names, tagged with ``source_month``.

    The file name test is an equality on ``source_file``, which Spark pushes
    into the Parquet scan (and prunes whole partitions when the table is
    partitioned by file).
    """
    d = as_date(run_date)
    name = month_file_name(d)
    return trips.where(F.col("source_file") == F.lit(name)).withColumn(
        "source_month", F.lit(dt.date(d.year, d.month, 1))
    )


def select_run_dates(
    trips: DataFrame,
    start: str | dt.date,
    end: str | dt.date | None = None,
    *,
    date_match: str = "day_of_month",
) -> DataFrame:
    """Trips of every run date in ``[start, end]``, with a ``run_date`` column.

    ``date_match="day_of_month"`` (the default) keeps a file's trips by pickup
    day number, so late rows of other months count for the run date.
    ``date_match="exact"`` keeps only trips picked up on the run date itself.
    Only the monthly files that can hold such trips are read.
    """
    s = as_date(start)
    e = as_date(end) if end is not None else s
    if e < s:
        raise ValueError(f"empty date range {s} .. {e}")
    files = month_files(s, e)
    picked = trips.where(F.col("source_file").isin(files))
    pickup = F.col("tpep_pickup_datetime")
    # Looked up by name, as Spark would parse the month several times for each row.
    months = [x for first in month_starts(s, e) for x in (F.lit(month_file_name(first)), F.lit(first))]
    month = F.try_element_at(F.create_map(*months), F.col("source_file"))
    if date_match == "exact":
        lo = dt.datetime(s.year, s.month, s.day)
        hi = dt.datetime(e.year, e.month, e.day) + dt.timedelta(days=1)
        picked = picked.where((pickup >= F.lit(lo)) & (pickup < F.lit(hi)))
        # A trip is seen only through the file of its own month.
        picked = picked.withColumn("run_date", F.to_date(pickup)).where(
            F.trunc(F.col("run_date"), "month") == month
        )
    elif date_match == "day_of_month":
        if s == e:
            # One date: a plain day-number test; its file already fixes the month.
            picked = picked.where(F.dayofmonth(pickup) == s.day).withColumn(
                "run_date", F.lit(s)
            )
        else:
            picked = picked.withColumn(
                "run_date", run_date_in_month(month, F.dayofmonth(pickup))
            ).where(F.col("run_date").between(F.lit(s), F.lit(e)))
    else:
        raise ValueError(f"unknown date_match {date_match!r}")
    return picked
