"""Reading the stored daily ML extract files.

Each daily file ``YYYY_MM_DD_df.csv`` holds one run date's extract with its
unnamed index. The files are read as one table and the run date comes from
the file name, so a date range is a filter, not a list of paths: dates
without a file simply contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.dates import as_date, daily_file_date, daily_file_name
from tripwright.functions.parsing import duration_seconds, seconds_between, timestamp_from_text
from tripwright.sources.sinks import date_range

EXTRACT_ROW_COLUMNS = [
    "source_file",
    "row_index",
    "day",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "PULocationID",
    "DOLocationID",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "month",
    "counts",
    "duration",
]


def read_extract_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the stored daily files, as written (timestamps still text)."""
    return spark.read.parquet(path).select(*EXTRACT_ROW_COLUMNS)


def with_run_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("run_date", daily_file_date(F.col("source_file")))


def _named_for(start, end) -> Column:
    """Whether a file is named for a date in range, as a filter on its plain name."""
    return F.col("source_file").isin([daily_file_name(d) for d in date_range(as_date(start), as_date(end))])


def typed_extracts(rows: DataFrame, start=None, end=None) -> DataFrame:
    """Typed extract rows with ``run_date``, optionally for ``[start, end]``.

    Timestamps are parsed from text (invalid text becomes null), passenger
    counts become integers, and the index column is dropped. Duration stays
    text. Repeated rows (a file loaded twice) are kept.
    """
    if start is not None:
        rows = rows.where(_named_for(start, end if end is not None else start))
    return with_run_date(rows).select(
        "run_date",
        "day",
        timestamp_from_text(F.col("tpep_pickup_datetime")).alias("tpep_pickup_datetime"),
        timestamp_from_text(F.col("tpep_dropoff_datetime")).alias("tpep_dropoff_datetime"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        "PULocationID",
        "DOLocationID",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
        "month",
        "counts",
        "duration",
    )


def missing_dates(rows: DataFrame, start, end) -> DataFrame:
    """Calendar dates in ``[start, end]`` that no stored file is named for.

    The calendar is generated from the range (one row per date) and the
    file dates are a distinct over a date column, so both sides are bounded
    by the length of the range.
    """
    s, e = as_date(start), as_date(end)
    spark = rows.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("run_date")
    )
    files = rows.select("source_file").where(_named_for(s, e)).distinct()
    present = with_run_date(files).select("run_date").distinct()
    return calendar.join(present, "run_date", "left_anti")


def trip_features(rows: DataFrame) -> DataFrame:
    """Duration in seconds and pickup and drop-off hours from the timestamps."""
    pickup = timestamp_from_text(F.col("tpep_pickup_datetime"))
    dropoff = timestamp_from_text(F.col("tpep_dropoff_datetime"))
    return rows.select(
        "*",
        seconds_between(pickup, dropoff).alias("_duration"),
        F.hour(pickup).alias("pickup_hour"),
        F.hour(dropoff).alias("dropoff_hour"),
    )


def parsed_durations(rows: DataFrame) -> DataFrame:
    """Recorded duration text of rows that have one, in seconds."""
    return rows.where(F.col("duration").isNotNull()).select(
        "source_file", "row_index", "duration", duration_seconds(F.col("duration")).alias("seconds")
    )
