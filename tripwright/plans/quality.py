"""Quality report jobs over the stored trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import quality, reports
from tripwright.session import configure, table_path
from tripwright.sources.extracts import with_run_date
from tripwright.sources.trips import read_trips, select_run_dates


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_trips(spark, table_path(tables_dir, "trip_records"))


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: rows, repeats and rows failing each basic check."""
    return quality.quality_report(_trips(spark, tables_dir))


def late_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file and pickup month: trips and the month offset."""
    return quality.late_summary(_trips(spark, tables_dir))


def route_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and slow trip durations between each pair of zones."""
    return reports.route_durations(_trips(spark, tables_dir))


def dropoff_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when trips take longer than usual on their route."""
    return reports.dropoff_delays(_trips(spark, tables_dir))


def extract_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored extract file, how it differs from the extract of today's trips."""
    configure(spark)
    stored = with_run_date(spark.read.parquet(table_path(tables_dir, "stored_extracts")))
    files = stored.select("source_file", "run_date").distinct()
    span = files.agg(F.min("run_date"), F.max("run_date")).first()
    picked = select_run_dates(_trips(spark, tables_dir), *span)
    drift = reports.extract_drift(stored, reports.ml_extract(picked))
    return files.join(drift, "run_date").select("source_file", *drift.columns)


def duplicate_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows stored more than once, with their number of copies."""
    return quality.duplicate_groups(_trips(spark, tables_dir))
