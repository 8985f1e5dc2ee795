"""CSV ingestion jobs and the daily jobs run straight from raw CSV lines.

The ``*_from_csv`` jobs reproduce the daily jobs as they run on a raw
monthly file: only the run date's file is read (an equality filter pushed
into the scan), only the needed columns are bound and checked, and lines
whose needed fields do not parse are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.dates import as_date, file_month, month_file_name
from tripwright.operators import reports
from tripwright.plans.daily import (
    EXTRACT_COLUMNS,
    VENDOR_COLUMNS,
    ZONE_COLUMNS,
    DEFAULT_RUN_DATE,
    published_extract,
    write_published_extract,
)
from tripwright.session import configure, job_dir, table_path
from tripwright.sources import csv_lines
from tripwright.sources.sinks import overwrite_date_partitions, overwrite_partitions, read_date_partitions
from tripwright.sources.trips import select_run_dates


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, "trip_csv_lines")).select(
        "source_file", "line_number", "line"
    )


def _month_lines(spark: SparkSession, tables_dir: str, run_date) -> DataFrame:
    name = month_file_name(run_date)
    return read_lines(spark, tables_dir).where(F.col("source_file") == F.lit(name))


def ingest_trip_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed trips from every valid CSV line, written by source month.

    Rejected lines go to the quarantine table beside it, in the same write. The tables mirror the lines: what a corrected or withdrawn
    file no longer gives is gone after the next run.
    """
    out = (output or job_dir(spark, tables_dir, "ingested")) + "/lines"
    dealt = csv_lines.dealt_lines(csv_lines.classify_lines(read_lines(spark, tables_dir)))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*csv_lines.DEALT_TO).parquet(out)
    return _dealt(spark, out, csv_lines.TRIPS, dealt).select(
        "source_file", "line_number", "source_month", *csv_lines.TRIP_COLUMN_NAMES
    )


def _dealt(spark: SparkSession, path: str, table: str, dealt: DataFrame) -> DataFrame:
    """One of the tables that ``dealt`` lines were written to."""
    return spark.read.schema(dealt.schema).parquet(path).where(F.col("table") == table)


def load_month_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Typed trips of the monthly CSV files in ``folder``, written by source month.

    Columns are bound by header name; others are ignored. A month that is
    loaded again replaces all rows it gave before, and other months stay.
    Lines that do not parse go to ``output/lines/table=quarantine``. A file whose header
    lacks a trip column gives no trips and is listed in ``output/header_faults``.
    """
    configure(spark)
    lines, headers = csv_lines.read_month_files(spark, folder)
    months = [r[0] for r in headers.select(file_month(F.col("source_file"))).collect()]
    csv_lines.missing_columns(headers).write.mode("overwrite").parquet(f"{output}/header_faults")
    dealt = csv_lines.dealt_lines(csv_lines.classify_lines(lines, headers)).drop("line_number")
    folders = [f"table={t}/source_month={m}" for t in (csv_lines.TRIPS, csv_lines.QUARANTINE) for m in months]
    overwrite_partitions(dealt, f"{output}/lines", folders, csv_lines.DEALT_TO)
    written = _dealt(spark, f"{output}/lines", csv_lines.TRIPS, dealt).where(F.col("source_month").isin(months))
    return written.select("source_file", "source_month", *csv_lines.TRIP_COLUMN_NAMES)


def quarantine_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines that ingestion rejects, with the reason and failing column."""
    return csv_lines.quarantine(read_lines(spark, tables_dir))


def csv_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: header, blank, valid and rejected line counts."""
    return csv_lines.ingest_report(read_lines(spark, tables_dir))


SCAN_COLUMNS = ["VendorID", "tpep_pickup_datetime", "total_amount"]
ZONE_SCAN_COLUMNS = ["tpep_pickup_datetime", "PULocationID", "DOLocationID"]


def scan_csv_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor, pickup time and total of every line where those three parse."""
    return csv_lines.scan_columns(read_lines(spark, tables_dir), SCAN_COLUMNS)


def vendor_revenue_from_csv(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Vendor revenue for one run date straight from its raw monthly file."""
    d = as_date(run_date)
    rows = csv_lines.scan_columns(_month_lines(spark, tables_dir, d), SCAN_COLUMNS)
    result = reports.vendor_revenue(select_run_dates(rows, d))
    out = job_dir(spark, tables_dir, "csv_vendor_revenue")
    overwrite_date_partitions(result, out, [d])
    return read_date_partitions(spark, out, d, d, result.schema, VENDOR_COLUMNS)


def zone_activity_from_csv(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Zone activity for one run date straight from its raw monthly file."""
    d = as_date(run_date)
    rows = csv_lines.scan_columns(_month_lines(spark, tables_dir, d), ZONE_SCAN_COLUMNS)
    result = reports.zone_activity(select_run_dates(rows, d))
    out = job_dir(spark, tables_dir, "csv_zone_activity")
    overwrite_date_partitions(result, out, [d])
    return read_date_partitions(spark, out, d, d, result.schema, ZONE_COLUMNS)


def ml_extract_from_csv(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The ML extract for one run date from its raw monthly file, published."""
    d = as_date(run_date)
    trips = csv_lines.ingest(_month_lines(spark, tables_dir, d))
    extract = reports.ml_extract(select_run_dates(trips, d))
    root = job_dir(spark, tables_dir, "csv_published_extracts")
    published = published_extract(extract)
    write_published_extract(published, root, [d])
    return published.select(*EXTRACT_COLUMNS)
