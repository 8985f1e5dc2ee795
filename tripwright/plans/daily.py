"""The daily trip jobs and their date-range backfills.

Each job reads ``trip_records`` from a tables folder, computes its report for
one run date or a range, writes it as date partitions under an output folder
(by default under the shared folder) and returns the written rows for the
requested dates. One date is simply a range of length one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.dates import as_date, daily_file_name, previous_day
from tripwright.operators import items, reports
from tripwright.operators.ordering import with_group_positions
from tripwright.schemas import EXTRACT_KEYS
from tripwright.session import configure, job_dir, table_path
from tripwright.sources.sinks import (
    date_range,
    overwrite_date_partitions,
    read_date_partitions,
    write_csv_files,
)
from tripwright.sources.stores import ItemStore, load_items
from tripwright.sources.trips import read_trips, scan_month_file, select_run_dates

DEFAULT_RUN_DATE = "2024-01-28"
FULL_SPAN = ("2023-11-01", "2024-04-30")

VENDOR_COLUMNS = ["run_date", "VendorID", "day", "month", "total_amount"]
ZONE_COLUMNS = ["run_date", "day", "LocationID", "count", "month"]
EXTRACT_COLUMNS = ["run_date", *EXTRACT_KEYS, "counts"]
VENDOR_ITEM_COLUMNS = ["run_date", "vendorid", "day", "month", "total_amount", "id"]
ZONE_ITEM_COLUMNS = ["run_date", "month", "day", "location", "count", "id"]


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_trips(spark, table_path(tables_dir, "trip_records"))


def _range(start, end) -> tuple[dt.date, dt.date]:
    s = as_date(start)
    return s, as_date(end) if end is not None else s


def _write_and_read(
    result: DataFrame, out: str, s: dt.date, e: dt.date, columns: list[str]
) -> DataFrame:
    spark = result.sparkSession
    overwrite_date_partitions(result, out, date_range(s, e))
    return read_date_partitions(spark, out, s, e, result.schema, columns)


# --- vendor revenue -------------------------------------------------------


def vendor_revenue_table(
    spark: SparkSession,
    tables_dir: str,
    start=DEFAULT_RUN_DATE,
    end=None,
    *,
    date_match: str = "day_of_month",
    output: str | None = None,
) -> DataFrame:
    """Mean trip total per vendor for each run date in range; written and read back."""
    s, e = _range(start, end)
    picked = select_run_dates(_trips(spark, tables_dir), s, e, date_match=date_match)
    result = reports.vendor_revenue(picked)
    out = output or job_dir(spark, tables_dir, f"vendor_revenue_{date_match}")
    return _write_and_read(result, out, s, e, VENDOR_COLUMNS)


def vendor_daily_revenue(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Mean trip total per vendor for one run date (day-of-month rule)."""
    return vendor_revenue_table(spark, tables_dir, run_date)


def vendor_daily_revenue_exact_date(
    spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE
) -> DataFrame:
    """Vendor revenue counting only trips picked up on the run date itself."""
    return vendor_revenue_table(spark, tables_dir, run_date, date_match="exact")


def vendor_revenue_backfill(
    spark: SparkSession, tables_dir: str, start=FULL_SPAN[0], end=FULL_SPAN[1]
) -> DataFrame:
    """Vendor revenue for every run date in a range, in one job."""
    return vendor_revenue_table(spark, tables_dir, start, end)


def vendor_revenue_monthly_rollup(
    spark: SparkSession, tables_dir: str, start=FULL_SPAN[0], end=FULL_SPAN[1]
) -> DataFrame:
    """Trips and mean trip total per vendor and month, from a daily table.

    The daily table keeps each day's trip counts beside its mean, so that
    replacing one run date corrects its month.
    """
    s, e = _range(start, end)
    daily = reports.vendor_revenue_with_counts(select_run_dates(_trips(spark, tables_dir), s, e))
    out = job_dir(spark, tables_dir, "vendor_revenue_counted")
    return reports.monthly_vendor_revenue(_write_and_read(daily, out, s, e, daily.columns))


# --- zone activity --------------------------------------------------------


def zone_activity_table(
    spark: SparkSession,
    tables_dir: str,
    start=DEFAULT_RUN_DATE,
    end=None,
    *,
    all_zones: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Trips touching each zone per run date; written and read back."""
    s, e = _range(start, end)
    picked = select_run_dates(_trips(spark, tables_dir), s, e)
    result = reports.zone_activity(picked, all_zones=all_zones)
    name = "zone_activity_all" if all_zones else "zone_activity"
    out = output or job_dir(spark, tables_dir, name)
    return _write_and_read(result, out, s, e, ZONE_COLUMNS)


def zone_daily_activity(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Zone activity for one run date, zones with a round trip only."""
    return zone_activity_table(spark, tables_dir, run_date)


def zone_daily_activity_all_zones(
    spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE
) -> DataFrame:
    """Zone activity for one run date, every touched zone."""
    return zone_activity_table(spark, tables_dir, run_date, all_zones=True)


def zone_activity_backfill(
    spark: SparkSession, tables_dir: str, start=FULL_SPAN[0], end=FULL_SPAN[1]
) -> DataFrame:
    """Zone activity for every run date in a range, in one job."""
    return zone_activity_table(spark, tables_dir, start, end)


def zone_trip_counts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Drop-offs, pickups, round trips and touching trips per zone for one date."""
    picked = select_run_dates(_trips(spark, tables_dir), run_date)
    return reports.zone_parts(picked)


# --- ML extract -----------------------------------------------------------


def ml_extract_table(
    spark: SparkSession,
    tables_dir: str,
    start=DEFAULT_RUN_DATE,
    end=None,
    *,
    keep_null_keys: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Identical trips collapsed and counted per run date; written and read back."""
    s, e = _range(start, end)
    picked = select_run_dates(_trips(spark, tables_dir), s, e)
    result = reports.ml_extract(picked, keep_null_keys=keep_null_keys)
    name = "ml_extract_nulls" if keep_null_keys else "ml_extract"
    out = output or job_dir(spark, tables_dir, name)
    return _write_and_read(result, out, s, e, EXTRACT_COLUMNS)


def daily_ml_extract(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The ML extract of one run date, null keys dropped."""
    return ml_extract_table(spark, tables_dir, run_date)


def daily_ml_extract_keep_nulls(
    spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE
) -> DataFrame:
    """The ML extract of one run date with null keys grouped together."""
    return ml_extract_table(spark, tables_dir, run_date, keep_null_keys=True)


def ml_extract_backfill(
    spark: SparkSession, tables_dir: str, start=FULL_SPAN[0], end=FULL_SPAN[1]
) -> DataFrame:
    """ML extracts for every run date in a range, in one job."""
    return ml_extract_table(spark, tables_dir, start, end)


# --- store items ----------------------------------------------------------


def vendor_revenue_items(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Vendor store items for one run date, replacing that date's items."""
    s, e = _range(run_date, None)
    picked = select_run_dates(_trips(spark, tables_dir), s, e)
    result = items.vendor_items(reports.vendor_revenue(picked))
    out = job_dir(spark, tables_dir, "vendor_items")
    return _write_and_read(result, out, s, e, VENDOR_ITEM_COLUMNS)


def zone_item_table(spark: SparkSession, tables_dir: str, start=DEFAULT_RUN_DATE, end=None) -> DataFrame:
    """Zone store items for each run date in range, replacing those dates' items."""
    s, e = _range(start, end)
    picked = select_run_dates(_trips(spark, tables_dir), s, e)
    result = items.zone_items(reports.zone_activity(picked))
    out = job_dir(spark, tables_dir, "zone_items")
    return _write_and_read(result, out, s, e, ZONE_ITEM_COLUMNS)


def zone_activity_items(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Zone store items for one run date."""
    return zone_item_table(spark, tables_dir, run_date)


def zone_activity_items_backfill(
    spark: SparkSession, tables_dir: str, start=FULL_SPAN[0], end=FULL_SPAN[1]
) -> DataFrame:
    """Zone store items for every run date in a range, in one job."""
    return zone_item_table(spark, tables_dir, start, end)


def load_item_stores(
    spark: SparkSession, tables_dir: str, vendor_store: ItemStore, zone_store: ItemStore, start=FULL_SPAN[0], end=FULL_SPAN[1]
) -> None:
    """Load the vendor and zone items of every run date in a range into two external stores.

    Items of the range that are no longer due leave the stores; those of other
    dates stay. A load can be repeated, also after it failed half-way.
    """
    s, e = _range(start, end)
    picked = select_run_dates(_trips(spark, tables_dir), s, e)
    dates = date_range(s, e)
    load_items(items.vendor_items(reports.vendor_revenue(picked)), vendor_store, "vendorid", dates)
    load_items(items.zone_items(reports.zone_activity(picked)), zone_store, "location", dates)


# --- published daily extract file -----------------------------------------

PUBLISHED_COLUMNS = ["file_name", "row_index", *EXTRACT_KEYS, "counts"]


def published_extract(extract: DataFrame) -> DataFrame:
    """Extract rows numbered 0.. in key order within each run date's file."""
    numbered = with_group_positions(extract, "run_date", EXTRACT_KEYS, "row_index")
    file_name = F.concat(F.date_format("run_date", "yyyy_MM_dd"), F.lit("_df.csv"))
    return numbered.withColumn("file_name", file_name)


def write_published_extract(published: DataFrame, root: str, dates: list[dt.date]) -> None:
    """Write each run date's extract as one file, ``root/YYYY_MM_DD_df.csv``.

    It has a header row and an unnamed leading index column. Numbering left the
    rows laid out in index order, which the file keeps. A date without rows
    gets a file with the header alone in place of its old one.
    """
    layout = published.select("run_date", "row_index", *EXTRACT_KEYS, "counts")
    tables = {f"{root}/{daily_file_name(d)}": layout.where(F.col("run_date") == F.lit(d)).drop("run_date") for d in dates}
    write_csv_files(tables, ["", *EXTRACT_KEYS, "counts"], f"{root}/_parts-{uuid.uuid4().hex}")


def publish_daily_extract(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The published daily extract file for one run date, with its 0-based index."""
    s = as_date(run_date)
    picked = select_run_dates(_trips(spark, tables_dir), s)
    published = published_extract(reports.ml_extract(picked))
    root = job_dir(spark, tables_dir, "published_extracts")
    write_published_extract(published, root, [s])
    return published.select(*PUBLISHED_COLUMNS)


# --- scheduled run --------------------------------------------------------


def scheduled_daily_run(spark: SparkSession, tables_dir: str, logical_date="2024-01-29") -> DataFrame:
    """Run the three daily jobs for the day before ``logical_date``.

    Writes vendor revenue, zone activity and the ML extract for the data
    date and returns one row per output with its row count.
    """
    d = previous_day(logical_date)
    vendor = vendor_revenue_table(spark, tables_dir, d)
    zone = zone_activity_table(spark, tables_dir, d)
    extract = ml_extract_table(spark, tables_dir, d)
    counts = [
        ("vendor_revenue", vendor.count()),
        ("zone_activity", zone.count()),
        ("ml_extract", extract.count()),
    ]
    return spark.createDataFrame(
        [(d, name, n) for name, n in counts], "run_date date, output string, rows long"
    )


def scan_month(spark: SparkSession, tables_dir: str, run_date="2024-02-29") -> DataFrame:
    """All rows of the monthly file a run date names, with ``source_month``."""
    return scan_month_file(_trips(spark, tables_dir), run_date)
