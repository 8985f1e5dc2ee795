"""Data-quality reports over stored trip records.

The daily jobs assume trips sit in the file of their month, have a vendor,
zones and a total, and end after they start. These reports count, per
monthly file, the rows that break those assumptions, the rows stored in
another month's file, and the exact repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.dates import file_month
from tripwright.schemas import TRIP_COLUMN_NAMES

ROW_COLUMNS = [*TRIP_COLUMN_NAMES, "source_file"]


def row_copies(trips: DataFrame) -> DataFrame:
    """Each distinct row (all 19 columns, nulls equal) with its number of copies.

    Grouping keeps nulls together, as the report needs. Repeats collapse in
    the map-side partial aggregate before the shuffle.
    """
    return trips.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_groups(trips: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their copies."""
    return row_copies(trips).where(F.col("copies") >= 2)


def quality_report(trips: DataFrame) -> DataFrame:
    """Per monthly file, how many rows fail each basic expectation.

    The checks are evaluated once per distinct row and weighted by its
    copies, so the repeat count and all checks come from one shuffle of the
    rows plus a tiny one per file.
    """
    n = F.col("copies")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    off_month = F.trunc(F.to_date(pickup), "month") != file_month(F.col("source_file"))

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    return (
        row_copies(trips)
        .groupBy("source_file")
        .agg(
            F.sum(n).alias("rows"),
            (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
            weighted(F.col("VendorID").isNull()).alias("null_vendor"),
            weighted(F.col("PULocationID").isNull() | F.col("DOLocationID").isNull()).alias(
                "null_zone"
            ),
            weighted(F.col("total_amount").isNull()).alias("null_total"),
            weighted(F.coalesce(off_month, F.lit(True))).alias("off_month"),
            weighted(dropoff < pickup).alias("dropoff_before_pickup"),
            weighted(F.col("total_amount") < 0).alias("negative_total"),
        )
    )


def late_summary(trips: DataFrame) -> DataFrame:
    """Rows per monthly file and pickup month, with the month offset."""
    fm = file_month(F.col("source_file"))
    pm = F.trunc(F.to_date("tpep_pickup_datetime"), "month")
    counted = (
        trips.select(F.col("source_file"), fm.alias("file_month"), pm.alias("pickup_month"))
        .groupBy("source_file", "file_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    offset = (F.year("pickup_month") * 12 + F.month("pickup_month")) - (
        F.year("file_month") * 12 + F.month("file_month")
    )
    return counted.select(
        "source_file",
        "file_month",
        "pickup_month",
        offset.cast("int").alias("month_offset"),
        "trips",
    )
