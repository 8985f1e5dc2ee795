"""Key-value store items built from the daily reports.

Each item carries a text ``id`` computed from the row's 0-based position in
its day's output (sorted by key), the month and the day, as the store has
always been loaded. These ids carry no year and repeat across dates, so they
are a plain column: items are identified by run date and vendor or zone.

The ordinal is a window over one run date's *aggregated* rows, which number
at most the vendors or zones of a day, so each window partition is small no
matter how many trips the day had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_ordinal(key: str) -> F.Column:
    """0-based position of a row in its run date's output, by ``key``."""
    return F.row_number().over(Window.partitionBy("run_date").orderBy(key)) - 1


def decimal_from_double(value: F.Column, precision: int = 38, scale: int = 18) -> F.Column:
    """The decimal whose text is the shortest one reading back as the double.

    Going through text keeps 13.45 as 13.45 rather than the binary
    expansion of the double.
    """
    return value.cast("string").try_cast(f"decimal({precision},{scale})")


def vendor_items(revenue: DataFrame) -> DataFrame:
    """Vendor revenue rows as store items, id = ordinal + 100*month + day + 1000*vendor."""
    ordinal = day_ordinal("VendorID")
    item_id = ordinal + 100 * F.col("month") + F.col("day") + 1000 * F.col("VendorID")
    return revenue.select(
        "run_date",
        F.col("VendorID").cast("int").alias("vendorid"),
        F.col("day").cast("int").alias("day"),
        F.col("month").cast("int").alias("month"),
        decimal_from_double(F.col("total_amount")).alias("total_amount"),
        item_id.cast("string").alias("id"),
    )


def zone_items(activity: DataFrame) -> DataFrame:
    """Zone activity rows as store items, id = ordinal + 100*month + day."""
    ordinal = day_ordinal("LocationID")
    item_id = ordinal + 100 * F.col("month") + F.col("day")
    return activity.select(
        "run_date",
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
        F.col("LocationID").cast("int").alias("location"),
        F.col("count").cast("decimal(20,0)").alias("count"),
        item_id.cast("string").alias("id"),
    )
