"""The daily reports: vendor revenue, zone activity and the ML extract.

Every function takes trips that already carry a ``run_date`` column (see
``tripwright.sources.trips.select_run_dates``) and returns one result for
all run dates at once, so one day and a six-month backfill are the same
plan: a scan, a filter, a partial aggregate, one shuffle, a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.schemas import EXTRACT_KEYS


def _day_month(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.dayofmonth("run_date")).withColumn(
        "month", F.month("run_date")
    )


def exact_mean(amount: str) -> F.Column:
    """Mean of a decimal column as double; null when every value is null.

    ``avg`` on decimals rounds to six places; the exact decimal sum over the
    count of non-null values keeps full precision. ``try_divide`` gives null
    for all-null groups where plain division would fail under ANSI mode.
    """
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def vendor_revenue(trips: DataFrame, *, keep_null_keys: bool = False) -> DataFrame:
    """Mean trip total per vendor and run date.

    Rows without a vendor are dropped unless ``keep_null_keys``. Repeated
    rows count every time and negative totals are kept.
    """
    picked = trips
    if not keep_null_keys:
        picked = picked.where(F.col("VendorID").isNotNull())
    out = picked.groupBy("run_date", "VendorID").agg(
        exact_mean("total_amount").alias("total_amount")
    )
    return _day_month(out).select(
        "run_date", "VendorID", "day", "month", "total_amount"
    )


def vendor_revenue_with_counts(trips: DataFrame) -> DataFrame:
    """Vendor revenue with the trips of each row, and those that have a total."""
    return (
        trips.where(F.col("VendorID").isNotNull())
        .groupBy("run_date", "VendorID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("total_amount").alias("trips_with_total"),
            exact_mean("total_amount").alias("total_amount"),
        )
    )


def monthly_vendor_revenue(daily: DataFrame) -> DataFrame:
    """Daily means weighted by their trips with a total, per vendor and month."""
    weighted = F.sum(F.col("total_amount") * F.col("trips_with_total"))
    total = F.sum("trips_with_total")
    return daily.groupBy(F.trunc("run_date", "month").alias("month"), "VendorID").agg(
        F.sum("trips").alias("trips"),
        total.alias("trips_with_total"),
        F.try_divide(weighted, total).alias("total_amount"),
    )


def route_durations(trips: DataFrame) -> DataFrame:
    """Trips and exact median and 90th percentile of their seconds per zone pair.

    Each task counts equal durations first, so a busy route merges counts by
    distinct second, not its trips.
    """
    seconds = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return (
        trips.dropna(subset=["PULocationID", "DOLocationID"])
        .groupBy("PULocationID", "DOLocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile(seconds, 0.5).alias("median_duration"),
            F.percentile(seconds, 0.9).alias("p90_duration"),
        )
    )


def dropoff_delays(trips: DataFrame) -> DataFrame:
    """How far trips lie from their route's median duration, per pickup zone and hour.

    Trips of equal route, hour and duration are counted together once. Both the
    routes' medians and the delays come from these counts, so a busy zone or
    route costs no more than its distinct durations.
    """
    route = ["PULocationID", "DOLocationID"]
    seconds = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    counted = (
        trips.dropna(subset=route)
        .groupBy(*route, F.hour("tpep_pickup_datetime").alias("pickup_hour"), seconds.alias("seconds"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    medians = counted.groupBy(*route).agg(F.percentile("seconds", 0.5, F.col("n")).alias("median_duration"))
    delay = F.col("seconds") - F.col("median_duration")
    return (
        counted.join(medians, route)
        .groupBy("PULocationID", "pickup_hour")
        .agg(
            F.sum("n").alias("trips"),
            F.percentile(delay, 0.5, F.col("n")).alias("median_delay"),
            F.sum(F.when(delay > 0, F.col("n")).otherwise(0)).alias("slower_trips"),
        )
    )


def extract_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """How stored extract rows compare with recomputed ones, per run date.

    Both sides have ``run_date``, the extract's keys and ``counts``. They are
    stacked and grouped by key, which needs one shuffle and no join.
    """
    keys = ["run_date", *EXTRACT_KEYS]
    both = stored.select(*keys, F.col("counts").alias("old"), F.lit(None).cast("long").alias("new")).unionByName(
        recomputed.select(*keys, F.lit(None).cast("long").alias("old"), F.col("counts").alias("new"))
    )
    rows = both.groupBy(*keys).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    old, new = F.col("old"), F.col("new")
    return rows.groupBy("run_date").agg(
        F.count("old").alias("stored_rows"),
        F.count("new").alias("recomputed_rows"),
        F.count_if(old == new).alias("same_rows"),
        F.count_if(old != new).alias("changed_counts"),
        F.count_if(new.isNull()).alias("only_stored"),
        F.count_if(old.isNull()).alias("only_recomputed"),
    )


def zone_touch_counts(trips: DataFrame) -> DataFrame:
    """Per run date and zone: trips touching the zone, and its round trips.

    Each trip is exploded into its distinct non-null zones, so a trip whose
    both ends are one zone is counted once there. This is the single-shuffle
    form of "drop-offs + pickups - round trips". Map-side partial
    aggregation means a zone holding a large share of all trips adds one
    row per partition to the shuffle, not one per trip.
    """
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    zones = F.array_distinct(F.filter(F.array(pu, do), lambda z: z.isNotNull()))
    zone = F.col("LocationID")
    return (
        trips.select("run_date", pu, do, F.explode(zones).alias("LocationID"))
        .groupBy("run_date", "LocationID")
        .agg(
            F.count(F.lit(1)).alias("touching"),
            F.count_if((pu == zone) & (do == zone)).alias("round_trips"),
            F.count_if(do == zone).alias("dropoffs"),
            F.count_if(pu == zone).alias("pickups"),
        )
    )


def zone_activity(trips: DataFrame, *, all_zones: bool = False) -> DataFrame:
    """Trips touching each zone per run date.

    By default only zones with at least one round trip that day are kept,
    which is what joining the drop-off, pickup and round-trip counts on zone
    gives. ``all_zones=True`` keeps every touched zone.
    """
    counts = zone_touch_counts(trips)
    if not all_zones:
        counts = counts.where(F.col("round_trips") > 0)
    return _day_month(counts.withColumnRenamed("touching", "count")).select(
        "run_date", "day", "LocationID", "count", "month"
    )


def zone_parts(trips: DataFrame) -> DataFrame:
    """Drop-offs, pickups, round trips and touching trips side by side."""
    return zone_touch_counts(trips).select(
        "run_date", "LocationID", "dropoffs", "pickups", "round_trips", "touching"
    )


def ml_extract(trips: DataFrame, *, keep_null_keys: bool = False) -> DataFrame:
    """Identical trips collapsed on the ten extract keys and counted.

    ``day`` and ``month`` are the run date's. Trips with a null key are
    dropped unless ``keep_null_keys``, in which case nulls group together.
    Keys are nearly unique, so the shuffle carries almost every row; the
    partial aggregate still collapses heavily repeated trips map-side.
    """
    keyed = _day_month(trips)
    if not keep_null_keys:
        keyed = keyed.dropna(subset=EXTRACT_KEYS)
    return keyed.groupBy("run_date", *EXTRACT_KEYS).agg(
        F.count(F.lit(1)).alias("counts")
    )
