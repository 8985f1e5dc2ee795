"""Daily report jobs against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripwright.operators import reports
from tripwright.plans import corrections, daily
from tripwright.schemas import EXTRACT_KEYS
from tripwright.session import job_dir
from tripwright.sources.trips import select_run_dates

ORACLE_JOBS = [
    ("vendor_daily_revenue", daily.vendor_daily_revenue),
    ("vendor_daily_revenue_exact_date", daily.vendor_daily_revenue_exact_date),
    ("vendor_revenue_backfill", daily.vendor_revenue_backfill),
    ("zone_daily_activity", daily.zone_daily_activity),
    ("zone_daily_activity_all_zones", daily.zone_daily_activity_all_zones),
    ("zone_activity_backfill", daily.zone_activity_backfill),
    ("zone_trip_counts", daily.zone_trip_counts),
    ("daily_ml_extract", daily.daily_ml_extract),
    ("daily_ml_extract_keep_nulls", daily.daily_ml_extract_keep_nulls),
    ("ml_extract_backfill", daily.ml_extract_backfill),
    ("corrected_ml_extract", corrections.corrected_ml_extract),
    ("vendor_revenue_items", daily.vendor_revenue_items),
    ("zone_activity_items", daily.zone_activity_items),
    ("publish_daily_extract", daily.publish_daily_extract),
    ("scan_month_file", daily.scan_month),
]


TRIP_DDL = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, PULocationID int, DOLocationID int, "
    "improvement_surcharge decimal(12,2), total_amount decimal(12,2), "
    "congestion_surcharge decimal(12,2), source_file string"
)
JAN = "yellow_tripdata_2024-01.csv"


def _trip(vendor, pickup, pu=1, do=2, total="10.00", congestion="2.50", file=JAN):
    from decimal import Decimal

    p = dt.datetime.fromisoformat(pickup)
    return (
        vendor,
        p,
        p + dt.timedelta(minutes=7),
        1,
        pu,
        do,
        Decimal("1.00"),
        None if total is None else Decimal(total),
        None if congestion is None else Decimal(congestion),
        file,
    )


def test_vendor_mean_edge_cases(spark):
    rows = [
        _trip(1, "2024-01-05 10:00:00", total="10.00"),
        _trip(1, "2024-01-05 11:00:00", total=None),
        _trip(1, "2023-12-05 11:00:00", total="-4.00"),  # late row counts for 5 January
        _trip(2, "2024-01-05 12:00:00", total=None),
        _trip(None, "2024-01-05 12:00:00", total="99.00"),
        _trip(3, "2024-01-31 12:00:00", file="yellow_tripdata_2024-02.csv"),
    ]
    trips = spark.createDataFrame(rows, TRIP_DDL)
    got = {
        r.VendorID: r.total_amount
        for r in reports.vendor_revenue(select_run_dates(trips, "2024-01-05")).collect()
    }
    assert got == {1: 3.0, 2: None}
    # 31 January stored in the February file has no run date at all.
    feb = select_run_dates(trips, "2024-02-01", "2024-02-29").count()
    assert feb == 0
    exact = reports.vendor_revenue(
        select_run_dates(trips, "2024-01-05", date_match="exact")
    ).collect()
    assert {r.VendorID: r.total_amount for r in exact} == {1: 10.0, 2: None}


def test_zone_counts_edge_cases(spark):
    rows = [
        _trip(1, "2024-01-05 10:00:00", pu=1, do=1),
        _trip(1, "2024-01-05 10:01:00", pu=1, do=2),
        _trip(1, "2024-01-05 10:02:00", pu=3, do=1),
        _trip(1, "2024-01-05 10:03:00", pu=1, do=None),
    ]
    trips = select_run_dates(spark.createDataFrame(rows, TRIP_DDL), "2024-01-05")
    default = {r.LocationID: r["count"] for r in reports.zone_activity(trips).collect()}
    assert default == {1: 4}
    every = {r.LocationID: r["count"] for r in reports.zone_activity(trips, all_zones=True).collect()}
    assert every == {1: 4, 2: 1, 3: 1}


def test_extract_collapses_rows_differing_only_in_vendor(spark):
    rows = [
        _trip(1, "2024-01-05 10:00:00"),
        _trip(2, "2024-01-05 10:00:00"),
        _trip(2, "2024-01-05 11:00:00", congestion=None),
    ]
    trips = select_run_dates(spark.createDataFrame(rows, TRIP_DDL), "2024-01-05")
    out = reports.ml_extract(trips).collect()
    assert [r.counts for r in out] == [2]
    kept = reports.ml_extract(trips, keep_null_keys=True).agg(F.sum("counts")).first()[0]
    assert kept == 3


def test_backfill_equals_union_of_days(spark, sf001):
    rng = daily.vendor_revenue_table(spark, sf001, "2024-01-26", "2024-01-28").collect()
    days = []
    for d in ("2024-01-26", "2024-01-27", "2024-01-28"):
        days += daily.vendor_revenue_table(
            spark, sf001, d, output=f"{spark.conf.get('spark.checkpoint.dir')}/one_day_{d}"
        ).collect()
    assert sorted(map(tuple, rng)) == sorted(map(tuple, days))


def test_empty_rerun_clears_old_partition(spark, scratch):
    out = f"{scratch}/vendor"
    rows = [_trip(1, "2024-01-05 10:00:00")]
    trips = spark.createDataFrame(rows, TRIP_DDL)
    from tripwright.sources.sinks import overwrite_date_partitions, read_date_partitions

    day = dt.date(2024, 1, 5)
    first = reports.vendor_revenue(select_run_dates(trips, day))
    overwrite_date_partitions(first, out, [day])
    overwrite_date_partitions(first, out, [day])
    cols = ["run_date", "VendorID", "day", "month", "total_amount"]
    assert read_date_partitions(spark, out, day, day, first.schema, cols).count() == 1
    empty = reports.vendor_revenue(select_run_dates(trips.limit(0), day))
    overwrite_date_partitions(empty, out, [day])
    assert read_date_partitions(spark, out, day, day, first.schema, cols).count() == 0


def test_first_run_without_trips_is_empty(spark, sf001, scratch):
    table = daily.vendor_revenue_table(spark, sf001, "1999-01-01", output=f"{scratch}/none")
    assert table.count() == 0


def test_items_of_a_range_are_those_of_its_days(spark, sf001):
    whole = daily.zone_activity_items_backfill(spark, sf001, "2024-01-27", "2024-01-28").collect()
    days = [r for d in ("2024-01-27", "2024-01-28") for r in daily.zone_activity_items(spark, sf001, d).collect()]
    assert whole and sorted(whole) == sorted(days)


def test_scheduled_run_writes_the_day_before(spark, sf001):
    rows = {r.output: (r.run_date, r.rows) for r in daily.scheduled_daily_run(spark, sf001, "2024-03-01").collect()}
    day = dt.date(2024, 2, 29)
    assert rows == {
        "vendor_revenue": (day, daily.vendor_daily_revenue(spark, sf001, day).count()),
        "zone_activity": (day, daily.zone_daily_activity(spark, sf001, day).count()),
        "ml_extract": (day, daily.daily_ml_extract(spark, sf001, day).count()),
    }
    assert rows["ml_extract"][1] > 0


def test_a_published_extract_is_one_file_in_index_order(spark, sf001):
    path = Path(job_dir(spark, sf001, "published_extracts"), "2024_01_28_df.csv")
    for _ in range(2):
        n = daily.publish_daily_extract(spark, sf001, "2024-01-28").count()
        header, *lines = path.read_text().splitlines()
        assert header == ",".join(["", *EXTRACT_KEYS, "counts"])
        assert n > 8 and [int(line.split(",")[0]) for line in lines] == list(range(n))
    assert [p.name for p in path.parent.iterdir() if p.name.startswith("_parts")] == []
    stored = spark.read.option("header", True).csv(str(path)).drop("_c0")
    extract = daily.daily_ml_extract(spark, sf001, "2024-01-28").select(*stored.columns)
    assert sorted(map(tuple, stored.collect())) == sorted(tuple(map(str, r)) for r in extract.collect())


def test_an_empty_day_replaces_its_old_file(spark, scratch):
    trips = select_run_dates(spark.createDataFrame([_trip(1, "2024-01-05 10:00:00")], TRIP_DDL), "2024-01-05")
    day, path = dt.date(2024, 1, 5), Path(scratch, "2024_01_05_df.csv")
    for rows, lines in ((trips, 2), (trips.limit(0), 1)):
        daily.write_published_extract(daily.published_extract(reports.ml_extract(rows)), scratch, [day])
        assert len(path.read_text().splitlines()) == lines
