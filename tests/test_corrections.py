"""Corrections of trips that arrive in several deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tripwright.plans.corrections import apply_trip_versions
from tripwright.schemas import TRIP_SCHEMA

FEB = "yellow_tripdata_2024-02.csv"


def versions(spark, *rows):
    """Versions given as trip id, version, day of pickup and total."""
    schema = "trip_id long, version long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA)
    one = Decimal("1.00")
    made = []
    for trip, version, day, total in rows:
        at = dt.datetime(2024, 1 if day > 29 else 2, day, 8)
        made.append((trip, version, 1, at, at, 1, 1.0, 1, "N", 4, 5, 1, one, one, one, one, one, one, Decimal(total), one, FEB))
    return spark.createDataFrame(made, schema)


def extracts(spark, root):
    rows = spark.read.parquet(f"{root}/extracts").collect()
    return sorted((r.run_date.day, str(r.total_amount), r.counts) for r in rows)


def test_deliveries_replace_earlier_versions(spark, scratch):
    first = versions(spark, (1, 2, 5, "10.00"), (2, 1, 5, "10.00"), (3, 1, 7, "9.00"), (1, 1, 6, "1.00"), (1, 2, 5, "10.00"))
    assert apply_trip_versions(first, scratch) == [dt.date(2024, 2, 5), dt.date(2024, 2, 7)]
    assert extracts(spark, scratch) == [(5, "10.00", 2), (7, "9.00", 1)]
    # Trip 1 gets an older version and trip 3 moves to another day, leaving none on its old one.
    assert apply_trip_versions(versions(spark, (1, 1, 6, "1.00"), (3, 4, 8, "9.50")), scratch) == [
        dt.date(2024, 2, 7),
        dt.date(2024, 2, 8),
    ]
    assert extracts(spark, scratch) == [(5, "10.00", 2), (8, "9.50", 1)]
    # A repeated delivery is no news, and a day that February lacks belongs to no extract.
    assert apply_trip_versions(first, scratch) == []
    apply_trip_versions(versions(spark, (2, 2, 31, "10.00")), scratch)
    assert extracts(spark, scratch) == [(5, "10.00", 1), (8, "9.50", 1)]
    apply_trip_versions(versions(spark, (2, 3, 9, "10.00")), scratch)
    assert extracts(spark, scratch) == [(5, "10.00", 1), (8, "9.50", 1), (9, "10.00", 1)]
    assert spark.read.parquet(f"{scratch}/current").count() == 3


def test_no_deliveries_give_no_extracts(spark, scratch):
    assert apply_trip_versions(versions(spark), scratch) == []
