"""CSV ingestion against reference SQL, plus hand-built lines."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripwright.plans import ingest
from tripwright.sources import csv_lines

JOBS = [
    ("ingest_trip_csv", ingest.ingest_trip_csv),
    ("quarantine_trip_lines", ingest.quarantine_trip_lines),
    ("csv_ingest_report", ingest.csv_ingest_report),
    ("scan_csv_columns", ingest.scan_csv_columns),
    ("vendor_revenue_from_csv", ingest.vendor_revenue_from_csv),
    ("zone_activity_from_csv", ingest.zone_activity_from_csv),
    ("ml_extract_from_csv", ingest.ml_extract_from_csv),
]


HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
    "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
    "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"
)
GOOD = "2, 2024-01-05 10:00:00 ,2024-01-05 10:07:00,1.0,.00,1,N,7,7,1,5.5,0,0.5,0,0,1,7.00,"


def test_hand_built_lines(spark):
    # Lines made up for the test: the header comes last, fields are padded,
    # integers are written 1.0 and one line has a 3-decimal fare.
    rows = [
        ("f.csv", 5, "   "),
        ("f.csv", 2, GOOD),
        ("f.csv", 3, GOOD.replace(",5.5,", ",5.555,")),
        ("f.csv", 4, GOOD + ",extra"),
        ("f.csv", 1, HEADER),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_number long, line string")
    good = csv_lines.ingest(lines).collect()
    assert [r.line_number for r in good] == [2]
    assert good[0].passenger_count == 1 and good[0].trip_distance == 0.0
    assert good[0].congestion_surcharge is None
    bad = {r.line_number: (r.reason, r.column) for r in csv_lines.quarantine(lines).collect()}
    assert bad == {3: ("bad_value", "fare_amount"), 4: ("field_count", None)}
    scanned = csv_lines.scan_columns(lines, ["VendorID", "tpep_pickup_datetime", "total_amount"])
    assert sorted(r.line_number for r in scanned.collect()) == [2, 3, 4]


def test_report_covers_every_line(spark, odd):
    rep = ingest.csv_ingest_report(spark, odd)
    bad = rep.where(
        F.col("header_lines") + F.col("blank_lines") + F.col("valid_lines") + F.col("rejected_lines")
        != F.col("lines")
    )
    assert bad.count() == 0


def test_withdrawn_and_corrected_lines_leave_no_trace(spark, scratch):
    # Lines made up for the test.
    def load(rows):
        spark.createDataFrame(rows, "source_file string, line_number long, line string").write.mode("overwrite").parquet(
            f"{scratch}/trip_csv_lines.parquet"
        )
        trips = ingest.ingest_trip_csv(spark, scratch, output=f"{scratch}/out")
        bad = spark.read.parquet(f"{scratch}/out/lines/table=quarantine")
        return [sorted((r.source_file[-6:-4], r.line_number) for r in x.collect()) for x in (trips, bad)]

    january, february = "yellow_tripdata_2024-01.csv", "yellow_tripdata_2024-02.csv"
    bad = GOOD.replace(",5.5,", ",x,")
    rows = [(f, n, line) for f in (january, february) for n, line in ((1, HEADER), (2, GOOD), (3, bad))]
    assert load(rows) == [[("01", 2), ("02", 2)], [("01", 3), ("02", 3)]]
    assert load([(january, 1, HEADER), (january, 2, bad), (january, 3, GOOD)]) == [[("01", 3)], [("01", 2)]]


def test_month_files_are_bound_by_header_and_replaced(spark, scratch):
    # Files made up for the test: February has its columns in reverse and one more.
    folder = Path(scratch) / "files"
    folder.mkdir()
    bad = GOOD.replace(",5.5,", ",x,")

    def load(**files):
        for month, lines in files.items():
            (folder / f"yellow_tripdata_2024-{month[1:]}.csv").write_text("".join(f"{line}\n" for line in lines))
        trips = ingest.load_month_files(spark, str(folder), f"{scratch}/out").collect()
        tables = (spark.read.parquet(f"{scratch}/out/{t}") for t in ("lines/table=quarantine", "header_faults"))
        return [sorted((r.source_month.month, str(r.fare_amount)) for r in trips)] + [
            sorted(r.source_file[-6:-4] for r in t.collect()) for t in tables
        ]

    def backwards(line):
        return ",".join(["new", *line.split(",")[::-1]])

    first = load(
        m01=[HEADER, GOOD, GOOD, "", bad, HEADER],
        m02=[backwards(HEADER), backwards(GOOD), GOOD],
        m03=[HEADER.replace("VendorID", "vendor"), GOOD],
    )
    # A header that comes again is a line that doesn't parse.
    assert first == [[(1, "5.50"), (1, "5.50"), (2, "5.50")], ["01", "01", "02", "03"], ["03"]]
    faulty = spark.read.parquet(f"{scratch}/out/lines/table=quarantine").where("source_file LIKE '%03.csv'").first()
    assert (faulty.reason, faulty.column, faulty.line) == ("bad_value", "VendorID", GOOD)
    assert load(m01=[HEADER, bad], m03=[HEADER, GOOD]) == [[(2, "5.50"), (3, "5.50")], ["01", "02"], []]
