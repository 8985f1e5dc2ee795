"""Streaming jobs: final results equal the batch reference, restarts add nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import data_dir

from tripwright.plans import corrections, daily, streams
from tripwright.streaming import trips as st

JOBS = [
    ("stream_vendor_revenue", streams.stream_vendor_revenue),
    ("stream_zone_activity", streams.stream_zone_activity),
    ("stream_ml_extract", streams.stream_ml_extract),
    ("stream_trip_ingest", streams.stream_trip_ingest),
    ("stream_corrected_revenue", streams.stream_corrected_revenue),
]


HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
    "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
    "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"
)
LINE = "1,2024-01-05 10:00:00,2024-01-05 10:07:00,1,1.0,1,N,7,8,1,5.00,0,0.5,0,0,1,7.00,2.5"


def test_lines_arriving_before_their_header(spark, scratch):
    # Lines made up for the test, delivered as three files: data first,
    # then the header, then more data.
    schema = "source_file string, line_number long, line string"
    arrivals = [
        [("a.csv", 2, LINE), ("a.csv", 3, LINE.replace(",7.00,", ",x,"))],
        [("a.csv", 1, HEADER)],
        [("a.csv", 4, LINE)],
    ]
    inbox, root, checkpoint = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        st.ingest_stream(st.read_stream(spark, inbox, st.LINES_SCHEMA), root, checkpoint)
    got = sorted(r.line_number for r in st.ingested_result(spark, root).collect())
    assert got == [2, 4]
    rejected = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r.line_number, r.reason, r.column) for r in rejected] == [(3, "bad_value", "total_amount")]


def test_a_table_in_many_files_is_read_whole(spark, scratch):
    source = f"{data_dir('sf0.001')}/trip_records.parquet"
    spark.read.parquet(source).repartition(5).write.parquet(f"{scratch}/trip_records.parquet")
    streamed = streams.stream_vendor_revenue(spark, scratch).collect()
    batch = daily.vendor_revenue_backfill(spark, scratch).collect()
    assert batch and sorted(map(tuple, streamed)) == sorted(map(tuple, batch))


def test_corrections_keep_revenue_right_after_every_arrival(spark, scratch, monkeypatch):
    # Three trips made up for the test: one is corrected twice, one moves to another day, one loses its vendor.
    def version(trip, number, day, total, vendor=1):
        return (trip, number, vendor, dt.datetime(2024, 1, day, 8), dt.datetime(2024, 1, day, 9), total, "yellow_tripdata_2024-01.csv")

    names = "trip_id long, version long, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    schema = f"{names}, total_amount decimal(12,2), source_file string"
    ten, four = Decimal(10), Decimal(4)
    arrivals = [
        ([version(1, 5, 3, ten), version(2, 1, 3, four), version(3, 1, 4, None)], {(3, 2, 7.0), (4, 1, None)}),
        ([version(1, 2, 9, four), version(2, 4, 5, ten), version(1, 5, 3, ten)], {(3, 1, 10.0), (4, 1, None), (5, 1, 10.0)}),
        ([version(3, 2, 4, ten, None), version(1, 6, 5, four)], {(5, 2, 7.0)}),
    ]
    inbox, root, checkpoint = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        source = st.read_stream(spark, inbox, spark.createDataFrame([], schema).schema)
        st.corrected_revenue_stream(source, root, checkpoint)

    for rows, expected in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        with monkeypatch.context() as patch:
            # Stopped after the reports are written, but before the current trips are.
            written = corrections.overwrite_date_partitions

            def stop_at_current(df, path, dates):
                if path.endswith("/current"):
                    raise RuntimeError("stopped in the middle of a batch")
                written(df, path, dates)

            patch.setattr(corrections, "overwrite_date_partitions", stop_at_current)
            with pytest.raises(Exception, match="middle of a batch"):
                run()
        run()
        assert {(r.day, r.trips, r.total_amount) for r in st.corrected_revenue_result(spark, root).collect()} == expected
