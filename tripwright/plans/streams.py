"""Streaming jobs over the trip records and the raw CSV lines.

Each job streams the table's files from the tables folder, processes
everything available with its checkpoint under the shared folder, and
returns the current result table. Running a job again resumes from its
checkpoint: already processed files are not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tripwright.session import configure, job_dir, table_path
from tripwright.streaming import trips as st


def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    base = job_dir(spark, tables_dir, "streams", name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_vendor_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running vendor revenue per run date over trips read as a stream."""
    configure(spark)
    table, checkpoint = _paths(spark, tables_dir, "vendor_revenue")
    st.vendor_revenue_stream(st.trips_stream(spark, table_path(tables_dir, "trip_records")), table, checkpoint)
    return st.vendor_revenue_result(spark, table)


def stream_zone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running zone activity per run date, with round trips, over a stream."""
    configure(spark)
    table, checkpoint = _paths(spark, tables_dir, "zone_activity")
    st.zone_activity_stream(st.trips_stream(spark, table_path(tables_dir, "trip_records")), table, checkpoint)
    return spark.read.parquet(table).select("run_date", "LocationID", "count", "round_trips")


def stream_ml_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical trips collapsed and counted per run date over a stream."""
    configure(spark)
    table, checkpoint = _paths(spark, tables_dir, "ml_extract")
    st.ml_extract_stream(st.trips_stream(spark, table_path(tables_dir, "trip_records")), table, checkpoint)
    return st.ml_extract_result(spark, table).select(
        "run_date", *[c for c in st.EXTRACT_KEYS], "counts"
    )


def stream_trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips from CSV lines read as a stream, each valid line once."""
    configure(spark)
    root, checkpoint = _paths(spark, tables_dir, "trip_ingest")
    st.ingest_stream(st.lines_stream(spark, table_path(tables_dir, "trip_csv_lines")), root, checkpoint)
    return st.ingested_result(spark, root)


def stream_corrected_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor revenue of the current trips, while their corrections arrive in any order."""
    configure(spark)
    root, checkpoint = _paths(spark, tables_dir, "corrected_revenue")
    source = table_path(tables_dir, "trip_versions")
    st.corrected_revenue_stream(st.read_stream(spark, source, spark.read.parquet(source).schema), root, checkpoint)
    return st.corrected_revenue_result(spark, root)


__all__ = [
    "stream_corrected_revenue",
    "stream_vendor_revenue",
    "stream_zone_activity",
    "stream_ml_extract",
    "stream_trip_ingest",
]
