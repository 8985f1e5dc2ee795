"""Quality reports against their reference SQL and their laws."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from tripwright.plans import daily, quality
from tripwright.sqltext import reference_sql

JOBS = [
    ("trip_quality_report", quality.trip_quality_report),
    ("late_trip_summary", quality.late_trip_summary),
    ("duplicate_trip_groups", quality.duplicate_trip_groups),
    ("route_durations", quality.route_durations),
    ("dropoff_delay_by_hour", quality.dropoff_delay_by_hour),
    ("extract_drift_report", quality.extract_drift_report),
    ("vendor_revenue_monthly_rollup", daily.vendor_revenue_monthly_rollup),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, scale):
    from compare import data_dir

    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), reference_sql(name), tables)


def test_repeats_agree_with_duplicate_groups(spark, odd):
    report = quality.trip_quality_report(spark, odd).agg(F.sum("repeated_rows")).first()[0]
    dups = quality.duplicate_trip_groups(spark, odd).agg(
        F.sum("copies") - F.count(F.lit(1))
    ).first()[0]
    assert report == dups


def test_late_summary_sums_to_rows(spark, odd):
    late = quality.late_trip_summary(spark, odd).groupBy("source_file").agg(F.sum("trips").alias("t"))
    report = quality.trip_quality_report(spark, odd).select("source_file", "rows")
    assert late.join(report, "source_file").where(F.col("t") != F.col("rows")).count() == 0
