"""Extracts that follow later corrections of their trips.

Trips arrive in versions. The table of current trips keeps the newest version
of each, partitioned by run date. A delivery may move a trip from one run date
to another, so the extracts and current trips of both dates are rewritten, and
no others. Other reports by run date can follow corrections in the same way.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.dates import as_date, trip_run_date
from tripwright.operators import reports
from tripwright.plans.daily import EXTRACT_COLUMNS, FULL_SPAN
from tripwright.session import configure, job_dir, table_path
from tripwright.sources.sinks import overwrite_date_partitions, path_exists, read_date_partitions

# Where trips lie that belong to no run date, such as a 31st in a 30-day month.
NO_RUN_DATE = dt.date(1900, 1, 1)


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per ``trip_id``, its largest ``version``, with the trip's run date.

    Row order and repeated rows change nothing. Each task passes on one row
    per trip, however often a trip was corrected.
    """
    newest = F.max_by(F.struct(*[c for c in versions.columns if c != "trip_id"]), "version")
    run_date = trip_run_date(F.col("source_file"), F.col("tpep_pickup_datetime"))
    return (
        versions.groupBy("trip_id")
        .agg(newest.alias("newest"))
        .select("trip_id", "newest.*")
        .withColumn("run_date", F.coalesce(run_date, F.lit(NO_RUN_DATE)))
    )


def apply_trip_versions(
    versions: DataFrame, root: str, report: Callable[[DataFrame], DataFrame] = reports.ml_extract, name: str = "extracts"
) -> list[dt.date]:
    """Bring ``root/current`` and the ``report`` of its trips, ``root/name``, up to date; the run dates rewritten.

    A version that isn't newer than the current one changes nothing. The
    current trips are replaced last, so a delivery that failed half-way is
    completed by applying it again before the next one.
    """
    spark = versions.sparkSession
    table, changes = f"{root}/current", f"{root}/changes"
    newest = newest_versions(versions)
    if path_exists(spark, table):
        known = spark.read.schema(newest.schema).parquet(table)
    else:
        known = spark.createDataFrame([], newest.schema)
    before = known.select("trip_id", F.col("version").alias("old_version"), F.col("run_date").alias("old_date"))
    newer = F.col("old_version").isNull() | (F.col("version") > F.col("old_version"))
    newest.join(before, "trip_id", "left").where(newer).write.mode("overwrite").parquet(changes)

    news = spark.read.parquet(changes)
    moves = news.select(F.explode(F.array("run_date", "old_date")).alias("date")).dropna().distinct()
    dates = sorted(row["date"] for row in moves.collect())  # no more than the calendar has
    kept = known.where(F.col("run_date").isin(dates)).join(news, "trip_id", "left_anti")
    current = kept.unionByName(news.select(*newest.columns).dropDuplicates(["trip_id"]))
    changed = report(current.where(F.col("run_date") != F.lit(NO_RUN_DATE)))
    overwrite_date_partitions(changed, f"{root}/{name}", dates)
    overwrite_date_partitions(current, table, dates)
    return dates


def corrected_ml_extract(spark: SparkSession, tables_dir: str, start=FULL_SPAN[0], end=FULL_SPAN[1]) -> DataFrame:
    """Daily ML extracts from the newest version of every trip in ``trip_versions``.

    Each call starts without any trips; ``apply_trip_versions`` takes further
    deliveries.
    """
    configure(spark)
    versions = spark.read.parquet(table_path(tables_dir, "trip_versions"))
    root = job_dir(spark, tables_dir, "corrected_trips", uuid.uuid4().hex)
    apply_trip_versions(versions, root)
    schema = spark.read.parquet(f"{root}/extracts").schema
    return read_date_partitions(spark, f"{root}/extracts", as_date(start), as_date(end), schema, EXTRACT_COLUMNS)
