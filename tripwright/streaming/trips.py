"""Streaming versions of the daily jobs and of CSV ingestion.

Sources are Structured Streaming file sources over a folder (new files are
new input). Every query keeps its offsets, and where needed its state, in a
checkpoint under the shared folder, and every sink is idempotent per
micro-batch, so a stop and restart resumes without loss or double counting.
``run_until_caught_up`` processes everything available and stops, which is
how a scheduler runs them; the same queries run continuously with a
processing-time trigger.

Late rows are never dropped: there is no watermark, because a trip is
assigned to the run date of its file's month, and the state kept per run
date and vendor or zone is bounded by the calendar and the zone list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.dates import trip_run_date
from tripwright.operators import reports
from tripwright.plans.corrections import apply_trip_versions
from tripwright.schemas import EXTRACT_KEYS, TRIP_SCHEMA
from tripwright.sources import csv_lines
from tripwright.sources.sinks import is_folder, path_exists

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


FILES_PER_BATCH = 64


def read_stream(spark: SparkSession, table: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the Parquet files of ``table``, a folder of files or one file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, table):
        return reader.parquet(table)
    folder, name = table.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a query, process all available input, and wait for it to stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _with_run_date(trips: DataFrame) -> DataFrame:
    run_date = trip_run_date(F.col("source_file"), F.col("tpep_pickup_datetime"))
    return trips.withColumn("run_date", run_date).where(F.col("run_date").isNotNull())


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _replace_batch_partition(path: str, prepare):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(path)

    return write


# --- running reports ------------------------------------------------------


def vendor_revenue_stream(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Keep per run date and vendor the exact sum and count of totals.

    The running state has one row per run date and vendor; after each
    micro-batch the whole (small) state replaces the result table.
    """
    state = (
        _with_run_date(trips)
        .where(F.col("VendorID").isNotNull())
        .groupBy("run_date", "VendorID")
        .agg(F.sum("total_amount").alias("amount_sum"), F.count("total_amount").alias("amount_n"))
    )
    writer = state.writeStream.outputMode("complete").foreachBatch(_replace_table(table))
    run_until_caught_up(writer, checkpoint)


def vendor_revenue_result(spark: SparkSession, table: str) -> DataFrame:
    state = spark.read.parquet(table)
    return state.select(
        "run_date",
        "VendorID",
        F.dayofmonth("run_date").alias("day"),
        F.month("run_date").alias("month"),
        F.try_divide(F.col("amount_sum").cast("double"), F.col("amount_n")).alias("total_amount"),
    )


def zone_activity_stream(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Keep per run date and zone the touching trips and round trips."""
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    zones = F.array_distinct(F.filter(F.array(pu, do), lambda z: z.isNotNull()))
    zone = F.col("LocationID")
    state = (
        _with_run_date(trips)
        .select("run_date", pu, do, F.explode(zones).alias("LocationID"))
        .groupBy("run_date", "LocationID")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.count_if((pu == zone) & (do == zone)).alias("round_trips"),
        )
    )
    writer = state.writeStream.outputMode("complete").foreachBatch(_replace_table(table))
    run_until_caught_up(writer, checkpoint)


def ml_extract_stream(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Write each micro-batch's collapsed counts as its own partition.

    The extract's keys are nearly unique, so keeping them as streaming
    state would hold the whole extract in the state store. Instead each
    micro-batch adds a partition of partial counts, replaced if the batch
    is replayed after a failure; reading sums the partials.
    """
    keyed = (
        _with_run_date(trips)
        .withColumn("day", F.dayofmonth("run_date"))
        .withColumn("month", F.month("run_date"))
        .dropna(subset=EXTRACT_KEYS)
    )

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.groupBy("run_date", *EXTRACT_KEYS).agg(F.count(F.lit(1)).alias("counts"))

    writer = keyed.writeStream.foreachBatch(_replace_batch_partition(table, prepare))
    run_until_caught_up(writer, checkpoint)


def ml_extract_result(spark: SparkSession, table: str) -> DataFrame:
    partials = spark.read.parquet(table)
    return partials.groupBy("run_date", *EXTRACT_KEYS).agg(F.sum("counts").cast("long").alias("counts"))


def corrected_revenue_stream(versions: DataFrame, root: str, checkpoint: str) -> None:
    """Keep vendor revenue right while versions of trips arrive.

    Each micro-batch rewrites the run dates whose trips it changes. A batch that
    runs again finds its versions applied, or completes what it had begun.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_trip_versions(batch, root, reports.vendor_revenue_with_counts, "revenue")

    run_until_caught_up(versions.writeStream.foreachBatch(apply), checkpoint)


def corrected_revenue_result(spark: SparkSession, root: str) -> DataFrame:
    revenue = spark.read.parquet(f"{root}/revenue")
    day, month = F.dayofmonth("run_date").alias("day"), F.month("run_date").alias("month")
    return revenue.select("run_date", "VendorID", day, month, "trips", "total_amount")


# --- CSV lines as they arrive ---------------------------------------------


def ingest_stream(lines: DataFrame, root: str, checkpoint: str) -> None:
    """Bind and type CSV lines as they arrive, whatever the order of arrival.

    Each micro-batch records the headers it brings, then binds its data
    lines together with the lines still waiting for their file's header.
    Valid trips, rejected lines and still-waiting lines are written as the
    batch's own partitions under ``root``, so a replayed batch replaces
    exactly what it wrote and every line lands once.
    """
    spark = lines.sparkSession
    headers_path, pending_path = f"{root}/headers", f"{root}/pending"
    trips_path, rejected_path = f"{root}/trips", f"{root}/quarantine"

    def _partition(df: DataFrame, path: str, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(path)

    def _read_upto(path: str, schema: T.StructType, batch_id: int, exact: bool = False) -> DataFrame:
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        table = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
        cond = F.col("batch_id") == batch_id if exact else F.col("batch_id") <= batch_id
        return table.where(cond).drop("batch_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _partition(csv_lines.file_headers(batch), headers_path, batch_id)
            headers = _read_upto(
                headers_path,
                T.StructType([T.StructField("source_file", T.StringType()), T.StructField("_header", T.ArrayType(T.StringType()))]),
                batch_id,
            ).dropDuplicates(["source_file"])
            waiting = _read_upto(pending_path, LINES_SCHEMA, batch_id - 1, exact=True)
            data = batch.where(F.col("line_number") != csv_lines.HEADER_LINE).select(
                "source_file", "line_number", "line"
            )
            candidates = data.unionByName(waiting)
            known = headers.select("source_file")
            ready = candidates.join(known, "source_file", "left_semi")
            still = candidates.join(known, "source_file", "left_anti")
            classified = csv_lines.classify_lines(ready, headers=headers).persist()
            try:
                _partition(csv_lines.valid_rows(classified), trips_path, batch_id)
                _partition(csv_lines.rejected_rows(classified), rejected_path, batch_id)
            finally:
                classified.unpersist()
            _partition(still, pending_path, batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(process), checkpoint)


def ingested_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/trips").select(*csv_lines.INGESTED_COLUMNS)


def trips_stream(spark: SparkSession, table: str) -> DataFrame:
    """A stream of typed trip records."""
    return read_stream(spark, table, TRIP_SCHEMA)


def lines_stream(spark: SparkSession, table: str) -> DataFrame:
    """A stream of raw CSV lines."""
    return read_stream(spark, table, LINES_SCHEMA)
