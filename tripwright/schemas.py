"""Column names and types of the trip data and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# The 18 columns of a monthly yellow-taxi trip file, in file order, with the
# Spark type each one is parsed into.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", MONEY),
    ("extra", MONEY),
    ("mta_tax", MONEY),
    ("tip_amount", MONEY),
    ("tolls_amount", MONEY),
    ("improvement_surcharge", MONEY),
    ("total_amount", MONEY),
    ("congestion_surcharge", MONEY),
]

TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]

TRIP_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in TRIP_COLUMNS]
    + [T.StructField("source_file", T.StringType(), True)]
)

# The ten columns whose identical values collapse trips into one ML extract
# row, in the order the extract file lists them.
EXTRACT_KEYS = [
    "day",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "PULocationID",
    "DOLocationID",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "month",
]

# Inputs of the trip-duration model: categorical columns are one-hot encoded
# in this order after the numeric block.
NUMERIC_FEATURES = ["improvement_surcharge"]
CATEGORICAL_FEATURES = [
    "day",
    "PULocationID",
    "DOLocationID",
    "month",
    "pickup_hour",
    "dropoff_hour",
]
MODEL_FEATURES = [
    "day",
    "PULocationID",
    "DOLocationID",
    "month",
    "improvement_surcharge",
    "pickup_hour",
    "dropoff_hour",
]
LABEL = "duration"

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), True),
        T.StructField("model_group", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("mse", T.DoubleType(), True),
        T.StructField("model_path", T.StringType(), True),
    ]
)
