"""The duration model's training table, its split and its fitted statistics.

Statistics are plain aggregates over the training rows. Their state is
constant-size or bounded by the number of days, zones, months and hours, so
the final merge on one task stays small however many rows there are. Medians,
whose values have no such bound, are found by ranges of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.parsing import seconds_between, timestamp_from_text
from tripwright.operators.ordering import exact_medians
from tripwright.schemas import CATEGORICAL_FEATURES, LABEL, MODEL_FEATURES, NUMERIC_FEATURES
from tripwright.sources.extracts import with_run_date

SPLIT_SEED = 40
TEST_SHARE_TENTHS = 3  # 30% of rows go to test


def split_of(*columns: Column, seed: int = SPLIT_SEED) -> Column:
    """``"test"`` for about 30% of rows, ``"train"`` for the rest.

    The choice is a 64-bit hash of the seed and the row's own values, so it
    does not depend on partitioning, order or reruns, and identical rows
    land in the same set.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(10))
    return F.when(bucket < TEST_SHARE_TENTHS, F.lit("test")).otherwise(F.lit("train"))


def _inputs(pickup: Column, dropoff: Column) -> list[Column | str]:
    """The model's inputs and label, from an extract's columns and its typed timestamps."""
    return [
        "day",
        "PULocationID",
        "DOLocationID",
        "month",
        F.col("improvement_surcharge").cast("double").alias("improvement_surcharge"),
        F.hour(pickup).alias("pickup_hour"),
        F.hour(dropoff).alias("dropoff_hour"),
        seconds_between(pickup, dropoff).alias(LABEL),
    ]


def _typed_timestamps() -> tuple[Column, Column]:
    return timestamp_from_text(F.col("tpep_pickup_datetime")), timestamp_from_text(F.col("tpep_dropoff_datetime"))


def training_rows(rows: DataFrame) -> DataFrame:
    """Stored extract rows as model inputs: seven features, the label and the split.

    One row per stored row, repeats included (``counts`` is not a weight).
    The label is drop-off minus pickup in seconds, null when a timestamp is
    not valid text.
    """
    split = split_of(*[F.col(c) for c in rows.columns])
    return with_run_date(rows).select("run_date", *_inputs(*_typed_timestamps()), split.alias("split"))


def extract_training_rows(extract: DataFrame) -> DataFrame:
    """The same for extract rows straight from the trips, whose timestamps are typed."""
    split = split_of(*[F.col(c) for c in extract.columns])
    inputs = _inputs(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return extract.select("run_date", *inputs, split.alias("split"))


def row_splits(rows: DataFrame) -> DataFrame:
    """The split of every extract row, keyed by file and index."""
    return rows.select("source_file", "row_index", split_of(*[F.col(c) for c in rows.columns]).alias("split"))


def _unpivot(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value"))
                    for c in columns
                ]
            )
        ).alias("cell")
    ).select("cell.column", "cell.value")


def _columns_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """The names of the columns, one row for each."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"))


def fit_medians(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact median (interpolated on even counts) and count of non-null values."""
    cols = columns or [*NUMERIC_FEATURES, LABEL]
    found = exact_medians(_unpivot(df, cols, "double"), "column", "value")
    return _columns_frame(df, cols).join(F.broadcast(found), "column", "left").select(
        "column", "median", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def approx_fit_medians(
    df: DataFrame, columns: list[str] | None = None, rank_error: float = 0.001
) -> DataFrame:
    """Median within ``rank_error * n`` ranks, from a mergeable quantile sketch."""
    cols = columns or [*NUMERIC_FEATURES, LABEL]
    accuracy = int(round(1.0 / rank_error))
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("median"), F.col(f"n{i}").alias("n"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
    ).select("s.*")


def numeric_statistics(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Median, and mean and population deviation after filling nulls with it.

    One pass gives each column's count, mean and population variance of the
    non-null values, and the ``k`` filled-in copies of the median are added
    exactly with the parallel-variance formula. ``scale`` is the deviation, or 1
    for a constant column.
    """
    cells = _unpivot(df, columns or [*NUMERIC_FEATURES, LABEL], "double")
    x = F.col("value")
    moments = cells.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(x).alias("avg"),
        F.var_pop(x).alias("var"),
        # The filled-in median lies between the two, so it changes neither.
        (F.min(x) == F.max(x)).alias("same"),
    )
    rows, n, a, v, m = (F.col(c) for c in ("rows", "n", "avg", "var", "median"))
    k = rows - n
    mean = F.when(k == 0, a).otherwise(F.try_divide(n * a + k * m, rows))
    spread = n * (v + (a - F.col("mean")) * (a - F.col("mean"))) + k * (m - F.col("mean")) * (m - F.col("mean"))
    var = F.when(k == 0, v).otherwise(F.try_divide(spread, rows))
    # Rounding can leave a constant column a tiny deviation.
    std = F.when(F.col("same"), 0.0).otherwise(F.sqrt(F.greatest(var, F.lit(0.0))))
    scale = F.when(F.col("std") > 0, F.col("std")).otherwise(1.0)
    return (
        fit_medians(df, columns)
        .join(moments, "column", "left")
        .select("*", mean.alias("mean"))
        .select("*", std.alias("std"))
        .select("column", "median", "mean", "std", scale.alias("scale"))
    )


def fit_mean_std(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Mean, population deviation and scale of the numeric inputs after median filling."""
    return numeric_statistics(df, columns).drop("median")


def value_frequencies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How often each non-null value of the categorical inputs occurs."""
    return (
        _unpivot(df, columns or CATEGORICAL_FEATURES, "int")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def fit_modes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Most frequent non-null value per column, smallest on ties, with its count."""
    cols = columns or CATEGORICAL_FEATURES
    best = value_frequencies(df, cols).groupBy("column").agg(
        F.max(F.struct("frequency", (-F.col("value")).alias("neg"))).alias("b")
    )
    return (
        _columns_frame(df, cols)
        .join(best, "column", "left")
        .select(
            "column",
            (-F.col("b.neg")).cast("int").alias("mode"),
            F.coalesce(F.col("b.frequency"), F.lit(0)).alias("frequency"),
        )
    )


def fit_categories(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sorted distinct levels per column and each level's 0-based slot.

    Levels sort numerically (2 before 10). The window runs over one
    column's distinct levels, a set bounded by the value domain.
    """
    cols = columns or CATEGORICAL_FEATURES
    levels = _unpivot(df, cols, "int").where(F.col("value").isNotNull()).distinct()
    slot = F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1
    return levels.select("column", "value", slot.cast("int").alias("slot"))


def feature_rows(rows: DataFrame) -> DataFrame:
    """Model inputs of stored extract rows, keeping file and index."""
    return rows.select("source_file", "row_index", *_inputs(*_typed_timestamps()))


def value_shares(training: DataFrame, samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How often each value of the categorical inputs occurs in training and in requests.

    One row per input and value that either side has; null is a value of its
    own. Both sides are stacked and counted together, so tasks pass on one row
    per value, and the totals come from those few rows.
    """
    cols = columns or CATEGORICAL_FEATURES
    both = _unpivot(training, cols, "int").select("*", F.lit(1).alias("old"), F.lit(0).alias("new")).unionAll(
        _unpivot(samples, cols, "int").select("*", F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    counted = both.groupBy(F.col("column").alias("feature"), "value").agg(
        F.sum("old").alias("training_rows"), F.sum("new").alias("samples")
    )
    whole = Window.partitionBy("feature")
    return counted.select(
        "*",
        F.try_divide("training_rows", F.sum("training_rows").over(whole)).alias("training_share"),
        F.try_divide("samples", F.sum("samples").over(whole)).alias("sample_share"),
    )


__all__ = [
    "MODEL_FEATURES",
    "training_rows",
    "extract_training_rows",
    "row_splits",
    "fit_medians",
    "approx_fit_medians",
    "numeric_statistics",
    "fit_mean_std",
    "value_frequencies",
    "fit_modes",
    "fit_categories",
    "feature_rows",
    "value_shares",
]
