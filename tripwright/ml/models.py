"""Training, evaluating, saving and applying the trip-duration model.

The model is one MLlib ``PipelineModel``: the preprocessing stages of
``tripwright.ml.preprocess`` followed by a squared-error regressor, so the
artifact that is evaluated is exactly the one that scores requests. The
default regressor is gradient-boosted trees (nonlinear); a linear regression
on the same features serves as the cheap baseline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.ml.preprocess import LARGEST_CATEGORY, feature_pipeline, frequent_inputs, raw_feature_pipeline
from tripwright.operators.ordering import exact_medians
from tripwright.schemas import LABEL

MODEL_GROUP = "trip-duration-regressor"
SEED = 40
SMALLEST_LEAF = 0.05  # share of the training rows
ROWS_AT_ONCE = 200_000  # training rows in one task
ERRORS = ["n_train", "n_test", "mse", "baseline_mse", "train_mse", "train_baseline_mse"]


def regressor(kind: str = "gbt"):
    """The squared-error regressor of a model kind."""
    if kind in ("gbt", "gbt-raw"):
        # Durations hold a few multi-day trips. Small steps and large leaves keep
        # them from bending the model around single rows.
        return GBTRegressor(
            featuresCol="features",
            labelCol=LABEL,
            lossType="squared",
            maxIter=15,
            maxDepth=2,
            stepSize=0.05,
            minWeightFractionPerNode=SMALLEST_LEAF,
            maxBins=LARGEST_CATEGORY + 1 if kind == "gbt-raw" else 32,
            seed=SEED,
        )
    if kind == "linear":
        # Ridge on the raw 0/1 indicators: a rarely seen zone or hour keeps a
        # small coefficient instead of an extreme one.
        return LinearRegression(
            featuresCol="features",
            labelCol=LABEL,
            regParam=1000.0,
            elasticNetParam=0.0,
            standardization=False,
            solver="normal",
        )
    raise ValueError(f"unknown model kind {kind!r}")


def fit_model(train: DataFrame, kind: str = "gbt") -> PipelineModel:
    """Fit preprocessing and regressor on labelled training rows.

    The preprocessing never sees the label, and the regressor learns the label
    as it is. The training rows are cached for the duration of the fit, which
    scans them once per statistic. The kind ``gbt-raw`` learns from the inputs' own
    values, in parts of a bounded number of rows, the others from the encoded ones.
    """
    inputs = raw_feature_pipeline() if kind == "gbt-raw" else feature_pipeline()
    labelled = train.where(F.col(LABEL).isNotNull())
    if kind == "gbt-raw" and (parts := -(-labelled.count() // ROWS_AT_ONCE)) > 1:
        labelled = labelled.repartition(parts)
    labelled = labelled.persist()
    try:
        encoded = inputs.fit(labelled)
        rows = encoded.transform(labelled)
        fitted = _fit_trees(encoded, rows) if kind == "gbt" else [regressor(kind).fit(rows)]
        return PipelineModel([*encoded.stages, *fitted])
    finally:
        labelled.unpersist()


def _fit_trees(encoded: PipelineModel, rows: DataFrame) -> list[Transformer]:
    """Boosted trees on the encoded inputs, with the step that picks those they can split by.

    Most places of the vector stand for levels too rare to fill a leaf, so no tree
    can split by them. Rows that are alike in all others always share a leaf, and
    their mean label and number tell squared-error trees as much as the rows do.
    At most 20 levels of an input are frequent enough, which bounds the different
    rows however many there are.
    """
    n_rows = rows.count()
    places = frequent_inputs(encoded, n_rows, SMALLEST_LEAF * n_rows)
    slicer = VectorSlicer(inputCol="features", outputCol="split_features", indices=places)
    alike = slicer.transform(rows).groupBy("split_features").agg(F.avg(LABEL).alias(LABEL), F.count(F.lit(1)).alias("rows")).persist()
    try:
        return [slicer, regressor().setFeaturesCol("split_features").setWeightCol("rows").fit(alike)]
    finally:
        alike.unpersist()


def squared_errors(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions and squared errors on labelled rows."""
    scored = model.transform(rows.where(F.col(LABEL).isNotNull()))
    err = F.col("prediction") - F.col(LABEL)
    return scored.select("*", (err * err).alias("_sq"))


def evaluate(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: labelled rows, errors and constant baselines on test and train rows.

    The baseline predicts the mean training label for every row.
    """
    mu = train.agg(F.avg(LABEL)).first()[0]
    apart = F.col(LABEL) - F.lit(mu)
    # Both sets go through the model in one pass, and only two rows of sums come out of it.
    both = train.withColumn("_part", F.lit("train")).unionByName(test.withColumn("_part", F.lit("test")), allowMissingColumns=True)

    def of(part: str, value: Column) -> Column:
        return F.when(F.col("_part") == part, value)

    return squared_errors(model, both).agg(
        F.count(of("train", F.lit(1))).alias("n_train"),
        F.avg(of("train", F.col("_sq"))).alias("train_mse"),
        F.avg(of("train", apart * apart)).alias("train_baseline_mse"),
        F.count(of("test", F.lit(1))).alias("n_test"),
        F.avg(of("test", F.col("_sq"))).alias("mse"),
        F.avg(of("test", apart * apart)).alias("baseline_mse"),
    )


def test_mse(model: PipelineModel, test: DataFrame) -> float | None:
    return squared_errors(model, test).agg(F.avg("_sq")).first()[0]


def backtest(rows: DataFrame, kind: str = "gbt") -> DataFrame:
    """Errors on each month of run dates but the first, by a model fitted on all earlier months.

    ``rows`` are training rows with their ``run_date``; those without a label
    are left out. The model is fitted once for each month of the calendar, and
    the rows are read and parsed once for all of them.
    """
    month = F.trunc("run_date", "month")
    labelled = rows.where(F.col(LABEL).isNotNull()).withColumn("test_month", month).persist()
    try:
        return _monthly_errors(labelled, kind)
    finally:
        labelled.unpersist()


def _monthly_errors(labelled: DataFrame, kind: str) -> DataFrame:
    """The errors of ``backtest``, which no longer need the rows once they are returned."""
    months = sorted(r[0] for r in labelled.select("test_month").distinct().collect())
    errors, apart = [], []
    for tested in months[1:]:
        train, test = labelled.where(F.col("test_month") < F.lit(tested)), labelled.where(F.col("test_month") == F.lit(tested))
        model = fit_model(train, kind)
        errors.append((tested, *evaluate(model, train, test).select(*ERRORS).first()))
        apart.append(model.transform(test).select("test_month", F.abs(F.col("prediction") - F.col(LABEL)).alias("error")))
    spark = labelled.sparkSession
    counted = spark.createDataFrame(
        errors, "test_month date, n_train long, n_test long, mse double, baseline_mse double, train_mse double, train_baseline_mse double"
    )
    if not apart:
        return counted.select("test_month", "n_train", "n_test", "mse", F.lit(None).cast("double").alias("median_error"), *ERRORS[3:])
    medians = exact_medians(reduce(DataFrame.unionAll, apart), "test_month", "error")
    return counted.join(medians, "test_month").select(
        "test_month", "n_train", "n_test", "mse", F.col("median").alias("median_error"), *ERRORS[3:]
    )


# Bands of trip lengths, each with the number of seconds it stays below.
DURATION_BANDS = {"negative": 0, "under_1h": 3600, "1h_to_3h": 10800, "3h_to_24h": 86400, "over_24h": float("inf")}


def errors_by_duration(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """The test error in each band of true durations, and its part of the whole error.

    The baseline predicts the mean training label for every row.
    """
    band = F.coalesce(*[F.when(F.col(LABEL) < below, name) for name, below in DURATION_BANDS.items()])
    apart = F.col(LABEL) - F.lit(train.agg(F.avg(LABEL)).first()[0])
    bands = squared_errors(model, test).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("_sq").alias("mse"),
        F.avg(apart * apart).alias("baseline_mse"),
        F.sum("_sq").alias("_sum"),
    )
    whole = F.sum("_sum").over(Window.partitionBy())  # over five rows at most
    return bands.select("band", "n_test", "mse", "baseline_mse", F.try_divide("_sum", whole).alias("error_share"))


def save_model(model: PipelineModel, path: str) -> str:
    """Save preprocessing and regressor together at a new path."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def metrics_report(mse: DataFrame) -> DataFrame:
    """The nested report the model stage publishes for a test MSE.

    ``mse`` has one row and a ``mse`` column. The deviation is not
    estimated and is reported as the text ``NaN``.
    """
    return mse.select(
        F.struct(
            F.struct(
                F.col("mse").cast("double").alias("value"),
                F.lit("NaN").alias("standard_deviation"),
            ).alias("mse")
        ).alias("regression_metrics")
    )
