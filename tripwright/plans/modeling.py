"""Jobs of the trip-duration model: features, training, evaluation, scoring.

All jobs read ``extract_rows`` (the stored daily extracts) and, for scoring,
``scoring_requests`` and ``model_runs`` from a tables folder. Artifacts,
reports, predictions and the model runs table live under the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.ml import features as feats
from tripwright.ml import models, registry
from tripwright.ml import requests as rq
from tripwright.ml.preprocess import fit_features
from tripwright.plans.daily import FULL_SPAN, ml_extract_table
from tripwright.schemas import LABEL, MODEL_FEATURES
from tripwright.session import configure, job_dir, table_path
from tripwright.sources import extracts
from tripwright.sources.sinks import export_csv, path_exists, write_json_document

TRAINING_COLUMNS = ["run_date", *MODEL_FEATURES, LABEL, "split"]


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return extracts.read_extract_rows(spark, table_path(tables_dir, "extract_rows"))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, "scoring_requests"))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(registry.MODEL_RUNS_SCHEMA).parquet(table_path(tables_dir, "model_runs"))


# --- extract scans --------------------------------------------------------


def scan_daily_extracts(spark: SparkSession, tables_dir: str, start="2024-01-20", end="2024-02-29") -> DataFrame:
    """Typed extract rows for a date range; dates without a file are reported."""
    rows = _rows(spark, tables_dir)
    missing = extracts.missing_dates(rows, start, end)
    missing.write.mode("overwrite").parquet(job_dir(spark, tables_dir, "extract_scan", "missing_dates"))
    return extracts.typed_extracts(rows, start, end)


def missing_extract_dates(spark: SparkSession, tables_dir: str, start="2024-01-01", end="2024-04-30") -> DataFrame:
    """Calendar dates in a range without a daily extract file."""
    return extracts.missing_dates(_rows(spark, tables_dir), start, end)


def parse_duration_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded duration text of extract rows in seconds."""
    return extracts.parsed_durations(_rows(spark, tables_dir))


def derive_trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration and pickup and drop-off hours from the extract timestamps."""
    return extracts.trip_features(_rows(spark, tables_dir)).select(
        "source_file", "row_index", F.col("_duration").alias("duration"), "pickup_hour", "dropoff_hour"
    )


# --- training table -------------------------------------------------------


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded 70/30 split of every extract row."""
    return feats.row_splits(_rows(spark, tables_dir))


def write_training_table(training: DataFrame, path: str) -> None:
    """Write the training table with one partition per split, replacing both."""
    training.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "split"
    ).parquet(path)


def export_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All extract rows as one CSV training set with a header and no index, read back."""
    rows = _rows(spark, tables_dir).drop("source_file", "row_index")
    return export_csv(rows, job_dir(spark, tables_dir, "training_csv"))


def training_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, label and split of every extract row, written by split."""
    path = job_dir(spark, tables_dir, "training_table")
    write_training_table(feats.training_rows(_rows(spark, tables_dir)), path)
    return spark.read.parquet(path).select(*TRAINING_COLUMNS)


def sink_split_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test sets written as separate partitions and read back."""
    path = job_dir(spark, tables_dir, "split_datasets")
    write_training_table(feats.training_rows(_rows(spark, tables_dir)).drop("run_date"), path)
    return spark.read.parquet(path).select("split", *MODEL_FEATURES, LABEL)


# --- fitted statistics ----------------------------------------------------


def _feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.feature_rows(_rows(spark, tables_dir))


def fit_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact medians of the numeric inputs over all extract rows."""
    return feats.fit_medians(_feature_rows(spark, tables_dir))


def approx_fit_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based medians of the numeric inputs, for very large inputs."""
    return feats.approx_fit_medians(_feature_rows(spark, tables_dir))


def fit_mean_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of the numeric inputs after median filling."""
    return feats.fit_mean_std(_feature_rows(spark, tables_dir))


def fit_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each categorical input."""
    return feats.fit_modes(_feature_rows(spark, tables_dir))


def fit_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted levels and one-hot slots of each categorical input."""
    return feats.fit_categories(_feature_rows(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract row encoded as the model's feature vector."""
    rows = _feature_rows(spark, tables_dir)
    prep = fit_features(rows)
    return prep.transform(rows).select(
        "source_file", "row_index", vector_to_array("features").alias("features")
    )


def encode_request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request samples encoded with the preprocessing fitted on the extracts."""
    prep = fit_features(_feature_rows(spark, tables_dir))
    samples = rq.samples(_requests(spark, tables_dir))
    return prep.transform(samples).select(
        "request_id", "sample_index", vector_to_array("features").alias("features")
    )


# --- training and evaluation ---------------------------------------------


ERROR_COLUMNS = ["n_train", "n_test", "mse", "baseline_mse"]


def _new_model_dir(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """A folder of its own for each trained model, so no run points to a newer one."""
    return job_dir(spark, tables_dir, "models", f"{models.MODEL_GROUP}-{kind}", uuid.uuid4().hex)


def _split_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    data = feats.training_rows(_rows(spark, tables_dir))
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def _registered(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Runs registered here, and the path of their table. They add to the given ``model_runs``."""
    path = job_dir(spark, tables_dir, "registered_runs")
    if not path_exists(spark, path):
        return spark.createDataFrame([], registry.MODEL_RUNS_SCHEMA), path
    return spark.read.schema(registry.MODEL_RUNS_SCHEMA).parquet(path), path


def _fit_and_save(spark: SparkSession, train: DataFrame, test: DataFrame, kind: str, base: str) -> tuple[DataFrame, str]:
    """Fit a model and save it and its report under ``base``; its errors and the artifact's path."""
    model = models.fit_model(train, kind)
    models.save_model(model, f"{base}/artifact")
    errors = models.evaluate(model, train, test)
    result = spark.createDataFrame(errors.collect(), errors.schema)
    write_json_document(models.metrics_report(result.select("mse")), f"{base}/report")
    return result, f"{base}/artifact"


def train_model(spark: SparkSession, tables_dir: str, kind: str = "gbt") -> tuple[DataFrame, str]:
    """Fit, evaluate, save and report a duration model.

    Returns one row of errors (see ``models.evaluate``) and the artifact's path.
    """
    return _fit_and_save(spark, *_split_rows(spark, tables_dir), kind, _new_model_dir(spark, tables_dir, kind))


def _register(spark: SparkSession, tables_dir: str, mse: float | None, path: str) -> int:
    """Add a trained model to the registered runs; its version, above those of all runs."""
    own, table = _registered(spark, tables_dir)
    known = _runs(spark, tables_dir).unionByName(own)
    return registry.register_run(known, table, group=models.MODEL_GROUP, mse=mse, model_path=path)


def _train_and_register(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Errors of a newly trained duration model and its version in the registry."""
    result, path = train_model(spark, tables_dir)
    return result, _register(spark, tables_dir, result.first()["mse"], path)


def train_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted duration model: test MSE against the constant baseline."""
    return _train_and_register(spark, tables_dir)[0].select(*ERROR_COLUMNS)


def linear_baseline_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear duration model on the same features, as a cheap baseline."""
    result, _ = train_model(spark, tables_dir, "linear")
    return result.select(*ERROR_COLUMNS, "train_mse", "train_baseline_mse")


def backtest_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors month by month, each of a model that knows only the months before."""
    return models.backtest(feats.training_rows(_rows(spark, tables_dir)))


def release_better_model(spark: SparkSession, tables_dir: str, runs: DataFrame, since: str, group: str = models.MODEL_GROUP) -> DataFrame:
    """Train a new model, and register it only if it beats the served one on test rows from ``since`` on.

    The served run is the newest approved one of ``group`` in ``runs``. One row
    tells both errors and, if the new model is better, its version.
    """
    served = registry.approved_model_of(runs, group)
    train, test = _split_rows(spark, tables_dir)
    newest = test.where((F.col("run_date") >= F.lit(since).cast("date")) & F.col(LABEL).isNotNull())
    model = models.fit_model(train)
    path = models.save_model(model, job_dir(spark, tables_dir, "candidates", uuid.uuid4().hex))
    served_mse = models.test_mse(models.load_model(served["model_path"]), newest)
    new_mse = models.test_mse(model, newest)
    better = new_mse is not None and new_mse < served_mse
    version = _register(spark, tables_dir, new_mse, path) if better else None
    return spark.createDataFrame(
        [(served["version"], newest.count(), served_mse, new_mse, better, version)],
        "served_version long, n_test long, served_mse double, new_mse double, registered boolean, new_version long",
    )


def train_on_raw_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A duration model on the seven inputs' own values, saved, reloaded and applied to every request sample.

    It is no run of the registry, so scoring goes on with the encoded model.
    """
    base = job_dir(spark, tables_dir, "raw_models", uuid.uuid4().hex)
    errors, path = _fit_and_save(spark, *_split_rows(spark, tables_dir), "gbt-raw", base)
    samples = rq.samples(_requests(spark, tables_dir))
    models.load_model(path).transform(samples).select("request_id", "sample_index", "prediction").write.parquet(f"{base}/predictions")
    finite = F.count_if(F.abs("prediction") < float("inf")).alias("n_scored")
    scored = spark.read.parquet(f"{base}/predictions").agg(finite)
    return errors.select(*ERROR_COLUMNS, "train_mse", "train_baseline_mse").crossJoin(scored)


def train_from_trips(spark: SparkSession, tables_dir: str, start=FULL_SPAN[0], end=FULL_SPAN[1]) -> DataFrame:
    """From monthly trips to a registered duration model in one run.

    The daily extracts are written by run date, and the model learns from what
    they give back. Its artifact lies apart from those of models trained on the
    stored extracts, so scoring goes on with the latter.
    """
    extract = ml_extract_table(spark, tables_dir, start, end)
    data = feats.extract_training_rows(extract)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    base = job_dir(spark, tables_dir, "trip_models", uuid.uuid4().hex)
    errors, path = _fit_and_save(spark, train, test, "gbt", base)
    version = _register(spark, tables_dir, errors.first()["mse"], path)
    size = extract.agg(F.countDistinct("run_date").alias("run_dates"), F.count(F.lit(1)).alias("n_rows"))
    return size.crossJoin(errors).select(
        "run_dates", "n_rows", "n_train", "n_test", "mse", "train_mse", "train_baseline_mse", F.lit(version).cast("long").alias("version")
    )


def _artifact(spark: SparkSession, tables_dir: str):
    """The newest duration model trained here, trained first when there is none yet."""
    own = job_dir(spark, tables_dir, "models")

    def newest():
        runs, _ = _registered(spark, tables_dir)
        return runs.where(F.col("model_path").startswith(own)).agg(F.max_by("model_path", "version")).first()[0]

    path = newest()
    if path is None:
        _train_and_register(spark, tables_dir)
        path = newest()
    return models.load_model(path)


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's test MSE as the nested metrics report, written as JSON."""
    model = _artifact(spark, tables_dir)
    _, test = _split_rows(spark, tables_dir)
    mse = models.test_mse(model, test)
    report = models.metrics_report(spark.createDataFrame([(mse,)], "mse double"))
    write_json_document(report, job_dir(spark, tables_dir, "evaluation"))
    return report


def model_error_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's test error by true trip length, since a few very long trips dominate it."""
    return models.errors_by_duration(_artifact(spark, tables_dir), *_split_rows(spark, tables_dir))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a freshly fitted model and of its saved-and-reloaded copy."""
    train, test = _split_rows(spark, tables_dir)
    fitted = models.fit_model(train, "gbt")
    path = _new_model_dir(spark, tables_dir, "roundtrip")
    models.save_model(fitted, path)
    reloaded = models.load_model(path)
    labelled = test.where(F.col(LABEL).isNotNull())
    before = fitted.transform(labelled).select(
        *labelled.columns, F.col("prediction").alias("prediction_before")
    )
    return reloaded.transform(before).select(
        "prediction_before", F.col("prediction").alias("prediction_after")
    )


# --- scoring requests -----------------------------------------------------


def parse_samples_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per sample of every accepted request."""
    return rq.samples(_requests(spark, tables_dir))


def request_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value of each categorical input, its share in training rows and in request samples."""
    return feats.value_shares(_feature_rows(spark, tables_dir), rq.samples(_requests(spark, tables_dir)))


def reject_bad_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot be accepted, with the reason."""
    return rq.rejected(_requests(spark, tables_dir))


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _artifact(spark, tables_dir)
    samples = rq.samples(_requests(spark, tables_dir))
    return model.transform(samples).select("request_id", "sample_index", "prediction")


def score_trip_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted duration of every accepted sample, written keyed by request and sample."""
    out = job_dir(spark, tables_dir, "scoring")
    rq.rejected(_requests(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/rejected")
    _predictions(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def score_with_run(spark: SparkSession, runs: DataFrame, requests: DataFrame, group: str = models.MODEL_GROUP) -> DataFrame:
    """Predictions for every accepted sample by the newest approved run of ``group``."""
    run = registry.approved_model_of(runs, group)
    scored = models.load_model(run["model_path"]).transform(rq.samples(requests))
    return scored.select("request_id", "sample_index", F.lit(run["version"]).cast("long").alias("version"), "prediction")


def prediction_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted request's predictions as its JSON reply."""
    requests = _requests(spark, tables_dir)
    return rq.replies(rq.accepted(requests), _predictions(spark, tables_dir))


# --- model runs -----------------------------------------------------------


def register_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given model runs and the run of a newly trained model.

    The run is appended to those registered by earlier calls, which stay.
    """
    given = _runs(spark, tables_dir)
    _, version = _train_and_register(spark, tables_dir)
    runs, _ = _registered(spark, tables_dir)
    return given.unionByName(runs.where(F.col("version") == version)).select(
        "version", "model_group", "created_at", "status", "mse", "model_path"
    )


def reconcile_model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs without their artifact, and artifacts without a run."""
    return registry.reconcile(_runs(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "model_artifacts")))


def latest_approved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model group, the newest approved run."""
    return registry.latest_approved(_runs(spark, tables_dir))


def metric_gate(spark: SparkSession, tables_dir: str, threshold: float = 40000.0) -> DataFrame:
    """Model runs whose test MSE is at most the threshold."""
    return registry.metric_gate(_runs(spark, tables_dir), threshold)
