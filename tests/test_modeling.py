"""Extract scans, fitted statistics, model runs and the duration model."""

from __future__ import annotations

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from compare import data_dir
from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tripwright.functions.parsing import duration_seconds
from tripwright.ml import models, registry
from tripwright.ml.features import feature_rows, training_rows, value_shares
from tripwright.ml.preprocess import feature_pipeline
from tripwright.operators.ordering import exact_medians
from tripwright.plans import daily, modeling
from tripwright.schemas import LABEL, MODEL_FEATURES
from tripwright.sources.extracts import EXTRACT_ROW_COLUMNS, read_extract_rows
from tripwright.sources.sinks import export_csv

ORACLES = [
    "derive_trip_features",
    "fit_medians",
    "fit_mean_std",
    "fit_modes",
    "fit_categories",
    "missing_extract_dates",
    "latest_approved_model",
    "metric_gate",
    "reject_bad_requests",
    "reconcile_model_runs",
]


def test_duration_text(spark):
    rows = [("0 days 00:06:40",), ("-1 days +23:59:00",), (" 2 days 01:00:00.5 ",), ("6 minutes",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(duration_seconds(F.col("t")).alias("s"))
    assert [r.s for r in df.collect()] == [400.0, -60.0, 176400.5, None, None]


def test_medians_by_ranges_equal_the_builtin(spark):
    rng = random.Random(1)
    rows = [("even", float(v)) for v in (1, 2, 3, 10)] + [("one", 5.0), ("none", None), ("same", 2.0), ("same", 2.0), ("same", 9.0)]
    rows += [(f"g{i % 3}", rng.choice([None, rng.gauss(0, 9), float(rng.randint(-3, 3))])) for i in range(3000)]
    values = spark.createDataFrame(rows, "name string, x double").repartition(5)
    expected = values.where("x IS NOT NULL").groupBy("name").agg(F.median("x"), F.count("x"))
    assert sorted(exact_medians(values, "name", "x").collect()) == sorted(expected.collect())
    assert exact_medians(values.limit(0), "name", "x").count() == 0


def test_split_is_stable_and_about_thirty_percent(spark):
    tables = data_dir("sf0.1")
    a = modeling.train_test_split(spark, tables)
    share = a.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert 0.28 <= share <= 0.32
    b = modeling.train_test_split(spark, tables).repartition(3)
    joined = a.alias("a").join(b.alias("b"), ["source_file", "row_index"])
    assert joined.where(F.col("a.split") != F.col("b.split")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_models_beat_the_constant(spark, scale):
    tables = data_dir(scale)
    gbt = modeling.train_duration_model(spark, tables).first()
    assert gbt.mse < gbt.baseline_mse
    lin = modeling.linear_baseline_model(spark, tables).first()
    assert lin.train_mse <= lin.train_baseline_mse
    report = modeling.evaluation_report(spark, tables).first()
    assert abs(report.regression_metrics.mse.value - gbt.mse) <= 1e-9 * gbt.mse
    bands = modeling.model_error_by_duration(spark, tables).collect()
    assert {b.band for b in bands} <= set(models.DURATION_BANDS) and sum(b.n_test for b in bands) == gbt.n_test
    assert sum(b.n_test * b.mse for b in bands) / gbt.n_test == pytest.approx(gbt.mse)
    assert sum(b.n_test * b.baseline_mse for b in bands) / gbt.n_test == pytest.approx(gbt.baseline_mse)
    assert sum(b.error_share for b in bands) == pytest.approx(1)


def test_a_model_learns_from_the_trips_themselves(spark):
    tables = data_dir("sf0.001")
    run = modeling.train_from_trips(spark, tables).first()
    extract = daily.ml_extract_backfill(spark, tables)
    assert run.n_rows == run.n_train + run.n_test == extract.count()
    assert run.run_dates == extract.select("run_date").distinct().count()
    assert run.train_mse <= run.train_baseline_mse
    assert run.version > spark.read.parquet(f"{tables}/model_runs.parquet").agg(F.max("version")).first()[0]


def test_roundtrip_predicts_the_same(spark):
    rt = modeling.model_roundtrip(spark, data_dir("sf0.01"))
    assert rt.count() > 0
    assert rt.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_each_registration_adds_a_run_with_its_own_model(spark):
    tables = data_dir("sf0.001")
    runs = spark.read.parquet(f"{tables}/model_runs.parquet")
    new = []
    for _ in range(2):
        out = modeling.register_model_run(spark, tables)
        assert out.count() == runs.count() + 1
        new.append(out.join(runs.select("version"), "version", "left_anti").first())
    assert new[1].version > new[0].version > runs.agg(F.max("version")).first()[0]
    assert new[0].model_path != new[1].model_path
    assert all(models.load_model(r.model_path) and r.status == "Approved" for r in new)


def test_versions_stay_apart_when_registered_at_once(spark, scratch):
    runs = spark.createDataFrame([(7, "g", dt.datetime(2099, 1, 1), "Approved", 1.0, "a")], registry.MODEL_RUNS_SCHEMA)
    register = partial(registry.register_run, runs, f"{scratch}/runs", group="g", mse=None)
    with ThreadPoolExecutor(6) as pool:
        versions = list(pool.map(lambda i: register(model_path=str(i)), range(6)))
    assert sorted(versions) == list(range(8, 14))
    stored = spark.read.schema(registry.MODEL_RUNS_SCHEMA).parquet(f"{scratch}/runs").collect()
    assert {(r.version, r.model_path) for r in stored} == {(v, str(i)) for i, v in enumerate(versions)}
    assert {r.created_at for r in stored} == {dt.datetime(2099, 1, 1)}


def test_a_version_is_above_runs_given_later(spark, scratch):
    source = data_dir("sf0.001")
    for table in ("extract_rows", "scoring_requests"):
        spark.read.parquet(f"{source}/{table}.parquet").limit(400).write.parquet(f"{scratch}/{table}.parquet")
    for top in (3, 90):
        given = spark.createDataFrame([(top, "g", None, None, None, None)], registry.MODEL_RUNS_SCHEMA)
        given.write.mode("overwrite").parquet(f"{scratch}/model_runs.parquet")
        assert modeling.register_model_run(spark, scratch).agg(F.max("version")).first()[0] == top + 1


def test_raw_features_predict_zones_that_training_never_saw(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/extract_rows.parquet")
    model = models.fit_model(feature_rows(rows), "gbt-raw")
    path = models.save_model(model, f"{small_tables}/model")
    odd_samples = [(3, 99, 7, 2, 1.0, 8, 9), (None,) * 7, (-1, 5000, 0, 13, -2.0, 24, 99)]
    samples = spark.createDataFrame(odd_samples, ", ".join(f"{c} {'double' if c == 'improvement_surcharge' else 'int'}" for c in MODEL_FEATURES))
    scored = models.load_model(path).transform(samples)
    # surcharge | day, zones, month and hours; values outside those of the two labelled rows become the next number
    assert [r.features.toArray().tolist() for r in scored.collect()] == [
        [1.0, 2, 5, 7, 2, 8, 9],
        [0.65, 1, 4, 4, 2, 8, 0],
        [-2.0, 2, 5, 0, 3, 24, 10],
    ]
    assert scored.where(F.abs("prediction") < float("inf")).count() == 3


def test_training_on_raw_features_scores_every_sample(spark):
    tables = data_dir("sf0.001")
    run = modeling.train_on_raw_features(spark, tables).first()
    assert run.train_mse <= run.train_baseline_mse
    assert run.n_scored == modeling.parse_samples_json(spark, tables).count()


def test_months_are_predicted_from_earlier_ones(spark):
    rows = modeling.backtest_duration_model(spark, data_dir("sf0.001")).orderBy("test_month").collect()
    assert len(rows) == 3
    for row, later in zip(rows, rows[1:]):
        assert row.n_train + row.n_test == later.n_train
    assert all(r.train_mse <= r.train_baseline_mse and r.median_error > 0 for r in rows)
    one_month = spark.createDataFrame([(dt.date(2024, 1, 5), 60.0)], "run_date date, duration double")
    assert models.backtest(one_month).columns == rows[0].__fields__ and models.backtest(one_month).count() == 0


def test_backtest_reads_its_rows_once(spark):
    rows = training_rows(read_extract_rows(spark, f"{data_dir('sf0.001')}/extract_rows.parquet")).where("run_date < '2024-03-01'")
    read = spark.sparkContext.accumulator(0)

    def counted(seconds):
        read.add(1)
        return seconds

    labels = F.udf(counted, "double").asNondeterministic()  # so that it runs once for each row that is read
    assert models.backtest(rows.withColumn(LABEL, labels(LABEL))).count() == 1
    assert read.value == rows.count()


def test_only_a_better_model_is_released(spark):
    tables = data_dir("sf0.001")
    rows = training_rows(read_extract_rows(spark, f"{tables}/extract_rows.parquet")).where(f"{LABEL} IS NOT NULL")
    far_off = models.fit_model(rows.withColumn(LABEL, F.col(LABEL) + 1e6))
    same = models.fit_model(rows.where("split = 'train'"))
    known = spark.read.parquet(f"{tables}/model_runs.parquet").agg(F.max("version")).first()[0]
    for model, released in ((far_off, True), (same, False)):
        path = models.save_model(model, f"{spark.conf.get('spark.checkpoint.dir')}/served-{released}")
        runs = spark.createDataFrame([(5, "g", dt.datetime(2024, 1, 1), "Approved", 1.0, path)], registry.MODEL_RUNS_SCHEMA)
        row = modeling.release_better_model(spark, tables, runs, "2024-04-01", "g").first()
        assert (row.served_version, row.registered) == (5, released) == (5, row.new_mse < row.served_mse)
        assert row.new_version > known if released else row.new_version is None
        assert row.n_test == rows.where("split = 'test' AND run_date >= '2024-04-01'").count()


def test_a_group_without_approved_run_is_named(spark):
    runs = spark.read.parquet(f"{data_dir('sf0.001')}/model_runs.parquet")
    with pytest.raises(registry.NoApprovedModel, match="no such group"):
        registry.approved_model_of(runs, "no such group")


@pytest.fixture()
def small_tables(spark, scratch):
    """Three extract rows, one with a broken timestamp, and one request; all made up."""
    rows = [
        ("2024_02_01_df.csv", 0, 1, "2024-02-01 08:00:00", "2024-02-01 09:10:00", 1.0, 4, 7, 1.0, 10.0, 2.5, 2, 1, None),
        ("2024_02_01_df.csv", 1, 1, "2024-02-01 23:50:00", "2024-02-02 00:10:00", 1.0, 4, 4, 0.3, 10.0, 2.5, 2, 1, None),
        ("2024_02_03_df.csv", 0, 3, "x", "2024-02-03 05:00:00", 1.0, 10, 7, 1.0, 10.0, 2.5, 2, 1, None),
    ]
    kinds = ["string", "long", "int", "string", "string", "double", "int", "int", "double", "double", "double", "int", "long", "string"]
    schema = ", ".join(f"{c} {k}" for c, k in zip(EXTRACT_ROW_COLUMNS, kinds))
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/extract_rows.parquet")
    body = '{"samples": [{"day": 3, "PULocationID": 99}]}'
    spark.createDataFrame([(1, "application/json", body)], "request_id long, content_type string, body string").write.parquet(
        f"{scratch}/scoring_requests.parquet"
    )
    return scratch


def test_features_by_hand(spark, small_tables):
    high, low = 0.5**0.5, -(2**0.5)
    found = {(r.source_file[8:10], r.row_index): r.features for r in modeling.assemble_features(spark, small_tables).collect()}
    # surcharge | day 1, 3 | pickup 4, 10 | drop-off 4, 7 | month 2 | pickup hour 8, 23 | drop-off hour 0, 5, 9
    assert found == {
        ("01", 0): pytest.approx([high, 1, 0, 1, 0, 0, 1, 1, 1, 0, 0, 0, 1]),
        ("01", 1): pytest.approx([low, 1, 0, 1, 0, 1, 0, 1, 0, 1, 1, 0, 0]),
        ("03", 0): pytest.approx([high, 0, 1, 0, 1, 0, 1, 1, 1, 0, 0, 1, 0]),
    }
    encoded = modeling.encode_request_features(spark, small_tables).collect()
    assert [r.features for r in encoded] == [pytest.approx([high, 0, 1, 0, 0, 0, 1, 1, 1, 0, 1, 0, 0])]


def test_training_tables_by_hand(spark, small_tables):
    scanned = modeling.scan_daily_extracts(spark, small_tables).collect()
    assert sorted((r.run_date.day, r.tpep_pickup_datetime and r.tpep_pickup_datetime.hour) for r in scanned) == [(1, 8), (1, 23), (3, None)]
    assert modeling.scan_daily_extracts(spark, small_tables, "2024-02-02", "2024-02-03").count() == 1
    splits = {(r.source_file, r.row_index): r.split for r in modeling.train_test_split(spark, small_tables).collect()}
    data = modeling.training_dataset(spark, small_tables).collect()
    rows = {(r.run_date.day, r.dropoff_hour, r.pickup_hour, r.duration) for r in data}
    assert rows == {(1, 9, 8, 4200.0), (1, 0, 23, 1200.0), (3, 5, None, None)}
    assert sorted(r.split for r in data) == sorted(splits.values())
    sunk = modeling.sink_split_datasets(spark, small_tables)
    assert {tuple(r) for r in sunk.collect()} == {(r.split, *r[1:-1]) for r in data}
    medians = {r.column: (r.median, r.n) for r in modeling.approx_fit_medians(spark, small_tables).collect()}
    assert medians == {"improvement_surcharge": (1.0, 3), "duration": (1200.0, 2)}


def test_training_csv_keeps_texts(spark, scratch):
    texts = ["a,b", ' "q" ', "two\nlines\r\nmore", "back\\slash", "", None, "é", "\\"]
    df = spark.createDataFrame([(i, t, float("nan") if i == 1 else i / 3) for i, t in enumerate(texts)], "n int, t string, x double")
    back = sorted(export_csv(df, f"{scratch}/out").collect())
    assert [r.t for r in back] == [t or None for t in texts]
    assert [r.x for r in back] == [None if i == 1 else i / 3 for i in range(len(texts))]
    tables = data_dir("sf0.001")
    assert modeling.export_training_csv(spark, tables).count() == spark.read.parquet(f"{tables}/extract_rows.parquet").count()


def test_every_accepted_sample_gets_a_finite_prediction(spark):
    tables = data_dir("sf0.01")
    preds = modeling.score_trip_requests(spark, tables)
    samples = modeling.parse_samples_json(spark, tables)
    assert preds.count() == samples.count()
    assert preds.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_trees_learn_from_few_different_rows_what_they_learn_from_all(spark, monkeypatch):
    rows = training_rows(read_extract_rows(spark, f"{data_dir('sf0.01')}/extract_rows.parquet")).where("duration IS NOT NULL").coalesce(1).persist()
    seen = []
    fit = GBTRegressor.fit
    monkeypatch.setattr(GBTRegressor, "fit", lambda self, data: seen.append(data.count()) or fit(self, data))
    model = models.fit_model(rows)
    plain = Pipeline(stages=[*feature_pipeline().getStages(), models.regressor()]).fit(rows)
    assert seen[0] < rows.count() / 2 and model.stages[-1].numFeatures < plain.stages[-1].numFeatures / 5
    both = plain.transform(model.transform(rows).select(*rows.columns, F.col("prediction").alias("new")))
    assert both.where("abs(new - prediction) > 1e-6 * abs(prediction)").count() == 0


def test_equal_rows_give_their_mean(spark):
    rows = spark.range(5).selectExpr(
        "1 AS day", "2 AS PULocationID", "3 AS DOLocationID", "4 AS month", "0.3D AS improvement_surcharge", "5 AS pickup_hour", "6 AS dropoff_hour", "id AS duration"
    )
    assert {round(r.prediction, 9) for r in models.fit_model(rows).transform(rows).collect()} == {2.0}
