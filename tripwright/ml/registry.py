"""The model runs table: registering runs, choosing the model to serve, gating.

Runs are rows of an append-only table (``version``, ``model_group``,
``created_at``, ``status``, ``mse``, ``model_path``). Registering appends one
row; nothing rewrites earlier rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.schemas import MODEL_RUNS_SCHEMA
from tripwright.sources.sinks import create_new_file

APPROVED = "Approved"


def latest_approved(runs: DataFrame) -> DataFrame:
    """Per group, the newest run whose status is exactly ``Approved``.

    Newest is the latest ``created_at``, ties broken by the larger version.
    A max over a struct is a plain aggregate with map-side partial results,
    so a group holding most runs still merges one row per partition.
    """
    best = F.max(F.struct("created_at", "version", "mse", "model_path"))
    return (
        runs.where(F.col("status") == F.lit(APPROVED))
        .groupBy("model_group")
        .agg(best.alias("b"))
        .select("model_group", "b.version", "b.created_at", "b.mse", "b.model_path")
    )


class NoApprovedModel(LookupError):
    """A model group has no run with status ``Approved``."""


def approved_model_of(runs: DataFrame, group: str):
    """The newest approved run of one group as a Row; raises if there is none."""
    row = latest_approved(runs.where(F.col("model_group") == F.lit(group))).first()
    if row is None:
        raise NoApprovedModel(f"model group {group!r} has no approved run")
    return row


def metric_gate(runs: DataFrame, threshold: float, lower_is_better: bool = True) -> DataFrame:
    """Runs whose test error passes ``threshold``; a null error fails."""
    m = F.col("mse")
    passed = m <= F.lit(threshold) if lower_is_better else m >= F.lit(threshold)
    return runs.where(m.isNotNull() & passed)


def reconcile(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Runs whose artifact is missing, and stored artifacts that no run names.

    ``artifacts`` lists stored objects by ``path``, of which one path may have
    several. A path matches a run's ``model_path`` only as it is written.
    """
    stored = artifacts.groupBy("path").agg(F.sum("size_bytes").alias("size_bytes"))
    both = runs.join(stored, F.col("model_path") == F.col("path"), "full_outer")
    missing = F.col("path").isNull()
    return both.where(missing | F.col("version").isNull()).select(
        F.when(missing, "missing_artifact").otherwise("unnamed_artifact").alias("finding"),
        F.coalesce("model_path", "path").alias("model_path"),
        "version",
        "model_group",
        "status",
        "size_bytes",
    )


def register_run(
    runs: DataFrame,
    path: str,
    *,
    group: str,
    mse: float | None,
    model_path: str,
    status: str = APPROVED,
    now: dt.datetime | None = None,
) -> int:
    """Append one run to the runs table at ``path``; its version.

    ``runs`` are all runs known so far. The version is above all of theirs, and
    no other registration gets it, not even one at the same moment: each claims
    its version by creating a file that must not exist. The registration time
    is never earlier than an existing one.
    """
    spark = runs.sparkSession
    stamp = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    last = runs.agg(F.max("version").alias("version"), F.max("created_at").alias("created_at")).first()
    version = (last["version"] or 0) + 1
    while not create_new_file(spark, f"{path}/_versions/{version}"):
        version += 1
    run = spark.createDataFrame(
        [(version, group, max(stamp, last["created_at"] or stamp), status, mse, model_path)], MODEL_RUNS_SCHEMA
    )
    # A folder for each run: writers of one folder at once would remove each other's unfinished files.
    run.drop("version").coalesce(1).write.parquet(f"{path}/version={version}")
    return version
