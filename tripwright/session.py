"""Session settings and the shared working folder.

Jobs write their tables, model artifacts and streaming checkpoints under the
shared folder that the cluster names in ``spark.checkpoint.dir``. It is read
from the session, never invented here: on a cluster it must be a shared file
system (HDFS, S3, ...), not a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on. Zone-less timestamps and dates must not shift
# with the host's zone, and adaptive execution re-plans joins, skewed
# partitions and the number of reducers at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A JSON object that repeats a member is valid; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def job_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder under the shared folder for one job over one set of tables.

    The tables folder is hashed into the path so that jobs over different
    inputs never overwrite each other's outputs.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "tripwright", tag, *parts])


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the executors, once for each application.

    Only jobs that run Python in their tasks need it; executors then need not
    have the library installed.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    archive = os.path.join(tempfile.mkdtemp(), f"{package.name}.zip")  # Spark copies it to the executors
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
