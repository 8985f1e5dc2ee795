"""Writing results: date partitions, published CSV files, append-only tables.

Every sink is idempotent, so a rerun or a retried job ends with the same
table. Date-partitioned tables are replaced one run date at a time with
dynamic partition overwrite; a requested date that produced no rows has its
old partition overwritten with an empty one, so stale rows never survive.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwright.session import ship_library


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; an unreachable store is an error."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_new_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file, and say whether it is new. Of several callers at once, only one is told so."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Hadoop looks for a local file before it creates it, which leaves a gap between the two.
        local = str(hpath.toUri().getPath())
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            os.close(os.open(local, os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        fs.create(hpath, False).close()
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    return True


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of files rather than one file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every calendar date in ``[start, end]``."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _partition_files(spark: SparkSession, path: str, columns: list[str]) -> dict[str, set[str]]:
    """Names of the files in each partition at ``path``, by its folder such as ``run_date=2024-01-28``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([path, *(f"{c}=*" for c in columns), "*"]))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files: dict[str, set[str]] = {}
    for status in fs.globStatus(hpath) or []:
        *folder, name = str(status.getPath().toString()).rsplit("/", len(columns) + 1)[1:]
        files.setdefault("/".join(folder), set()).add(name)
    return files


def overwrite_partitions(df: DataFrame, path: str, folders: Iterable[str], columns: list[str]) -> None:
    """Replace the partitions ``folders`` at ``path`` with the rows of ``df``, by ``columns``.

    Rows are dealt out by partition before the write, so each gets few files. A
    requested partition whose files are the same after the write as before it
    got no rows, and is replaced with an empty one.
    """
    spark = df.sparkSession
    before = _partition_files(spark, path, columns)
    df.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *columns
    ).parquet(path)
    if not before:
        return
    after = _partition_files(spark, path, columns)
    empty = spark.createDataFrame([], df.drop(*columns).schema)
    for folder in set(folders):
        if folder in before and before[folder] == after.get(folder):
            empty.write.mode("overwrite").parquet(f"{path}/{folder}")


def overwrite_date_partitions(
    df: DataFrame,
    path: str,
    dates: Iterable[dt.date],
    *,
    partition_col: str = "run_date",
) -> None:
    """Replace the partitions of ``dates`` at ``path`` with the rows of ``df``."""
    overwrite_partitions(df, path, [f"{partition_col}={d.isoformat()}" for d in dates], [partition_col])


def read_date_partitions(
    spark: SparkSession,
    path: str,
    start: dt.date,
    end: dt.date,
    schema: StructType,
    columns: list[str],
    *,
    partition_col: str = "run_date",
) -> DataFrame:
    """Rows of a date-partitioned Parquet table for ``[start, end]``.

    ``schema`` is that of the rows that were written, so a table without any
    file reads as empty. The range filter on the partition column prunes
    directories, so only the requested dates are listed and read.
    """
    table = spark.read.schema(schema).parquet(path)
    return table.where(F.col(partition_col).between(F.lit(start), F.lit(end))).select(*columns)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table without touching the rows already there."""
    df.write.mode("append").parquet(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row result as a JSON document (one line per row)."""
    df.coalesce(1).write.mode("overwrite").json(path)


CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and no index, and return what it reads as.

    Texts keep their white space, line breaks, quotes and backslashes. Null,
    NaN and empty text are written as empty fields, which read as null.
    """
    columns = [F.when(~F.isnan(c), F.col(c)).alias(c) if kind in ("double", "float") else F.col(c) for c, kind in df.dtypes]
    df.select(*columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.options(**CSV_OPTIONS, enforceSchema="false").schema(df.schema).csv(path)


COPIED_AT_ONCE = 8 << 20


def file_system(path: str):
    """The Arrow file system of a path or address, and the path in it. Works in tasks, too."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path if "://" in path else "file://" + re.sub("^file:", "", path))


def join_parts(folder: str, header: str, target: str) -> None:
    """Put the part files of ``folder`` behind ``header`` in one file, then move it to ``target``.

    The parts are copied in small pieces in the order of their names. Readers
    see the old file or the whole new one, also if this is done twice.
    """
    from pyarrow.fs import FileSelector

    files, base = file_system(folder)
    _, place = file_system(target)
    draft = f"{base}/joined-{uuid.uuid4().hex}"
    parts = sorted(f.path for f in files.get_file_info(FileSelector(base)) if f.base_name.startswith("part-"))
    with files.open_output_stream(draft) as out:
        out.write(header.encode())
        for part in parts:
            with files.open_input_stream(part) as source:
                while piece := source.read(COPIED_AT_ONCE):
                    out.write(piece)
    files.move(draft, place)


def write_csv_files(tables: dict[str, DataFrame], columns: list[str], work: str) -> None:
    """Write each table as one CSV file with a header, at the path that is its key.

    The rows keep the order that they have in their partitions. All tasks write
    the rows as text; then one task for each file only copies bytes. ``work`` is
    a new folder for the parts, on the same storage, and is removed in the end.
    """
    if not tables:
        return
    spark = next(iter(tables.values())).sparkSession
    header = ",".join(columns) + "\n"
    for number, rows in enumerate(tables.values()):
        rows.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{work}/{number}")
    ship_library(spark)
    targets = spark.createDataFrame([(f"{work}/{n}", path) for n, path in enumerate(tables)], "parts string, target string")

    def join(rows) -> None:
        for row in rows:
            join_parts(row["parts"], header, row["target"])

    targets.repartition(len(tables)).foreachPartition(join)
    files, base = file_system(work)
    files.delete_dir(base)
