"""Shared pieces of the corpus jobs: staged tables, row keys, Arrow columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ..session import shared_dir, ship_library

# A batch sent to Python holds few bytes even where single texts are long, so
# a worker's memory does not depend on how long texts are on average.
ARROW_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def prepare_workers(spark: SparkSession) -> None:
    """Bound the batches that Python workers receive, and give them this library.

    Workers import it, and keep what they have learned (such as the tokens of
    frequent words) from one task to the next.
    """
    for key, value in ARROW_SETTINGS.items():
        spark.conf.set(key, value)
    ship_library(spark)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path for ``name`` in the folder that all machines share."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    and expensive columns are computed once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` already has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_keys(df: DataFrame, id_column: str, text_column: str) -> list:
    """Two non-null key columns that only repeats of one row share.

    The id alone may be null or repeated, so the text's hash stands beside it.
    """
    return [
        F.coalesce(F.col(id_column).cast(LongType()), F.lit(-(2**63))),
        F.xxhash64(F.col(text_column)),
    ]


def map_texts(
    df: DataFrame,
    text_column: str,
    make: Callable[[], Callable[[list[str]], list]],
    added: StructType,
) -> DataFrame:
    """Add columns computed from each row's whole text.

    ``make`` runs once in a worker and returns a function from the texts of a
    batch (nulls as empty strings) to one list of values per added column.
    All columns of ``df`` pass through unchanged.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    prepare_workers(df.sparkSession)
    arrow = to_arrow_schema(added)
    schema = StructType([*df.schema.fields, *added.fields])
    position = df.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [t or "" for t in batch.column(position).to_pylist()]
            columns = compute(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, f.type) for c, f in zip(columns, arrow))],
                names=[*batch.schema.names, *arrow.names],
            )

    return df.mapInArrow(run, schema)
