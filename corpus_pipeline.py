"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the
stage before it kept. Its result is written as Parquet and read again as the
next stage's ``docs``, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import byte_bpe, decontaminate, pseudonyms, quality, queries, simhash
from tripwright.llm.common import staged
from tripwright.session import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the lengths that their texts have now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return _measured(quality.keep_good_documents(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.DIFFERING_BITS)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def private_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by pseudonyms."""
    return _measured(pseudonyms.pseudonymize(docs, queries.pseudonym_key(), counts_column=None, kinds_column=None))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts into token ids."""
    return byte_bpe.encode_texts(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", private_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
