"""Jobs over the SMS messages: vocabulary, id sequences, spam classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.session import configure, table_path
from tripwright.text import classifier, vocabulary


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, "sms_messages"))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most frequent terms of all messages, ids in term order."""
    return vocabulary.build_vocabulary(_messages(spark, tables_dir))


def encode_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as 60 vocabulary ids."""
    messages = _messages(spark, tables_dir)
    return vocabulary.encode_sequences(messages, vocabulary.build_vocabulary(messages))


def train_spam_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spam classifier test accuracy against always predicting the majority."""
    return classifier.train_and_evaluate(_messages(spark, tables_dir))
