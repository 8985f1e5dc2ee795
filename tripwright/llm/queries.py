"""The corpus jobs over a folder of tables, with their usual parameters."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from . import byte_bpe, decontaminate, html_text, languages, pseudonyms, quality, secrets, simhash, token_counts, token_files, whitening
from .common import new_folder

CONTEXT_TOKENS = 4096
SHINGLE_WORDS = 4
DIFFERING_BITS = 4
VECTOR_NUMBERS = whitening.FixedPoint(steps=64, zero=1_000_000)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> bytes:
    """The key of the pseudonyms, from ``PSEUDONYM_KEY``.

    Without it a fixed key is used, which hides values from readers of the
    texts but not from someone who has this code.
    """
    return os.environ.get("PSEUDONYM_KEY", "unset pseudonym key").encode()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it overruns the context."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), SHINGLE_WORDS, DIFFERING_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with benchmark items, and whether it must go."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, _table(spark, tables_dir, "benchmark"))
    hit = decontaminate.hit_words("hit_spans")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        decontaminate.is_contaminated(hit, F.col("n_words")).alias("contaminated"),
        "longest_match",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether it passes the quality rules."""
    verdicts = quality.quality_verdicts(_table(spark, tables_dir, "documents"))
    return verdicts.select("doc_id", *quality.COUNTS, "base_failed", "kept", "boilerplate_words")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and digest what the files give back."""
    folder = new_folder(spark, "token-files")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document, decode it again, and digest both sides."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.encoding_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = languages.learn_languages(docs.where(~held_out))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced by pseudonyms."""
    return pseudonyms.pseudonymize(_table(spark, tables_dir, "documents").select("doc_id", "text"), pseudonym_key())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's whitened components, with what they explain and how well they are whitened."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, numbers=VECTOR_NUMBERS)
    if model is None:
        model = whitening.Whitening(VECTOR_NUMBERS, 0, *[np.empty(0)] * 4)
    error = whitening.identity_error(vectors, model)
    return whitening.whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, model.explained.tolist())).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("rule_spans", 256).alias("base_sha256"), "spans")
