"""Vocabulary and id sequences for the SMS spam classifier.

Terms are maximal runs of two or more word characters (Unicode letters,
digits and underscore), lower-cased. The vocabulary keeps the most frequent
terms (ties by term) and numbers them in code-point order. Sequences map the
first whitespace-separated tokens of a message, case-sensitively, to ids,
padded with 0 to a fixed length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{Nd}_]{2,}"
VOCABULARY_SIZE = 2000
SEQUENCE_LENGTH = 60
LOOKUP_MAPS = 256


def terms(text: Column) -> Column:
    """Lower-cased terms of a text; an empty array for null text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.transform(found, F.lower)


def build_vocabulary(messages: DataFrame, size: int = VOCABULARY_SIZE, text_col: str = "sms") -> DataFrame:
    """The ``size`` most frequent terms with their counts and ids.

    Counting is a partial aggregation per term; the top-k keeps at most
    ``size`` rows per partition before the final merge, and only those
    ``size`` rows are numbered.
    """
    counts = (
        messages.select(F.explode(terms(F.col(text_col))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    top = counts.orderBy(F.col("count").desc(), F.col("term").asc()).limit(size)
    term_id = F.row_number().over(Window.orderBy("term")) - 1
    return top.select("term", term_id.cast("int").alias("term_id"), "count")


def _slot(term: Column) -> Column:
    """Which of the small maps holds a term."""
    return F.pmod(F.xxhash64(term), F.lit(LOOKUP_MAPS)).cast("int")


def vocabulary_lookup(vocabulary: DataFrame) -> Column:
    """The vocabulary as an array of small maps from term to id, dealt out by the terms' hash.

    A map is searched entry by entry, so each token is only compared with the
    few terms of one map. The vocabulary is capped at ``VOCABULARY_SIZE`` rows
    by construction, so collecting it to the driver and shipping it inside the
    plan is bounded.
    """
    maps: list[list[Column]] = [[] for _ in range(LOOKUP_MAPS)]
    for term, term_id, slot in vocabulary.select("term", "term_id", _slot(F.col("term"))).collect():
        maps[slot] += [F.lit(term), F.lit(term_id)]
    return F.array(*[F.create_map(*pairs).cast("map<string,int>") for pairs in maps])


def tokens(text: Column) -> Column:
    """Whitespace-separated tokens, as written."""
    parts = F.split(F.coalesce(text, F.lit("")), r"(?U)\s+")
    return F.filter(parts, lambda t: t != "")


def encode(text: Column, lookup: Column, length: int = SEQUENCE_LENGTH) -> Column:
    """The first ``length`` tokens as ids (0 when unknown), zero-padded."""
    first = F.slice(tokens(text), 1, length)
    ids = F.transform(first, lambda t: F.coalesce(F.try_element_at(F.get(lookup, _slot(t)), t), F.lit(0)))
    pad = F.array_repeat(F.lit(0), F.lit(length) - F.size(ids))
    return F.concat(ids, pad).cast("array<int>")


def encode_sequences(messages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One fixed-length id sequence per message."""
    lookup = vocabulary_lookup(vocabulary)
    return messages.select("message_id", encode(F.col("sms"), lookup).alias("ids"))
