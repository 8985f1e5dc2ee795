"""Quality rules: counts within a text, and lines that many documents share.

Two things reject a document. The first are plain rules on its own words. The
second is what remains of it without boilerplate: lines are normalised and
hashed, and for each host the different documents that hold a line are
counted. Lines in too many of a host's documents are taken out, and a document
that loses most of its words this way is rejected.

Copies of one article would make all of its lines look like boilerplate, also
where each copy has other words edited. So each line is sketched by some of its
three-word passages, and passages that many of a host's texts hold are common.
A line's holders are told apart by what they have outside of it. Where that all
resembles common text, a document is known by the first of its common passages,
which its near copies share. Otherwise it is known by its longest line that is
its own. So a group of near copies counts about once, and pages that share only
a notice count one by one, however few words they have beside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from .common import free_name, map_texts, prepare_workers, row_keys, staged

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30
# A line is boilerplate when it is in over this share of the host's different
# documents, and in more than so many of them.
LINE_SHARE = 0.02
LINE_DOCUMENTS = 10
# A line is sketched by so many of its passages of so many words, and resembles
# common text when this share of them is common.
SKETCH_WORDS = 3
SKETCH_SIZE = 8
COMMON_SHARE = 0.25
# A document has text of its own outside a line when over this share of its
# other words is in lines that do not resemble common text.
OWN_SHARE = 0.1
# A document is depleted when boilerplate holds over this share of its words.
MOST_BOILERPLATE = 0.7

_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_RANDOM = np.random.default_rng(7).integers(1, 2**63, REPEAT_WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight that occur twice or more in the text."""
    windows = len(words) - REPEAT_WINDOW + 1
    if windows < 2:
        return 0
    ids: dict[bytes, int] = {}
    numbers = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, len(words))
    if len(ids) == len(words):
        return 0
    mixed = (numbers + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(windows, np.uint64)
    for i, factor in enumerate(_RANDOM):
        sums += mixed[i : i + windows] * factor
    order = np.argsort(sums, kind="stable")
    equal = sums[order[1:]] == sums[order[:-1]]
    if not equal.any():
        return 0
    # Equal sums are candidates; the words themselves decide.
    candidates = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    seen: dict[bytes, list[int]] = {}
    for at in candidates.tolist():
        seen.setdefault(numbers[at : at + REPEAT_WINDOW].tobytes(), []).append(at)
    edges = np.zeros(len(words) + 1, np.int64)
    for places in seen.values():
        if len(places) > 1:
            for at in places:
                edges[at] += 1
                edges[at + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def line_hash(words: list[bytes]) -> int:
    """Hash of a normalised line: its lower-case words with single spaces."""
    return xxhash.xxh64_intdigest(b" ".join(words)) - 2**63


def without_lines(text: str, removed: set[int]) -> str:
    """``text`` without the lines whose hashes are in ``removed``."""
    lines = text.split("\n")
    return "\n".join([x for x in lines if line_hash(x.encode("utf-8", "surrogatepass").lower().split()) not in removed])


def drawn_line(line_words: dict[int, int]) -> int:
    """The line, by hash, that is drawn with odds in proportion to its words; 0 without lines."""

    def turn(line: int) -> tuple[float, int]:
        return -math.log((line + 2**63 + 1) / (2**64 + 1)) / line_words[line], line

    return min(line_words, key=turn, default=0)


def line_sketches(lines: dict[int, list[bytes]]) -> list[list[int]]:
    """For each line, by hash, the smallest hashes of its passages; of a shorter line its own hash."""
    sketches = [[line] for line in lines]
    sizes = [len(words) for words in lines.values()]
    if max(sizes, default=0) < SKETCH_WORDS:
        return sketches
    digest = xxhash.xxh64_intdigest
    words = np.fromiter((digest(w) for own in lines.values() for w in own), np.uint64, sum(sizes))
    owners = np.repeat(np.arange(len(sizes)), sizes)
    count = len(words) - SKETCH_WORDS + 1
    sums = np.zeros(count, np.uint64)
    for i, factor in enumerate(_RANDOM[:SKETCH_WORDS]):
        sums += words[i : i + count] * factor
    sums ^= sums >> np.uint64(32)
    sums *= np.uint64(0x9E3779B97F4A7C15)
    within = owners[:count] == owners[SKETCH_WORDS - 1 :]
    sums, owners = sums[within], owners[:count][within]
    order = np.lexsort((sums, owners))
    sums, owners = sums[order].view(np.int64).tolist(), owners[order]
    starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
    for owner, start, end in zip(owners[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(sums)]):
        sketches[owner] = list(dict.fromkeys(sums[start:end]))[:SKETCH_SIZE]
    return sketches


def text_counts(text: str) -> tuple[int, int, int, int, int, list[int], list[int], list[list[int]], int]:
    """Words, their characters, symbols, repeated lines and words; line hashes, words and sketches; drawn line."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACES)]
    characters = len(text) - (len(raw) - len(raw.translate(None, _SPACES)))
    counts: dict[int, int] = {}
    different: dict[int, list[bytes]] = {}
    for line in lines:
        own = line.lower().split()
        key = line_hash(own)
        counts[key] = counts.get(key, 0) + len(own)
        different[key] = own
    return (
        len(words),
        characters,
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        list(counts),
        list(counts.values()),
        line_sketches(different),
        drawn_line(counts),
    )


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def fails_basic_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or too much of it repeats within the text."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


def _often_held(counted: DataFrame, documents: DataFrame) -> DataFrame:
    """Rows of ``counted`` whose ``holders`` are over both limits of their host."""
    many = counted.where(F.col("holders") > LINE_DOCUMENTS)
    return many.join(documents, "host").where(F.col("holders") > LINE_SHARE * F.col("documents")).drop("documents", "holders")


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """Lines (``host``, ``line``) that over the allowed share of a host's documents hold.

    ``lines`` has ``host``, ``n_words``, ``drawn`` and for each line of a text
    an entry in the arrays ``line_hashes``, ``line_words`` and ``line_sketches``.
    """
    documents = staged(lines.groupBy("host").agg(F.countDistinct("drawn").alias("documents")), "host-documents")
    passages = lines.select("host", F.explode(F.array_distinct(F.flatten("line_sketches"))).alias("passage"))
    common = _often_held(passages.groupBy("host", "passage").agg(F.count("*").alias("holders")), documents)
    # A host has few common passages, as each is in a good share of its texts.
    by_host = staged(common.groupBy("host").agg(F.collect_list("passage").alias("common")), "common-passages")

    def resembles(line: Column) -> Column:
        return F.size(F.array_intersect(line["line_sketches"], F.col("found"))) >= COMMON_SHARE * F.size(line["line_sketches"])

    each = F.arrays_zip("line_hashes", "line_words", "line_sketches")
    own_words = F.aggregate("own", F.lit(0).cast("long"), lambda total, line: total + line["line_words"])
    longest = F.array_max(F.transform("own", lambda line: F.struct(line["line_words"], line["line_hashes"])))
    outside = F.col("n_words") - F.col("line.line_words")
    known_by = F.when(F.col("own_words") > OWN_SHARE * outside, F.col("longest")).otherwise(F.col("passage"))
    shared = (
        lines.join(by_host, "host")
        .select("host", "n_words", each.alias("each"), F.array_intersect(F.flatten("line_sketches"), "common").alias("found"))
        .where(F.size("found") > 0)
        .select("host", "n_words", "each", "found", F.filter("each", lambda line: ~resembles(line)).alias("own"))
        .select(
            "host",
            "n_words",
            own_words.alias("own_words"),
            longest["line_hashes"].alias("longest"),
            F.array_min("found").alias("passage"),
            F.explode(F.filter("each", resembles)).alias("line"),
        )
        .select("host", known_by.alias("holder"), F.col("line.line_hashes").alias("line"))
    )
    return _often_held(shared.distinct().groupBy("host", "line").agg(F.count("*").alias("holders")), documents)


def _host(host_column: str) -> Column:
    return F.coalesce(F.col(host_column).cast("string"), F.lit(""))


def quality_verdicts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    Returns the id, ``text_hash``, ``host``, the counts, ``boilerplate_words``,
    ``boilerplate_lines`` (hashes of the lines to take out, null if none),
    ``base_failed`` and ``kept``. A null text has no words and fails. Rows
    without a host are judged together. Repeated rows are returned as often
    as they occur.
    """
    _, text_key = row_keys(docs, id_column, text_column)
    narrow = docs.select(
        F.col(id_column).alias("doc_id"),
        text_key.alias("text_hash"),
        _host(host_column).alias("host"),
        F.col(text_column).alias("text"),
    )

    def make():
        return lambda texts: list(zip(*map(text_counts, texts)))

    added = StructType(
        [StructField(c, LongType()) for c in COUNTS]
        + [StructField(c, ArrayType(LongType())) for c in ("line_hashes", "line_words")]
        + [StructField("line_sketches", ArrayType(ArrayType(LongType()))), StructField("drawn", LongType())]
    )
    counted = staged(
        map_texts(narrow, "text", make, added)
        .drop("text")
        .withColumn("base_failed", fails_basic_rules(F.col("n_words"), F.col("n_repeat_words"))),
        "text-counts",
    )
    common = boilerplate_lines(counted)
    lost = (
        counted.where("not base_failed")
        .select("host", "text_hash", F.explode(F.arrays_zip("line_hashes", "line_words")).alias("l"))
        .select("host", "text_hash", F.col("l.line_hashes").alias("line"), F.col("l.line_words").alias("words"))
        .distinct()
        .join(common, ["host", "line"])
        .groupBy("host", "text_hash")
        .agg(F.sum("words").alias("boilerplate_words"), F.collect_list("line").alias("boilerplate_lines"))
    )
    boilerplate = F.coalesce("boilerplate_words", F.lit(0))
    return counted.join(lost, ["host", "text_hash"], "left").select(
        "doc_id",
        "text_hash",
        "host",
        *COUNTS,
        boilerplate.alias("boilerplate_words"),
        "boilerplate_lines",
        "base_failed",
        (~F.col("base_failed") & (boilerplate <= MOST_BOILERPLATE * F.col("n_words"))).alias("kept"),
    )


def keep_good_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """The rows of ``docs`` that pass, without the boilerplate in their texts.

    All columns and repeated rows stay. A text without boilerplate stays as it
    is; from others the lines that their host repeats are taken out.
    """
    prepare_workers(docs.sparkSession)
    keys = [free_name(docs, name) for name in ("row_id", "row_text", "row_host")]
    lines = free_name(docs, "removed_lines")
    own_keys = [*row_keys(docs, id_column, text_column), _host(host_column)]
    verdicts = quality_verdicts(docs, id_column, text_column, host_column)
    # Most documents pass unchanged, so only the others are joined.
    changed = (
        verdicts.where("not kept or boilerplate_lines is not null")
        .select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias(keys[0]),
            F.col("text_hash").alias(keys[1]),
            F.col("host").alias(keys[2]),
            F.when(F.col("kept"), F.col("boilerplate_lines")).otherwise(F.array().cast("array<bigint>")).alias(lines),
        )
        .dropDuplicates(keys)
    )
    # An empty list marks a rejected document.
    kept = (
        docs.select("*", *(key.alias(name) for name, key in zip(keys, own_keys)))
        .join(changed, keys, "left")
        .where(F.col(lines).isNull() | (F.size(lines) > 0))
        .select(*docs.columns, lines)
    )
    position = docs.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, removed = batch.columns
            texts = zip(columns[position].to_pylist(), removed.to_pylist())
            cleaned = [without_lines(text, set(own)) if own else text for text, own in texts]
            columns[position] = pa.array(cleaned, columns[position].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return kept.mapInArrow(clean, docs.schema)
