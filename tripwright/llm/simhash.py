"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set if it is set in over half the hashes of
the text's word shingles. Two documents are linked when their fingerprints
differ in few bits. To find such pairs, fingerprints are cut into blocks: with
``d`` differing bits and ``d + s`` blocks, at least ``s`` blocks are untouched,
so every close pair agrees on some choice of ``s`` blocks. Fingerprints are
joined on each choice and their distance is then verified.

Equal fingerprints are collapsed first. A bucket with many different
fingerprints is cut into chunks, and every two chunks meet in a task of their
own, so no bucket has to fit into one task. Each task passes on only as many
links as connect what it found to be close, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import free_name, map_texts, row_keys, staged

HASH_SEED = 42
SHARED_BLOCKS = 2
CHUNK = 2048
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a whole text, as a signed 64-bit integer; 0 without words."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = (ends - [len(w) for w in words]).tolist()
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        hashes = np.fromiter(
            (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE])),
            np.uint64,
        )
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text_column: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of each whole text; a null text has no words."""

    def make():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return map_texts(docs, text_column, make, StructType([StructField(name, LongType())]))


def _block_keys(value: Column, max_bits: int) -> Column:
    """One key for each choice of blocks that a close pair may share."""
    count = max_bits + SHARED_BLOCKS
    cuts = [round(64 * i / count) for i in range(count + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(count), SHARED_BLOCKS)):
        key = F.lit(number).cast("long")
        for block in chosen:
            width = cuts[block + 1] - cuts[block]
            part = F.shiftrightunsigned(value, cuts[block]).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(part)
        keys.append(key)
    return F.array(*keys)


def close_groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of different fingerprints, the first one that close links reach."""
    root = np.arange(len(values))
    rest = np.arange(len(values))
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            close = np.bitwise_count(values[rest] ^ values[reached.pop()]) <= max_bits
            if close.any():
                found, rest = rest[close], rest[~close]
                root[found] = first
                reached.extend(found.tolist())
    return root


def _links(max_bits: int):
    """Links within the runs of equal keys of a sorted stream of fingerprints."""

    def in_runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, np.any(keys[1:] != keys[:-1], axis=1)])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        close = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
        left, right = [values[close]], [values[close + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = values[start : start + size]
            root = close_groups(own, max_bits)
            linked = np.flatnonzero(root != np.arange(size))
            left.append(own[root[linked]])
            right.append(own[linked])
        return np.concatenate(left), np.concatenate(right)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty((0, 3), np.int64), np.empty(0, np.uint64)

        def found(keys, values):
            left, right = in_runs(keys, values)
            return pa.RecordBatch.from_arrays(
                [pa.array(left.view(np.int64)), pa.array(right.view(np.int64))], names=["left", "right"]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            keys = np.concatenate([keys, np.stack(columns[:3], axis=1).astype(np.int64)])
            values = np.concatenate([values, columns[3].astype(np.int64).view(np.uint64)])
            # The last run may go on in the next batch.
            last = len(keys) - int(np.argmax(np.any(keys[::-1] != keys[-1], axis=1))) if np.any(keys != keys[-1]) else 0
            if last:
                yield found(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
        if len(keys):
            yield found(keys, values)

    return run


def close_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``left``, ``right``) that connect all different fingerprints in reach.

    ``fingerprints`` has one long column ``fp`` without repeats. Two
    fingerprints that differ in at most ``max_bits`` bits are always connected
    by the links, if not directly then through others.
    """
    keyed = fingerprints.select("fp", F.explode(_block_keys(F.col("fp"), max_bits)).alias("key"))
    crowds = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("long")
    own = F.pmod(F.xxhash64("fp"), F.col("chunks"))
    met = (
        keyed.join(crowds, "key")
        .withColumn("chunks", chunks)
        .withColumn("own", own)
        .select("key", "own", "fp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other"))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    )
    return (
        met.repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "fp")
        .mapInArrow(_links(max_bits), "left long, right long")
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest ``root`` that links reach from each linked ``node``.

    Every round turns each node's links towards the smallest of its
    neighbours, first for the larger ones and then for the others, until the
    links form stars around the smallest node of each component. The rounds
    grow with the logarithm of a component's size.
    """
    edges = staged(
        links.select(F.greatest("left", "right").alias("u"), F.least("left", "right").alias("v")).where("u != v").distinct(),
        "links",
    )

    def turned(pairs: DataFrame, larger_only: bool) -> DataFrame:
        lowest = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        joined = pairs.join(lowest, "u")
        if larger_only:
            return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        own = lowest.select("u", F.col("m").alias("v"))
        return joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(own).distinct()

    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = staged(turned(turned(both, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fingerprint and group of every row of ``docs``.

    Returns the id, ``text_hash``, ``fingerprint`` (long), ``component_id``
    (the smallest id in the group, null if all are null) and ``group_key``
    (the group's smallest fingerprint). A text without words, a null or empty
    one among them, has fingerprint 0, which is linked like any other.
    Repeated rows are returned as often as they occur.
    """
    id_key, text_key = row_keys(docs, id_column, text_column)
    narrow = docs.select(F.col(id_column).alias("doc_id"), text_key.alias("text_hash"), F.col(text_column).alias("text"))
    marked = staged(with_fingerprints(narrow, shingle_words, "text", "fingerprint").drop("text"), "fingerprints")
    smallest = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("least_id"))
    roots = connected(close_links(smallest.select("fp"), max_bits))
    groups = smallest.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("group_key")
    )
    # Written first, so that the join can deal out the members of a large group.
    ids = staged(groups.groupBy("group_key").agg(F.min("least_id").alias("component_id")), "groups")
    by_fingerprint = groups.select("fp", "group_key").join(ids, "group_key")
    return marked.join(by_fingerprint, F.col("fingerprint") == F.col("fp")).select(
        "doc_id", "text_hash", "fingerprint", "component_id", "group_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row of each group of near duplicates, with all of its columns.

    The row with the smallest id stays; null ids come last, and of rows that
    agree in id and text one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_column, text_column)
    row = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.col("text_hash"))
    chosen = groups.groupBy("group_key").agg(F.min(row).alias("row"))
    a, b = free_name(docs, "row_id"), free_name(docs, "row_text")
    id_key, text_key = row_keys(docs, id_column, text_column)
    kept = chosen.select(F.col("row.id").alias(a), F.col("row.text_hash").alias(b))
    return (
        docs.withColumn(a, id_key).withColumn(b, text_key).join(kept, [a, b], "left_semi").dropDuplicates([a, b]).select(*docs.columns)
    )
