"""Benchmark decontamination with suffix arrays over the training texts.

Every batch of training documents is a shard. Its words are numbered by the
benchmark's vocabulary, and the places from which a benchmark window could be
read are sorted by the words that follow: a suffix array without the suffixes
that cannot match. Every suffix of every benchmark item is then looked up by
binary search, which gives all verbatim matches with their places. Nothing is
shuffled.

The benchmark is read in blocks of bounded size, one pass for each block. Before
the next pass the result is written and the block released, so what is broadcast
stays bounded however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .common import free_name, prepare_workers, staged

WINDOW = 13
BLOCK_BYTES = 8 << 20
# Windows looked up at once, and matches handled at once.
WINDOWS_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 500_000

# Letters A-Z become lower case; what separates words becomes a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Benchmark:
    """The windows of a block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.ids = [item for item, _ in items]
        self._window = window
        numbers, starts, sizes, counts = [], [], [], []
        at = 0
        for _, text in items:
            own = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.uint32)
            sizes.append(min(window, len(own)))
            counts.append(len(own) - sizes[-1] + 1 if len(own) else 0)
            starts.append(np.arange(at, at + counts[-1], dtype=np.int32))
            numbers.append(own)
            at += len(own)
        # All words of the block in a row, and where each window starts in it.
        self._words = np.concatenate([*numbers, np.zeros(window, np.uint32)])
        self._starts = np.concatenate([*starts, np.zeros(0, np.int32)])
        self._lengths = np.repeat(np.array(sizes, np.int32), counts)
        self._owners = np.repeat(np.arange(len(items), dtype=np.int32), counts)

    def _bounds(self, windows: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest key of a suffix that begins with each window."""
        steps = np.arange(self._window)
        rows = self._words[self._starts[windows, None] + steps]
        beyond = steps >= self._lengths[windows, None]
        return self._keys(np.where(beyond, 0, rows)), self._keys(np.where(beyond, 2**32 - 1, rows))

    @staticmethod
    def _keys(rows: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort like them."""
        return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()

    def matches(self, documents: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where each match starts in the joined words, its length and its window, in order of windows."""
        if not len(self._lengths):
            return
        get, unknown = self.vocabulary.get, repeat(0)
        size = sum(map(len, documents)) + len(documents)
        words = np.zeros(size + self._window, np.uint32)
        at = 0
        for own in documents:
            words[at : at + len(own)] = np.fromiter(map(get, own, unknown), np.uint32, len(own))
            at += len(own) + 1
        ends = np.where(words == 0, np.arange(len(words)), len(words))
        ends = np.minimum.accumulate(ends[::-1])[::-1]
        suffixes = np.flatnonzero(ends - np.arange(len(words)) >= self._lengths.min())
        if not len(suffixes):
            return
        keys = self._keys(np.stack([words[np.minimum(suffixes + i, size)] for i in range(self._window)], axis=1))
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        for at in range(0, len(self._starts), WINDOWS_AT_ONCE):
            low, high = self._bounds(slice(at, at + WINDOWS_AT_ONCE))
            first = np.searchsorted(keys, low, "left")
            counts = np.searchsorted(keys, high, "right") - first
            found = np.flatnonzero(counts)
            group = np.cumsum(counts[found]) // PAIRS_AT_ONCE
            for number in np.unique(group):
                own = found[group == number]
                window = np.repeat(own, counts[own])
                offset = np.arange(len(window)) - np.repeat(np.cumsum(counts[own]) - counts[own], counts[own])
                yield suffixes[first[window] + offset], self._lengths[at + window].astype(np.int64), at + window

    def search(self, documents: list[list[bytes]], known: list[list[int]]) -> tuple[list, list, list]:
        """Hit spans (joined with ``known`` ones), items and longest match by document."""
        starts = np.cumsum([0] + [len(d) + 1 for d in documents])
        edges = np.zeros(starts[-1] + 1, np.int64)
        for start, spans in zip(starts, known):
            np.add.at(edges, start + np.array(spans[::2], np.int64), 1)
            np.add.at(edges, start + np.array(spans[1::2], np.int64), -1)
        items: list[set[str]] = [set() for _ in documents]
        longest = np.zeros(len(documents), np.int64)
        # The last window of the matches before, its places, and how many successive matches end there.
        last, ends, reached = -2, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for place, length, window in self.matches(documents):
            edges += np.bincount(place, minlength=len(edges)) - np.bincount(place + length, minlength=len(edges))
            document = np.searchsorted(starts, place, "right") - 1
            owner = self._owners[window].astype(np.int64)
            pairs = np.unique(document * len(self.ids) + owner)
            for pair in pairs.tolist():
                if self.ids[pair % len(self.ids)] is not None:
                    items[pair // len(self.ids)].add(self.ids[pair % len(self.ids)])
            # Matches at successive places of text and item are one longer match.
            shift = place - self._starts[window]
            order = np.lexsort((place, shift, owner))
            p, s, o, w = place[order], shift[order], owner[order], window[order]
            new = np.r_[True, (p[1:] != p[:-1] + 1) | (s[1:] != s[:-1]) | (o[1:] != o[:-1])]
            begin = np.flatnonzero(new)
            end = np.r_[begin[1:], len(p)] - 1
            steps = end - begin + 1
            if len(ends) and self._owners[last] == owner[0]:
                before = np.minimum(np.searchsorted(ends, p[begin] - 1), len(ends) - 1)
                steps += np.where((w[begin] == last + 1) & (ends[before] == p[begin] - 1), reached[before], 0)
            np.maximum.at(longest, document[order][begin], steps - 1 + length[order][begin])
            last = int(window[-1])
            ends, reached = p[end[w[end] == last]], steps[w[end] == last]
        hit = np.r_[0, (np.cumsum(edges) > 0).astype(np.int8), 0]
        turns = np.flatnonzero(np.diff(hit))
        spans: list[list[int]] = [[] for _ in documents]
        owners = np.searchsorted(starts, turns[::2], "right") - 1
        for document, a, b in zip(owners.tolist(), turns[::2].tolist(), turns[1::2].tolist()):
            spans[document] += [a - int(starts[document]), b - int(starts[document])]
        return spans, [sorted(x) for x in items], longest.tolist()


def benchmark_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of bounded size; items without a text are left out."""
    block: list[tuple[str | None, str]] = []
    size = 0
    rows = benchmark.select(F.col(id_column).cast("string"), text_column).dropna(subset=[text_column])
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    prefix: str = "",
) -> DataFrame:
    """``docs`` with what each whole text shares with benchmark items.

    Adds, with ``prefix`` before each name: ``n_words``; ``hit_spans`` (first
    word and end of each stretch that verbatim matches cover, flattened);
    ``item_ids`` (the items matched, as sorted strings); and ``longest_match``
    in words. A match is ``window`` successive words of an item, or all words
    of a shorter one. Items without an id count as hits but are not in
    ``item_ids``. A null text has no words; an empty benchmark matches
    nothing.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    names = [prefix + n for n in ("n_words", "hit_spans", "item_ids", "longest_match")]
    kinds = [LongType(), ArrayType(LongType()), ArrayType(StringType()), LongType()]
    arrow = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.int64()]
    schema = StructType([*docs.schema.fields, *(StructField(n, k) for n, k in zip(names, kinds))])
    columns, position = len(docs.columns), docs.columns.index(text_column)
    found, shared = docs, None
    for block in benchmark_blocks(benchmark, item_column, item_text_column):
        if shared is not None:
            found = staged(found, "benchmark-matches")
            shared.destroy()
        shared = spark.sparkContext.broadcast(Benchmark(block, window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                words = [words_of(t) for t in batch.column(position).to_pylist()]
                before = [c.to_pylist() for c in batch.columns[columns:]] or [None, [[]] * len(words), [[]] * len(words), [0] * len(words)]
                spans, ids, longest = items.search(words, before[1])
                values = [
                    [len(w) for w in words],
                    spans,
                    [sorted({*a, *b}) for a, b in zip(ids, before[2])],
                    [max(a, b) for a, b in zip(longest, before[3])],
                ]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:columns], *(pa.array(v, t) for v, t in zip(values, arrow))],
                    names=[*batch.schema.names[:columns], *names],
                )

        found = found.mapInArrow(search, schema)
    return found


def hit_words(spans: str):
    """Words that the stretches of ``hit_spans`` hold together."""
    sizes = F.transform(F.col(spans), lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)


def is_contaminated(n_hit, n_words):
    """At least a twentieth of the words are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that hold benchmark text."""
    prefix = free_name(docs, "found_")
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix = f"_{prefix}"
    found = find_benchmark_text(docs, benchmark, text_column, prefix=prefix)
    affected = is_contaminated(hit_words(f"{prefix}hit_spans"), F.col(f"{prefix}n_words"))
    return found.where(~affected).select(*docs.columns)
