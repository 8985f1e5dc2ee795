"""Spelling variants: words that differ by one letter, and the form each stands for.

One inserted, deleted or replaced letter changes how often each letter occurs
in a word by at most two in all: an insertion adds one letter, a replacement
adds one and takes one away. So near words lie close together as vectors of
letter counts, whatever the order of their letters. Words of each length are
kept in k-d trees over these vectors. A word is looked up among the words of
its own length and among those one letter longer. Of each tree it visits only
the boxes that one edit can reach, and there the order of letters decides.

The upper levels of the trees deal the words out to tasks. Their planes come
from a bounded sample, which decides how even the boxes are but not what is
found. A box with too many words, such as many words of the same letters, is
cut into chunks that are searched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import prepare_workers, staged

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = r"[a-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
DOMINANCE = 5
BOX_LETTERS = 1 << 16
SAMPLE_WORDS = 100_000
LEAF_WORDS = 64
COMPARED_AT_ONCE = 1 << 23

# One dimension for each letter that a word may hold: a to z, and U+00C0 to U+00FF.
_DIMENSION = np.zeros(256, np.int64)
_DIMENSION[0x61:0x7B] = np.arange(26)
_DIMENSION[0xC0:] = np.arange(26, 90)
DIMENSIONS = 90


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of words that are equally long, one row for each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    cells = _DIMENSION[codes] + np.arange(len(codes))[:, None] * DIMENSIONS
    return np.bincount(cells.ravel(), minlength=len(codes) * DIMENSIONS).reshape(-1, DIMENSIONS)


class KdTree:
    """Boxes of letter counts, cut until each holds few points or equal ones.

    ``boxes`` lists the points of each box.
    """

    def __init__(self, counts: np.ndarray, box_points: int):
        self.boxes: list[np.ndarray] = []
        self._root = self._cut(counts, np.arange(len(counts)), max(1, box_points))

    def _cut(self, counts: np.ndarray, points: np.ndarray, box_points: int):
        if len(points) > box_points:
            own = counts[points]
            planes = own.sum(axis=0) // len(own)
            above = (own > planes).mean(axis=0)
            letter = int(np.argmax(above * (1 - above)))
            if above[letter]:
                right = own[:, letter] > planes[letter]
                sides = (self._cut(counts, points[side], box_points) for side in (~right, right))
                return letter, int(planes[letter]), *sides
        self.boxes.append(points)
        return len(self.boxes) - 1

    def reach(self, counts: np.ndarray, added: int, removed: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each box with the words that get into it by so many added and removed letters.

        With none of either, that is each word's own box.
        """
        bounds = {}

        def visit(node, words: np.ndarray, more: np.ndarray, fewer: np.ndarray):
            if not len(words):
                return
            if isinstance(node, int):
                yield node, words
                return
            letter, plane, left, right = node
            low, high = bounds.get(letter, (0, None))
            has = counts[words, letter]
            # What this letter alone must gain or lose, in place of what the box asked for before.
            gain = more + np.maximum(plane + 1 - has, 0) - np.maximum(low - has, 0)
            loss = fewer + np.maximum(has - plane, 0) - (0 if high is None else np.maximum(has - high, 0))
            for child, bound, up, down in ((left, (low, plane), more, loss), (right, (plane + 1, high), gain, fewer)):
                near = (up <= added) & (down <= removed)
                bounds[letter] = bound
                yield from visit(child, words[near], up[near], down[near])
            bounds[letter] = low, high

        none = np.zeros(len(counts), np.int64)
        yield from visit(self._root, np.arange(len(counts)), none, none)


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, other) that one replaced letter, or one letter added to the word, makes equal."""
    size = words.shape[1]
    found = []
    step = max(1, COMPARED_AT_ONCE // len(others))
    for at in range(0, len(words), step):
        block = words[at : at + step]

        def agreeing(columns: range, shift: int, from_here: bool) -> np.ndarray:
            """How many letters agree, all of them or only those before the first difference."""
            total = np.zeros((len(block), len(others)), np.min_scalar_type(2 * size))
            run = np.ones(total.shape, bool)
            for column in columns:
                same = block[:, column, None] == others[None, :, column + shift]
                run = run & same if from_here else same
                total += run
            return total

        if others.shape[1] == size:
            near = agreeing(range(size), 0, False) == size - 1
        else:
            # The letters before the added one agree in place, and those after it one place on.
            near = agreeing(range(size), 0, True) + agreeing(range(size - 1, -1, -1), 1, True) >= size
        left, right = np.nonzero(near)
        found.append((left + at, right))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class Vocabulary:
    """Equally long words in a k-d tree, to look up near words in."""

    def __init__(self, words: list[str]):
        self._codes = letter_codes(words)
        self._tree = KdTree(letter_counts(self._codes), LEAF_WORDS)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of each word and its near words here.

        The words are as long as those of the vocabulary, or one letter shorter.
        """
        codes = letter_codes(words)
        longer = self._codes.shape[1] - codes.shape[1]
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for box, reached in self._tree.reach(letter_counts(codes), 1, 1 - longer):
            points = self._tree.boxes[box]
            a, b = one_edit_apart(codes[reached], self._codes[points])
            left.append(reached[a])
            right.append(points[b])
        return np.concatenate(left), np.concatenate(right)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes):
        yield int(size), np.flatnonzero(sizes == size)


def _planes(counted: DataFrame) -> dict[int, KdTree]:
    """For each length, the boxes that its words are dealt to."""
    size = counted.agg(F.count("*"), F.sum(F.length("word"))).first()
    if not size[0]:
        return {}
    boxes = size[1] / BOX_LETTERS
    share = min(1.0, SAMPLE_WORDS / size[0])
    picked = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(1_000_000 * share)
    # Long words would fill the driver, and rarely share a length.
    sample = [r.word for r in counted.where(picked & (F.length("word") <= 64)).select("word").collect()]
    trees = {}
    for length, at in _by_length(sample):
        tree = KdTree(letter_counts(letter_codes([sample[i] for i in at])), int(len(sample) / max(boxes, 1)) + 1)
        tree.boxes = []  # tasks need the planes only
        trees[length] = tree
    return trees


def _own_box(trees: dict[int, KdTree], words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Length, box and positions of the words of each box."""
    for length, at in _by_length(words):
        if length not in trees:
            yield length, 0, at
            continue
        for box, own in trees[length].reach(letter_counts(letter_codes([words[i] for i in at])), 0, 0):
            yield length, box, at[own]


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of words that are one edit apart: ``word``, ``near`` and both counts.

    ``counted`` has the columns ``word`` (without repeats) and ``n``. Each pair
    occurs in both directions.
    """
    spark = counted.sparkSession
    prepare_workers(spark)
    trees = spark.sparkContext.broadcast(_planes(counted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            rows = [(length, box, length * len(at)) for length, box, at in _own_box(trees.value, words)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["length", "box", "letters"])

    # One row for each box that is too full: their number is bounded by the letters of all words / BOX_LETTERS.
    weights = counted.select("word").mapInArrow(weigh, "length long, box long, letters long")
    full = weights.groupBy("length", "box").agg(F.sum("letters").alias("letters")).where(F.col("letters") > BOX_LETTERS)
    chunks = spark.sparkContext.broadcast({(r.length, r.box): -(-r.letters // BOX_LETTERS) for r in full.collect()})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word once as a member of its box, and once for each box in which it looks for near words."""
        for batch in batches:
            words, hashes = batch.column(0).to_pylist(), batch.column(2).to_numpy()
            parts = []

            def add(length: int, box: int, at: np.ndarray, asks: int):
                count = chunks.value.get((length, box), 1)
                for chunk in range(count):
                    own = at if asks else at[hashes[at] % count == chunk]
                    parts.append((np.full((len(own), 4), (length, box, chunk, asks)), own))

            for length, box, at in _own_box(trees.value, words):
                add(length, box, at, 0)
            for length, at in _by_length(words):
                counts = letter_counts(letter_codes([words[i] for i in at]))
                for longer in (0, 1):
                    tree = trees.value.get(length + longer)
                    boxes = tree.reach(counts, 1, 1 - longer) if tree else [(0, np.arange(len(at)))]
                    for box, reached in boxes:
                        add(length + longer, box, at[reached], 1)
            if not parts:
                continue
            keys, at = (np.concatenate(part) for part in zip(*parts))
            taken = pa.array(at)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(k) for k in keys.T), batch.column(0).take(taken), batch.column(1).take(taken)],
                names=["length", "box", "chunk", "asks", "word", "n"],
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members of a chunk come first and fill its vocabulary; the words that ask follow."""
        here, words, counts, vocabulary = None, [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)
            starts = np.flatnonzero(np.r_[True, np.any(keys[1:] != keys[:-1], axis=1)]).tolist()
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                *place, asks = keys[start].tolist()
                own, n = (batch.column(i).slice(start, end - start).to_pylist() for i in (4, 5))
                if place != here:
                    here, words, counts, vocabulary = place, [], [], None
                if not asks:
                    words += own
                    counts += n
                    continue
                if not words:
                    continue
                vocabulary = vocabulary or Vocabulary(words)
                for _, at in _by_length(own):
                    left, right = vocabulary.near([own[i] for i in at])
                    rows = [(own[i], n[i], words[j], counts[j]) for i, j in zip(at[left].tolist(), right.tolist())]
                    if place[0] > len(own[at[0]]):
                        rows += [(b, m, a, k) for a, k, b, m in rows]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["word", "n", "near", "near_n"])

    dealt = counted.select("word", "n", F.xxhash64("word").alias("hash")).mapInArrow(
        deal, "length long, box long, chunk long, asks long, word string, n long"
    )
    # A fixed number of partitions: these few bytes take long to search, so they must not be put together by size.
    return (
        dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "length", "box", "chunk")
        .sortWithinPartitions("length", "box", "chunk", "asks")
        .mapInArrow(search, "word string, n long, near string, near_n long")
    )


def words_of(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``docs`` with one row for each run of at least ``min_letters`` letters, in column ``word``.

    Only A to Z are turned into lower case. A null text has no words; the text
    column itself is left out.
    """
    lowered = F.translate(text_column, UPPER, UPPER.lower())
    runs = F.regexp_extract_all(lowered, F.lit(LETTERS.replace("+", f"{{{min_letters},}}")), F.lit(0))
    kept = [F.col(c) for c in docs.columns if c not in (text_column, "word")]
    return docs.select(*kept, F.explode(runs).alias("word"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` at the end of its chain of forms.

    Each form is several times as frequent as the word before it, so a chain
    has few members, and every pass doubles the part of it that is known.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(onward, "root", "left")
        moved = staged(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Each word with the more frequent word that it is a variant of.

    ``words`` has one row for each occurrence, in column ``word``; other
    columns are ignored, and so are nulls. Words of fewer than ``min_letters``
    letters or ``min_count`` occurrences are left out. Words may hold the
    letters that ``words_of`` finds.

    Returns ``word``, ``form`` (the most frequent near word, if it occurs at
    least ``dominance`` times as often; the first in code-point order of equally
    frequent ones), ``root`` (the last form that forms lead to, or the word
    itself), ``n``, ``n_near`` (its near words) and ``form_n``. Without words
    the result is empty.
    """
    enough: Column = (F.length("word") >= min_letters) & (F.col("n") >= min_count)
    counted = staged(words.groupBy("word").agg(F.count("*").alias("n")).where(enough), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= dominance * F.col("n")
    judged = staged(
        counted.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = _last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
