"""Token counts of whole documents under a SentencePiece model.

Pieces of the model never reach from a word into the space after it, so a
text's tokens are those of its space-led words, and its count is a sum over
words. Words are looked up in two tiers: a small broadcast table holds the
lengths of the words that are frequent in the whole corpus, and each worker
remembers the lengths of the other words it has met. Words never leave the
worker that read them; only bounded summaries of frequent words do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import prepare_workers, map_texts

FREQUENT_WORDS = 16_384
SUMMARY_WORDS = 4_096
LONGEST_REMEMBERED_WORD = 64
REMEMBERED_WORDS = 400_000

_SPACED_WORD = re.compile(r" *[^ ]+| +")


def load_model(model: bytes):
    """The tokenizer of a serialized model, if words can be counted alone."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if any(re.search("[^▁]▁", piece) for piece in pieces):
        raise ValueError("the model has pieces that reach across words")
    return processor


def frequent_words(docs: DataFrame, text_column: str) -> list[str]:
    """The words that occur most often in all texts, most frequent first.

    Every partition counts all of its words and passes on its most frequent
    ones; while it counts, it forgets rare words whenever the table outgrows
    a multiple of what it passes on. The sums of these summaries choose the
    words. Which words are chosen changes only the speed of later lookups.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    counts.update(text.split(" "))
            if len(counts) > 64 * SUMMARY_WORDS:
                counts = Counter(dict(counts.most_common(8 * SUMMARY_WORDS)))
        top = [
            (word, n)
            for word, n in counts.most_common(SUMMARY_WORDS)
            if 0 < len(word) <= LONGEST_REMEMBERED_WORD
        ]
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    prepare_workers(docs.sparkSession)
    rows = (
        docs.select(text_column)
        .mapInArrow(summarize, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(FREQUENT_WORDS)
        .collect()
    )
    return [row.word for row in rows]


class WordLengths(dict):
    """Tokens of each word that follows a space; encodes a word it doesn't know."""

    def __init__(self, processor, frequent: dict[str, int]):
        super().__init__(frequent)
        self[""] = 1  # a space that no word follows
        self._processor = processor

    def __missing__(self, word: str) -> int:
        length = len(self._processor.encode(word))
        if len(word) <= LONGEST_REMEMBERED_WORD:
            self[word] = length
        return length

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        text = text.replace("▁", " ")  # the model's own sign for a space
        if "  " in text or text[0] == " ":  # the model puts a space before the text
            return sum(self[word[1:]] for word in _SPACED_WORD.findall(f" {text}"))
        return sum(map(self.__getitem__, text.split(" ")))

    def trim(self) -> None:
        """Forget the words met last once they are too many."""
        if len(self) > REMEMBERED_WORDS:
            kept = dict(islice(self.items(), REMEMBERED_WORDS // 2))
            self.clear()
            self.update(kept)


@lru_cache(maxsize=1)
def load_lengths(model: bytes, frequent: tuple[tuple[str, int], ...]) -> WordLengths:
    """The lengths that a worker starts from, and keeps from task to task."""
    return WordLengths(load_model(model), dict(frequent))


def count_tokens(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    No begin, end or other special tokens are added, and text that looks like
    one counts as ordinary text. A null text counts as empty. Repeated rows
    each get their count. ``docs`` must not already have the two new columns.
    """
    spark = docs.sparkSession
    model = Path(model_path).read_bytes()
    processor = load_model(model)
    table = tuple((word, len(processor.encode(word))) for word in frequent_words(docs, text_column))
    shared = spark.sparkContext.broadcast((model, table))

    def make():
        lengths = load_lengths(*shared.value)

        def compute(texts: list[str]) -> list[list[int]]:
            lengths.trim()
            return [[len(t.encode()) for t in texts], [lengths.count(t) for t in texts]]

        return compute

    added = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return map_texts(docs, text_column, make, added)
