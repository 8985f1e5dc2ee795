"""Language identification by mixtures of languages.

Every language has a distribution over hashed byte n-grams, counted over all
labelled texts. A document is explained as a mixture of languages:
expectation-maximisation estimates their proportions, and a language joins the
mixture only while it raises the likelihood by more than a penalty that grows
with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from .common import prepare_workers, map_texts

GRAM = 4
BUCKETS = 1 << 16
SMOOTHING = 0.5
STEPS = 25
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_LETTER_BYTES = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of n-grams occurs in a whole text."""
    letters = b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_LETTER_BYTES).split()) + b" "
    data = np.frombuffer(letters, np.uint8).astype(np.uint32)
    n = len(data) - GRAM + 1
    if n < 1:
        data, n = np.r_[data, np.zeros(1 - n, np.uint32)], 1
    mixed = np.zeros(n, np.uint32)
    for i, factor in enumerate(_FACTORS):
        mixed += data[i : i + n] * np.uint32(factor)
    mixed ^= mixed >> np.uint32(15)
    return np.bincount((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(16), minlength=BUCKETS)


class LanguageModel:
    """Names of the languages and the probability of each bucket under each."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names, self.counts = names, counts
        smooth = counts.astype(np.float64) + SMOOTHING
        self._chances = np.ascontiguousarray((smooth / smooth.sum(axis=1, keepdims=True)).T)

    def mixture(self, text: str) -> list[tuple[str, float]]:
        """The languages of a text and their proportions, largest first."""
        if not self.names or not _LETTER.search(text):
            return []
        counts = gram_counts(text)
        grams = np.flatnonzero(counts)
        weights = counts[grams].astype(np.float64)
        total = weights.sum()
        chances = self._chances[grams]
        single = weights @ np.log(chances)
        chosen, shares = [int(single.argmax())], np.ones(1)
        likelihood = single.max()
        penalty = GRAM * 0.5 * np.log(total + 1)  # overlapping n-grams count each letter so often
        while len(chosen) < len(self.names):
            mixed = chances[:, chosen] @ shares
            # How fast the likelihood would rise with a first share of each language.
            slope = (weights / mixed) @ chances
            slope[chosen] = 0
            if slope.max() <= total:
                break
            tried = [*chosen, int(slope.argmax())]
            own = chances[:, tried]
            new = np.r_[shares * 0.9, 0.1]
            for _ in range(STEPS):
                before = new
                new = new * ((weights / (own @ new)) @ own) / total
                if np.abs(new - before).max() < 1e-3:
                    break
            raised = weights @ np.log(own @ new)
            if raised - likelihood <= penalty:
                break
            chosen, shares, likelihood = tried, new, raised
        order = np.argsort(-shares, kind="stable")
        return [(self.names[chosen[i]], float(min(1.0, shares[i]))) for i in order]


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Count the n-grams of all labelled texts by language.

    Rows with a null text or label teach nothing. Each partition adds up its
    own counts first, so what is shuffled depends on the number of partitions
    and languages, not on the texts; the model has one row per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                own = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                own += gram_counts(text)
        for lang, own in sums.items():
            grams = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(own[grams])],
                names=["lang", "gram", "n"],
            )

    prepare_workers(labelled.sparkSession)
    rows = (
        labelled.select(text_column, F.col(lang_column).cast("string"))
        .dropna()
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("gram", "n")).alias("grams"))
        .select("lang", "grams.gram", "grams.n")
        .orderBy("lang")
        .toArrow()
        .to_pydict()
    )
    counts = np.zeros((len(rows["lang"]), BUCKETS), np.int64)
    for row, grams, n in zip(counts, rows["gram"], rows["n"]):
        row[grams] = n
    return LanguageModel(rows["lang"], counts)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` and all ``languages`` of each whole text.

    ``score`` is the share of the text that the predicted language has. A text
    that is null or without letters gets ``und``, score 0 and no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.names, model.counts))

    def make():
        model = LanguageModel(*shared.value)

        def compute(texts: list[str]) -> list[list]:
            found = [model.mixture(t) for t in texts]
            return [
                [f[0][0] if f else UNKNOWN for f in found],
                [f[0][1] if f else 0.0 for f in found],
                [[name for name, _ in f] for f in found],
            ]

        return compute

    added = StructType(
        [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("languages", ArrayType(StringType()))]
    )
    return map_texts(docs, text_column, make, added)
