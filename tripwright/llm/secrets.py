"""Secrets in texts: passwords, keys and tokens that should not be trained on.

Rules find secrets by their names and formats. A character network then judges
every other long run of letters, digits and signs by its own look and by the
text around it, and adds those that look like secrets.

The network learns from labelled findings. Without a table of them, the rules'
findings and the runs that no rule names serve as labels. The network must not
just repeat the rules, so it also sees findings away from their names, with
characters drawn from other alphabets, and ordinary runs in the place of
secrets. Addresses, identifiers and times may be rare among the labels, so some
are put together from the texts' own words. Its scores are calibrated on every
fourth finding, kept apart from training, where also the thresholds are set: the
highest that still find a given share of the secrets, one for named values (after
a colon or equals sign) and one for others.

All labelled findings take part, however many there are. They are dealt out in
blocks. In each round, the network passes once over every block, all blocks at
the same time, and goes on with the mean of what they made of it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from ..operators.ordering import with_group_positions
from .char_network import BEFORE, ROUNDS, VALUE, CharNetwork, first_state, improved, network_of, symbols, window
from .common import map_texts, prepare_workers, staged

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
NAMES = ("passw", "secret", "token", "key")
MIN_ASSIGNED, MIN_ACCESS, MIN_CANDIDATE = 8, 16, 16
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{{{MIN_CANDIDATE - 1},}}[A-Za-z0-9+/_-]=*")

RECALL = 0.98
BLOCK = 4_000  # labelled windows that one task learns from at once
BLOCK_SECRETS = 100  # rare secrets are repeated until each block has about so many
SCORE_STEPS, LARGEST_SCORE = 64, 50  # scores count in steps, so that few different ones are left to be counted
ALPHABETS = (string.hexdigits[:16], "0123456789ABCDEF", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "-_")


def rule_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """What the rules find: (start, kind, end) in order, and the places of the secret values."""
    spans, values = [], []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        for match in ASSIGN.finditer(text):
            if match.end(1) - match.start(1) >= MIN_ASSIGNED:
                spans.append((match.start(), 0, match.end()))
                values.append(match.span(1))
    for kind, rule in ((1, ACCESS), (2, HEX)):
        for match in rule.finditer(text):
            if match.end() - match.start() >= MIN_ACCESS:
                spans.append((match.start(), kind, match.end()))
                values.append(match.span())
    return sorted(spans), values


def candidates(text: str, values: list[tuple[int, int]]) -> list[tuple[int, int, bool]]:
    """Long runs as (start, end, whether a rule found it); a rule's own value stands for what it overlaps."""
    found = [(start, end, True) for start, end in sorted(set(values)) if end - start >= MIN_CANDIDATE]
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if not any(a < end and start < b for a, b in values):
            found.append((start, end, False))
    return found


def _spans_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_CANDIDATE_TYPE = StructType(
    [StructField("start", LongType()), StructField("end", LongType()), StructField("window", StringType()), StructField("secret", BooleanType())]
)
_FOUND = StructType(
    [*(StructField(f"n_{kind}", LongType()) for kind in KINDS[:3]), StructField("rule_spans", StringType()), StructField("candidates", ArrayType(_CANDIDATE_TYPE))]
)


def with_candidates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the rules' findings and the windows of all candidates in each whole text."""

    def compute(texts: list[str]) -> list[list]:
        columns = [[] for _ in _FOUND]
        for text in texts:
            spans, values = rule_spans(text)
            found = [{"start": a, "end": b, "window": window(text, a, b), "secret": s} for a, b, s in candidates(text, values)]
            kinds = [kind for _, kind, _ in spans]
            for column, value in zip(columns, (*map(kinds.count, range(3)), _spans_text(spans), found)):
                column.append(value)
        return columns

    return map_texts(docs, text_column, lambda: compute, _FOUND)


def is_named(windows: list[str]) -> np.ndarray:
    """Whether a colon or equals sign leads to the value."""
    return np.array([w[:BEFORE].rstrip(" \"'").endswith((":", "=")) for w in windows], bool)


def stepped(scores: np.ndarray) -> np.ndarray:
    """Scores as whole numbers of steps."""
    return np.rint(np.clip(scores, -LARGEST_SCORE, LARGEST_SCORE) * SCORE_STEPS).astype(np.int64)


@dataclass(frozen=True)
class SecretScorer:
    """A network with the line that turns its scores into probabilities, and the least
    probability of a secret: for values without a name, and for named ones."""

    network: CharNetwork
    slope: float
    shift: float
    thresholds: tuple[float, float]

    def probabilities(self, windows: list[str]) -> np.ndarray:
        return self.chances(stepped(self.network.scores(symbols(windows))))

    def chances(self, steps: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * steps / SCORE_STEPS + self.shift)))

    def accepts(self, windows: list[str]) -> np.ndarray:
        if not windows:
            return np.zeros(0, bool)
        return self.probabilities(windows) >= np.array(self.thresholds)[is_named(windows).astype(int)]


def _calibration(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the counted labels best, by Newton's method.

    Labels count as slightly uncertain, so that well separated ones do not give an endless slope.
    """
    positive = counts[labels].sum()
    targets = np.where(labels, (positive + 1) / (positive + 2), 1 / (counts.sum() - positive + 2))
    inputs = np.stack([scores / max(np.abs(scores).max(), 1e-9), np.ones(len(scores))], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ line))
        curve = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, inputs.T @ (counts * (chance - targets))), -2, 2)
    return float(line[0] / max(np.abs(scores).max(), 1e-9)), float(line[1])


def _ordinary_value(words: list[str], rng: np.random.Generator) -> str:
    """A long run that is no secret: words joined by signs, an identifier, a time, or one sign again and again."""
    kind = rng.integers(6)
    digits = "".join(rng.choice(list(string.hexdigits[:16]), 32))
    if kind == 0:
        return "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:]))
    if kind == 1:
        numbers = rng.integers(10, 60, 6)
        return "20{}-{}-{}T{}.{}.{}".format(*numbers)
    if kind == 2:
        return str(rng.choice(list("-=_.xA0/"))) * int(rng.integers(MIN_CANDIDATE, VALUE))
    chosen = [words[i] for i in rng.integers(len(words), size=6)]
    joined = ("//www." if kind == 3 else "") + str(rng.choice(list("/_-."))).join(chosen)
    return "".join(w.capitalize() for w in chosen) if kind == 4 else joined


def _variations(windows: list[str], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """The labelled windows, and secrets and other runs with surroundings and alphabets exchanged."""
    secrets, others = ([w for w, s in zip(windows, labels) if s == kind] for kind in (True, False))
    made, made_labels = list(windows), labels.tolist()

    def around(place: str, value: str) -> str:
        return place[:BEFORE] + value.ljust(VALUE, "\0") + place[BEFORE + VALUE :]

    for secret in secrets:
        for alphabet in (None, *ALPHABETS):
            length = int(rng.integers(MIN_CANDIDATE, VALUE + 1))
            value = "".join(rng.choice(list(alphabet), length)) if alphabet else secret[BEFORE : BEFORE + VALUE]
            place = others[rng.integers(len(others))] if others and rng.random() < 0.5 else secret
            made.append(around(place, value))
            made_labels.append(True)
    words = re.findall(r"[A-Za-z]{2,12}", " ".join(w[:BEFORE] for w in others)) or ["words"]
    for other in others if secrets else []:
        value = _ordinary_value(words, rng)
        value = window(value, 0, len(value))[BEFORE : BEFORE + VALUE]
        made += [around(secrets[rng.integers(len(secrets))], other[BEFORE : BEFORE + VALUE]), around(other, value)]
        made_labels += [False, False]
    return made, np.array(made_labels, bool)


def labelled_windows(found: DataFrame) -> DataFrame:
    """All different windows of candidates, each with the rules' verdict."""
    return found.select(F.explode("candidates").alias("c")).select("c.window", "c.secret").distinct()


def _examples(labelled: DataFrame, n_secrets: int, blocks: int, seed: int) -> DataFrame:
    """Every labelled window and its variations, dealt out evenly to blocks; of each four windows one is held out."""
    placed = with_group_positions(labelled.withColumn("hash", F.xxhash64("window")), "secret", ["hash", "window"], "place")
    repeats = min(blocks, -(-blocks * BLOCK_SECRETS // n_secrets))
    shifts = F.sequence(F.lit(0), F.when(F.col("secret"), repeats - 1).otherwise(0))
    dealt = placed.select("window", "secret", "place", F.explode(shifts).alias("shift")).select(
        "window", "secret", "place", F.pmod(F.floor(F.col("place") / 4) + F.col("shift"), F.lit(blocks)).alias("block"), (F.col("place") % 4 == 0).alias("held_out")
    )

    def vary(key, part):
        block, held_out = (k.as_py() for k in key)
        part = part.sort_by([("secret", "descending"), ("place", "ascending")])
        marked = np.array(part["secret"].to_pylist(), bool)
        windows, labels = _variations(part["window"].to_pylist(), marked, np.random.default_rng([seed, block, held_out]))
        n = len(windows)
        return pa.table({"block": pa.array([block] * n, pa.int64()), "held_out": [held_out] * n, "place": np.arange(n), "window": windows, "secret": labels})

    made = dealt.repartition(blocks, "block", "held_out").groupBy("block", "held_out")
    return staged(made.applyInArrow(vary, "block long, held_out boolean, place long, window string, secret boolean"), "secret_examples")


def _trained(examples: DataFrame, blocks: int, seed: int) -> CharNetwork:
    """A network that has passed over every example in each round."""
    state = first_state(seed)
    for number in range(ROUNDS):

        def improve(key, part):
            part = part.sort_by("place")
            rng = np.random.default_rng([seed, number, key[0].as_py()])
            labels = np.array(part["secret"].to_pylist(), bool)
            return pa.table({"state": [improved(state, symbols(part["window"].to_pylist()), labels, rng)]})

        passed = examples.repartition(blocks, "block").groupBy("block").applyInArrow(improve, "state array<double>")
        # Decimals add up to the same mean in any order.
        mean = F.avg(F.col("value").cast("decimal(28,18)")).cast("double").alias("value")
        rows = passed.select(F.posexplode("state").alias("at", "value")).groupBy("at").agg(mean).collect()
        state = np.array([r["value"] for r in sorted(rows, key=lambda r: r["at"])])
    return network_of(state)


def _counted_scores(examples: DataFrame, network: CharNetwork) -> tuple[np.ndarray, ...]:
    """How many examples have each score: scores in steps, labels, whether the values are named, and counts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch.column("window").to_pylist()
            if windows:
                steps = pa.array(stepped(network.scores(symbols(windows))))
                yield pa.RecordBatch.from_arrays([steps, batch.column("secret"), pa.array(is_named(windows))], names=["steps", "secret", "named"])

    scored = examples.select("window", "secret").mapInArrow(score, "steps long, secret boolean, named boolean")
    rows = scored.groupBy("steps", "secret", "named").count().orderBy("steps", "secret", "named").collect()
    steps, labels, named, counts = zip(*rows)
    return np.array(steps), np.array(labels, bool), np.array(named, bool), np.array(counts)


def train_scorer(labelled: DataFrame, recall: float = RECALL, seed: int = 0) -> SecretScorer | None:
    """Learn from all labelled windows; ``None`` without at least two secrets and two others.

    ``labelled`` has the columns ``window`` and ``secret``.
    """
    prepare_workers(labelled.sparkSession)
    numbers = {r["secret"]: r["count"] for r in labelled.groupBy("secret").count().collect()}
    if min(numbers.get(True, 0), numbers.get(False, 0)) < 2:
        return None
    blocks = -(-sum(numbers.values()) // BLOCK)
    examples = _examples(labelled, numbers[True], blocks, seed)
    network = _trained(examples.where(~F.col("held_out")), blocks, seed)
    steps, labels, named, counts = _counted_scores(examples.where("held_out"), network)
    slope, shift = _calibration(steps / SCORE_STEPS, labels, counts)
    chances = SecretScorer(network, slope, shift, (1.0, 1.0)).chances(steps)

    def threshold(own: np.ndarray) -> float:
        """The highest probability that still finds the share ``recall`` of the secrets."""
        chosen = np.flatnonzero(labels & own)
        if not len(chosen):
            return threshold(np.ones(len(own), bool))
        ranked = chosen[np.argsort(-chances[chosen], kind="stable")]
        found = np.cumsum(counts[ranked])
        return float(chances[ranked[np.searchsorted(found, np.ceil(recall * found[-1]))]])

    return SecretScorer(network, slope, shift, (threshold(~named), threshold(named)))


def find_secrets(
    docs: DataFrame, scorer: SecretScorer | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Secrets in each whole text, by code points with an exclusive end.

    Returns the id; ``n_assign``, ``n_access`` and ``n_hex``, the rules' findings
    of each kind; ``rule_spans`` and ``spans``, the findings of the rules and all
    findings, as ``kind:start:end`` joined by commas in the order of start, then
    kind. Spans that the network adds have the kind ``learned``. Without a
    ``scorer`` one is trained on what the rules label; where the rules find
    nothing, nothing can be learned or added. A null text has no secrets.
    Repeated rows and null ids are kept; other columns are not.
    """
    found = staged(with_candidates(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))).drop("text"), "secrets")
    if scorer is None:
        scorer = train_scorer(labelled_windows(found))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        for batch in batches:
            lists = [[c for c in own if not c["secret"]] for own in batch.column("candidates").to_pylist()]
            flat = [c["window"] for own in lists for c in own]
            accepted = iter(scorer.accepts(flat).tolist() if scorer else [False] * len(flat))
            spans = []
            for known, own in zip(batch.column("rule_spans").to_pylist(), lists):
                added = [(c["start"], 3, c["end"]) for c in own if next(accepted)]
                if added:
                    parts = [s.split(":") for s in known.split(",") if s]
                    known = _spans_text(sorted([*added, *((int(a), KINDS.index(kind), int(b)) for kind, a, b in parts)]))
                spans.append(known)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, pa.string())], names=[*batch.schema.names[:-1], "spans"])

    schema = StructType([*found.schema.fields[:-1], StructField("spans", StringType())])
    return found.mapInArrow(run, schema).withColumnRenamed("id", id_column)
