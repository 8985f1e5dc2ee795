"""Byte-level BPE encoding and decoding with matrices of byte sequences.

Texts fall into pieces at the split pattern, and each distinct piece is
encoded once per worker: pieces of similar length form the rows of a padded
matrix, and in every round each row merges its leftmost pair of lowest rank,
until no row has a pair left to merge. Ranks come from a hashed table of pairs.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from .common import map_texts, prepare_workers

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_MERGE = np.int64(2**31 - 1)
LONGEST_ROW = 256
REMEMBERED_WORDS = 500_000

# A space that isn't followed by a visible character belongs to a run of white
# space, which may fall into pieces in a way that depends on its neighbours.
_LOOSE_SPACE = re.compile(r" (?!\S)")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 text and a number per line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in data.splitlines() if line)
    }


class PairTable:
    """Open-addressing hash table from two adjacent tokens to their merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        bits = max(4, (4 * len(pairs)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._mask = (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._ranks = np.full(1 << bits, NO_MERGE, np.int64)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == -1
            _, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self._keys[slots[placed]] = keys[placed]
            self._ranks[slots[placed]] = values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or ``NO_MERGE``."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = self._keys[slots]
        out = np.where(found == keys, self._ranks[slots], NO_MERGE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._mask
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self._ranks = ranks
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._pairs = PairTable(ranks)
        self._byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._token = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._token[rank] = token
        self._known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self._ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = self._encode_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for width, rows in buckets.items():
            for at in range(0, len(rows), 8192):
                self._encode_rows(pieces, rows[at : at + 8192], 4 * width, out)
        return out

    def _encode_rows(self, pieces: list[bytes], rows: list[int], width: int, out: list[bytes]) -> None:
        numbers = np.array(rows)
        data = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8)
        length = np.array([len(pieces[i]) for i in rows])
        tokens = self._byte[data].reshape(len(rows), width)
        ranks = np.full((len(rows), width), NO_MERGE)
        ranks[:, :-1] = self._pairs(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(rows), -1)
        columns = np.arange(width)
        ranks[columns >= length[:, None] - 1] = NO_MERGE
        while len(numbers):
            at = ranks.argmin(axis=1)
            row = np.arange(len(numbers))
            merged = ranks[row, at]
            done = merged == NO_MERGE
            if done.any():
                for i, ids, n in zip(numbers[done], tokens[done].astype("<u4"), length[done]):
                    out[i] = ids[:n].tobytes()
                live = ~done
                numbers, tokens, ranks = numbers[live], tokens[live], ranks[live]
                length, at, merged = length[live], at[live], merged[live]
                if not len(numbers):
                    return
                width = int(length.max())
                tokens, ranks, columns = tokens[:, :width], ranks[:, :width], np.arange(width)
                row = np.arange(len(numbers))
            # Each row closes the gap of the token that its merge takes in.
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            tokens, ranks = np.take_along_axis(tokens, source, 1), np.take_along_axis(ranks, source, 1)
            tokens[row, at] = merged
            length = length - 1
            ranks[row, length - 1] = NO_MERGE
            after = at < length - 1
            ranks[row[after], at[after]] = self._pairs(merged[after], tokens[row[after], at[after] + 1])
            before = at > 0
            ranks[row[before], at[before] - 1] = self._pairs(tokens[row[before], at[before] - 1], merged[before])

    def _encode_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, lowest rank first from a heap."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if (rank := self._ranks.get(both)) is not None:
                    heapq.heappush(heap, (rank, i, both))

        for i in range(len(piece)):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = both, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return np.array([self._ranks[p] for p in parts if p is not None], "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        pieces = [self._pieces(word) for word in words]
        distinct = list({p for word in pieces for p in word})
        ids = dict(zip(distinct, self.encode_pieces([p.encode() for p in distinct])))
        self._known.update((word, b"".join(map(ids.__getitem__, own))) for word, own in zip(words, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, as little-endian unsigned 32-bit integers.

        A space before a visible character always starts a piece, so texts
        are cut there and each distinct word is split and encoded once. Texts
        with other spaces are cut into pieces as a whole.
        """
        if len(self._known) > REMEMBERED_WORDS:
            # The words met first are the frequent ones.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        known, words = self._known, []
        for text in texts:
            if _LOOSE_SPACE.search(text):
                words.append(self._pieces(text))
            else:
                own = text.replace(" ", "\0 ").split("\0") if "\0" not in text else self._pieces(text)
                words.append(own)
        new = {word for own in words for word in own if word not in known}
        if new:
            self._learn(list(new))
        encoded = [b"".join(map(known.__getitem__, own)) for own in words]
        for word in new:
            if len(word) > LONGEST_ROW:  # rare, and large enough to fill the memory
                del known[word]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self._token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def load_bpe(data: bytes) -> ByteBpe:
    """The encoder of a rank file; a worker keeps it, and the words it knows."""
    return ByteBpe(read_ranks(data))


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_column``.

    A null text has no ids. Text that looks like a special token is ordinary
    text. ``docs`` must not already have a column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def make():
        bpe = load_bpe(shared.value)
        return lambda texts: [[np.frombuffer(ids, "<u4").astype(np.int32) for ids in bpe.encode(texts)]]

    return map_texts(docs, text_column, make, StructType([StructField(ids_column, ArrayType(IntegerType()))]))


def decode_ids(docs: DataFrame, ranks_path: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's ids stand for; no ids give no bytes."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    position = docs.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(shared.value)
        for batch in batches:
            ids = [np.array(x or [], "<u4").tobytes() for x in batch.column(position).to_pylist()]
            decoded = pa.array([bpe.decode(x) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, bytes_column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(bytes_column, BinaryType())]))


def encoding_digests(docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Each text is encoded, its ids are decoded again, and both sides are
    digested where they are made, so that a round trip over a corpus can be
    verified without keeping the ids: ``ids_sha256`` is over the ids as
    little-endian unsigned 32-bit integers, ``decoded_sha256`` over the bytes
    that they decode to. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def make():
        bpe = load_bpe(shared.value)

        def compute(texts: list[str]) -> list[list]:
            encoded = bpe.encode(texts)
            return [
                [len(ids) // 4 for ids in encoded],
                [hashlib.sha256(ids).hexdigest() for ids in encoded],
                [hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in encoded],
            ]

        return compute

    added = StructType(
        [
            StructField("n_tokens", LongType()),
            StructField("ids_sha256", StringType()),
            StructField("decoded_sha256", StringType()),
        ]
    )
    return map_texts(docs, text_column, make, added)
