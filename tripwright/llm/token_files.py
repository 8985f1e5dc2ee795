"""Token ids of a corpus in compact binary files.

Each document's ids are compressed on their own with a dictionary that all
documents share, so one short document can be read without its neighbours.

Layout of a folder: ``dictionary-<hash>.zdict``; for each shard a ``.ids``
file with the compressed documents one after another; and the Parquet table
``index`` with shard, position in the shard, id, offset, size and number of
tokens of each document, and the hash of the dictionary that decodes it.
Documents lie in ascending order of id within and across shards.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from .common import prepare_workers, map_texts, staged

SAMPLE_DOCUMENTS = 1_000
SAMPLE_CHARACTERS = 8_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED_WORD = 64

_LOOSE_SPACE = re.compile(r" (?!\S)")


class WordEncoder:
    """Ids of whole texts under a byte-level BPE tokenizer, as packed integers.

    In such a tokenizer a space before a visible character always starts a new
    piece, so a text is cut there and each distinct word is encoded once. Texts
    with other spaces, or with an added token of the tokenizer in them, are
    encoded as a whole.
    """

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._words = _Words(self._whole)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __call__(self, text: str) -> bytes:
        if _LOOSE_SPACE.search(text) or self._special.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return (self._whole(first) if first else b"") + b"".join(map(self._words.__getitem__, rest))

    def trim(self) -> None:
        """Forget the words met last once they are too many; the first ones are frequent."""
        if len(self._words) > REMEMBERED_WORDS:
            kept = dict(islice(self._words.items(), REMEMBERED_WORDS // 2))
            self._words.clear()
            self._words.update(kept)


@lru_cache(maxsize=1)
def load_encoder(tokenizer: bytes) -> WordEncoder:
    """The encoder of a tokenizer file; a worker keeps it, and the words it knows."""
    return WordEncoder(tokenizer)


class _Words(dict):
    """Ids of each word with the space before it.

    Letters and the mark after them are pieces of their own, so a word that
    ends in a mark is put together from both.
    """

    def __init__(self, encode):
        super().__init__()
        self._encode = encode
        self._marks = {mark: encode(mark) for mark in ",.;:!?"}

    def __missing__(self, word: str) -> bytes:
        mark = self._marks.get(word[-1:])
        letters = word[:-1]
        ids = self[letters] + mark if mark and letters.isalpha() else self._encode(f" {word}")
        if len(word) <= LONGEST_REMEMBERED_WORD:
            self[word] = ids
        return ids


def train_dictionary(docs: DataFrame, tokenizer: bytes, text_column: str) -> bytes:
    """A compression dictionary from the ids of a bounded number of short texts.

    It changes only how small the files are. Too few texts give an empty one.
    """
    import zstandard

    short = docs.where(F.length(text_column).between(1, SAMPLE_CHARACTERS))
    encode = load_encoder(tokenizer)
    samples = [encode(row[0]) for row in short.select(text_column).limit(SAMPLE_DOCUMENTS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared_dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if data else None


def _file_system(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path if re.match(r"[a-z][a-z0-9+.-]*:", path) else f"file://{path}")


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode each whole text, append ``end_id``, and write the files to ``folder``.

    ``folder`` must be new, and reachable from all machines. A null text has
    only the end id. Null document ids come first; documents with equal ids
    follow each other. A task that runs again writes shards of a new name, and
    the index only lists those of the task that succeeded.
    """
    import zstandard

    spark = docs.sparkSession
    tokenizer = Path(tokenizer_path).read_bytes()
    dictionary = train_dictionary(docs, tokenizer, text_column)
    digest = hashlib.sha256(dictionary).hexdigest()
    files, base = _file_system(folder)
    files.create_dir(base)
    with files.open_output_stream(f"{base}/dictionary-{digest}.zdict") as out:
        out.write(dictionary)
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def make():
        tokenizer, dictionary = shared.value
        encode = load_encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=_shared_dictionary(dictionary)).compress

        def compute(texts: list[str]) -> list[list]:
            encode.trim()
            ids = [encode(t) + end for t in texts]
            return [[pack(i) for i in ids], [len(i) // encode.dtype.itemsize for i in ids], [encode.dtype.itemsize] * len(ids)]

        return compute

    added = StructType([StructField("ids", BinaryType()), StructField("n_tokens", LongType()), StructField("width", LongType())])
    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    encoded = staged(map_texts(narrow, "text", make, added).drop("text"), "token-ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _file_system(folder)
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex}.ids"
        out, offset, position = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or files.open_output_stream(f"{base}/{name}")
            blobs = batch.column("ids")
            sizes = [len(b.as_buffer()) for b in blobs]
            for blob in blobs:
                out.write(blob.as_buffer())
            offsets = offset + np.cumsum([0, *sizes])
            n = batch.num_rows
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([name] * n),
                    "position": pa.array(np.arange(position, position + n)),
                    "doc_id": batch.column("doc_id"),
                    "offset": pa.array(offsets[:-1]),
                    "size": pa.array(sizes, pa.int64()),
                    "n_tokens": batch.column("n_tokens"),
                    "width": batch.column("width"),
                    "dictionary": pa.array([digest] * n),
                }
            )
            offset, position = int(offsets[-1]), position + n
        if out:
            out.close()

    prepare_workers(spark)
    (
        encoded.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "n_tokens", "ids")
        .mapInArrow(
            write,
            "shard string, position long, doc_id long, offset long, size long, n_tokens long, width long, dictionary string",
        )
        .write.parquet(f"{folder}/index")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids in all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    # One total for each shard: as many rows as there are files.
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    before = dict(zip((r.shard for r in totals), np.cumsum([0, *(r.n for r in totals)]).tolist()))
    shared = spark.sparkContext.broadcast(before)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        files, base = _file_system(folder)
        unpack, shard, source, start = {}, None, None, 0
        for batch in batches:
            rows = batch.to_pydict()
            starts, ids = [], []
            for name, offset, size, n, width, digest in zip(
                *(rows[c] for c in ("shard", "offset", "size", "n_tokens", "width", "dictionary"))
            ):
                if name != shard:
                    shard, source, start = name, files.open_input_file(f"{base}/{name}"), shared.value[name]
                if digest not in unpack:
                    with files.open_input_stream(f"{base}/dictionary-{digest}.zdict") as stored:
                        dictionary = _shared_dictionary(stored.read())
                    unpack[digest] = zstandard.ZstdDecompressor(dict_data=dictionary).decompress
                own = np.frombuffer(unpack[digest](source.read_at(size, offset)), f"<u{width}")
                starts.append(start)
                ids.append(own.astype("<u4").tobytes())
                start += n
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "start": pa.array(starts, pa.int64()), "n_tokens": batch.column("n_tokens"), "ids": pa.array(ids, pa.binary())}
            )

    prepare_workers(spark)
    return (
        index.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
    )
