"""Token ids of a corpus in flat binary files with 64-bit document offsets.

Format. Every part has two files. ``part-N.ids`` holds the ids of its documents one after
another, as little-endian unsigned integers of the narrowest width (2 or 4 bytes) that
holds the vocabulary. ``part-N.offsets`` holds little-endian signed 64-bit integers: first
the n + 1 offsets of its documents in the ids, then their n document ids (the smallest
64-bit integer stands for null). The table ``manifest`` lists the parts in order; ``base``
is the number of ids in all earlier parts, so base + offset is a document's place in the
corpus. Both files can be memory-mapped.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscore.llm.common import storage

NO_ID = -(2**63)
CACHED_CHUNKS = 1_000_000
LONGEST_CACHED = 100
# Byte-level vocabularies write the bytes that do not print as the characters from U+0100 on, in order.
PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in PRINTED)}
LATIN_END = "\u0250"
PROBE = "It's 12 o'clock,  OK?!\nDie Straße (ÉCOLE) don't e\u0301 -- naïve... x2"


def without_marks(chunk: bytes) -> bytes:
    """The word before closing marks, or the whole chunk where no ASCII word ends in them."""
    word = chunk.rstrip(b".,!?")
    return word if word[-1:].isalnum() else chunk


class ChunkIds(dict):
    """Ids, as bytes, of text chunks without ASCII white space; each distinct chunk is encoded once.

    That is right for tokenizers that drop white space, ignore case and never join text
    across the end of a word. A probe text tells whether a tokenizer is of this kind; the
    others encode every text as a whole.
    """

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype) -> None:
        self.tokenizer, self.kind, self.model = tokenizer, kind, tokenizer.model
        self.by_chunk = self.join(PROBE.encode()) == self.encode(PROBE)

    def of_text(self, text: bytes) -> bytes:
        return self.join(text) if self.by_chunk else self.encode(text.decode())

    def join(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def encode_word(self, word: str) -> bytes:
        """Latin letters alone need no normalising or splitting and go straight to the vocabulary's merges."""
        letters = word.lower()
        if not letters.isalpha() or max(letters) >= LATIN_END:
            return self.encode(word)
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        pieces = self.model.tokenize(letters)
        return np.array([piece.id for piece in pieces], self.kind).tobytes()

    def __missing__(self, chunk: bytes) -> bytes:
        word = without_marks(chunk)
        if len(word) < len(chunk):
            ids = self[word] + self[chunk[len(word) :]]
        else:
            ids = self.encode_word(chunk.decode())
        if len(chunk) <= LONGEST_CACHED:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def id_type(tokenizer: Tokenizer) -> np.dtype:
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 2**16 else "<u4")


@lru_cache(maxsize=1)
def known_chunks(path: str) -> ChunkIds:
    """One cache per Python worker, which later tasks find filled."""
    tokenizer = load_tokenizer(path)
    return ChunkIds(tokenizer, id_type(tokenizer))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending ``key`` order.

    Null texts count as empty, documents with a null key come first, equal keys are
    ordered by text. Executors write under names of their own attempt; only the files of
    tasks that succeeded reach the manifest, which is written last. ``tokenizer`` is the
    path of a tokenizer file on every executor. The folder must be new and shared.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_chunks(path)
        kind = known.kind
        end = np.array([end_id], kind).tobytes()
        system, root = storage(folder)
        name, lengths, keys = f"part-{uuid.uuid4().hex}", [], []
        ids = None
        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                if ids is None:
                    ids = system.open_output_stream(f"{root}/{name}.ids")
                encoded = known.of_text(body or b"") + end
                ids.write(encoded)
                lengths.append(len(encoded) // kind.itemsize)
                keys.append(NO_ID if doc is None else doc)
        if ids is None:
            return
        ids.close()
        with system.open_output_stream(f"{root}/{name}.offsets") as offsets:
            offsets.write(np.concatenate([[0], np.cumsum(lengths), keys]).astype("<i8").tobytes())
        row = {"name": [name], "first_key": [keys[0]], "last_key": [keys[-1]], "n_docs": [len(keys)]}
        yield pa.RecordBatch.from_pydict(row | {"n_ids": [sum(lengths)], "width": [kind.itemsize]})

    system, root = storage(folder)
    system.create_dir(root, recursive=True)
    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key, text)
    parts = ordered.mapInArrow(write, "name string, first_key long, last_key long, n_docs long, n_ids long, width long")
    parts.write.parquet(f"{folder}/parts")
    # One row per file pair: a short table, whatever the size of the texts.
    order = Window.orderBy("first_key", "last_key", "name")
    before = F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1))
    written = docs.sparkSession.read.parquet(f"{folder}/parts")
    written.withColumn("base", F.coalesce(before, F.lit(0))).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 (of 32-bit ids) and, if wanted, ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = storage(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with system.open_input_file(f"{root}/{part['name']}.offsets") as file:
                    numbers = np.frombuffer(file.read(), "<i8")
                offsets, keys = numbers[: part["n_docs"] + 1], numbers[part["n_docs"] + 1 :]
                with system.open_input_file(f"{root}/{part['name']}.ids") as file:
                    for first in range(0, len(keys), 1000):
                        yield rows_of(file, part, offsets[first : first + 1001], keys[first : first + 1000])

    def rows_of(file: pa.NativeFile, part: dict, offsets: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        width = part["width"]
        lengths = np.diff(offsets)
        ids = [
            np.frombuffer(file.read_at(int(n) * width, int(at) * width), f"<u{width}").astype("<u4")
            for at, n in zip(offsets, lengths, strict=False)
        ]
        columns = {
            "doc_id": pa.array(keys, mask=keys == NO_ID),
            "start": pa.array(offsets[: len(keys)] + part["base"]),
            "n_tokens": pa.array(lengths),
            "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
        }
        if with_ids:
            columns["ids"] = pa.array([x.astype("i8") for x in ids], pa.list_(pa.int64()))
        return pa.RecordBatch.from_pydict(columns)

    parts = spark.read.parquet(f"{folder}/manifest").select("name", "n_docs", "width", "base")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return parts.repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, schema)
