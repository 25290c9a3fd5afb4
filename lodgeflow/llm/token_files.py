"""Token files: one Zstandard frame per document, with a seek table and checksums at the end.

A file holds the frames of its documents' ids (little-endian unsigned 32-bit integers), a frame with the documents'
ids (``doc_id``, 64-bit), and a seek table in a skippable frame as the Zstandard seekable format lays down: per frame
its compressed size, its size and the low 32 bits of its XXH64.  Any Zstandard tool can unpack the file whole; a reader
of single documents reads the table and then only their frames.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored, work_folder

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
END_ID = 1
#: Words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000
#: A character that hardly occurs in texts, put between words that are encoded together.
BORDER = "\0"
#: Punctuation that is encoded apart from the word before it.
ENDINGS = ".,;:!?*%&#$"
#: Text that is encoded at a time.
SLICE_BYTES = 8 << 20


def write_frames(out, doc_ids: Iterable[int | None], documents: Iterable[bytes]) -> None:
    """Write a token file to a binary stream.  A NULL ``doc_id`` is stored as the smallest 64-bit integer."""
    packer, table = zstandard.ZstdCompressor(level=3), []

    def frame(data: bytes) -> None:
        packed = packer.compress(data)
        out.write(packed)
        table.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    for data in documents:
        frame(data)
    frame(np.array([np.iinfo(np.int64).min if i is None else i for i in doc_ids], "<i8").tobytes())
    footer = struct.pack("<IBI", len(table), CHECKSUMS, SEEKABLE)
    out.write(struct.pack("<II", SKIPPABLE, 12 * len(table) + len(footer)) + b"".join(table) + footer)


class TokenFile:
    """Random access to the documents of a token file in a seekable binary stream."""

    def __init__(self, stream, size: int):
        self.stream = stream
        stream.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("not a token file, or cut off")
        stream.seek(size - 9 - 12 * count)
        self.table = np.frombuffer(stream.read(12 * count), "<u4").reshape(-1, 3)
        self.offsets = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        self.doc_ids = np.frombuffer(self._frame(count - 1), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.table[:-1, 1] // 4, dtype=np.int64)])

    def _frame(self, number: int) -> bytes:
        self.stream.seek(int(self.offsets[number]))
        packed, size, check = map(int, self.table[number])
        data = zstandard.ZstdDecompressor().decompress(self.stream.read(packed), max_output_size=size) if size else b""
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {number} is damaged")
        return data

    def tokens(self, number: int) -> np.ndarray:
        """Ids of the document at this place in the file; no other frame is read."""
        return np.frombuffer(self._frame(number), "<u4")


def _parts(word: str) -> tuple[str, str]:
    """A word without the punctuation at its end, and that punctuation; ASCII words in small letters.

    Other letters may leave a combining mark in small letters, which belongs to the punctuation, so they aren't parted."""
    if word.isascii() and "|" not in word:
        word = word.lower()
    stem = word.rstrip(ENDINGS)
    return (stem, word[len(stem):]) if stem[-1:].isascii() and stem[-1:].isalnum() else (word, "")


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case, drops white space and parts words from punctuation, so that
    these can be encoded and remembered one by one."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.border = self._ids(BORDER)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        parts = list(map(_parts, words))
        self._learn_parts(list(set(chain.from_iterable(parts)).difference(self.known)))
        self.known.update((w, self.known[stem] + self.known[ending]) for w, (stem, ending) in zip(words, parts))

    def _learn_parts(self, words: list[str]) -> None:
        """Encode parts of words, many in one text with a border between them; those that hold the border go alone."""
        for start in range(0, len(words), 500):
            some = words[start:start + 500]
            ids = self._ids(f" {BORDER} ".join(some))
            borders = np.flatnonzero(ids == self.border[0])
            if len(self.border) == 1 and len(borders) == len(some) - 1:
                data, ends = ids.tobytes(), [*(4 * borders).tolist(), 4 * len(ids)]
                self.known.update(zip(some, (data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends))))
            else:
                self.known.update((w, self._ids(w).tobytes()) for w in some)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian ids of each text; none for NULL and empty texts."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        self._learn([w for w in words if w not in self.known])
        found = list(map(self.known.__getitem__, words))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends = np.cumsum(sizes[codes])
        shifts = (np.cumsum(sizes) - sizes)[codes] - ends + sizes[codes]
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shifts, sizes[codes]) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        return [ids[a:b].tobytes() for a, b in pairwise(bounds.tolist())]


def text_slices(batch: pa.RecordBatch, size_limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no part has more than ``size_limit`` bytes of text, unless it is a single one."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total + size > size_limit and row > start:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if len(batch) > start:
        yield batch.slice(start)


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` and write token files to ``folder`` in ascending ``doc_id`` order, NULL first.

    ``folder`` must be one that all executors see.  ``tokenizer`` is the path of a tokenizers file that ignores case,
    drops white space and parts words from punctuation; ``end_id`` closes each document, also NULL and empty ones.
    Returns the list of files, one row each with ``part, path, n_docs, n_tokens``; order them by ``part``.  A repeated
    task writes a file of its own, and only files of tasks that ended well are in the list.
    """
    ending = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        path = f"{folder}/{uuid.uuid4().hex}.tokens.zst"
        store, place = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(place), recursive=True)
        doc_ids, tokens = [], 0

        def documents() -> Iterator[bytes]:
            nonlocal tokens
            for part in chain.from_iterable(map(text_slices, batches)):
                doc_ids.extend(part.column("doc_id").to_pylist())
                for data in known.encode(part.column("text")):
                    tokens += len(data) // 4 + 1
                    yield data + ending

        with store.open_output_stream(place, compression=None) as out:
            write_frames(out, doc_ids, documents())
        if doc_ids:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                                              "n_docs": [len(doc_ids)], "n_tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long")
    return stored(files, "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("part", "path", "first")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, path, first in (row for b in batches for row in b.itertuples(index=False)):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as stream:
                file = TokenFile(stream, stream.size())
                lowest = np.iinfo(np.int64).min
                rows = [(None if i == lowest else str(i), first + s, len(ids), zlib.crc32(ids.tobytes()))
                        for i, s, ids in zip(file.doc_ids.tolist(), file.starts.tolist(), map(file.tokens, range(len(file.doc_ids))))]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    # With a number given, adaptive execution doesn't merge the tasks, which have little to read but much to do.
    spread = placed.repartitionByRange(max(1, files.count()), "part")
    return spread.mapInPandas(read, "doc_id string, start long, n_tokens long, ids_crc32 long").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to new token files in the checkpoint folder, and read them back."""
    return read_token_files(write_token_files(docs, work_folder(docs.sparkSession, "tokens"), tokenizer))
