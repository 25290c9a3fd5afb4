"""Byte-level BPE encoding and decoding, merged over all texts of a batch at once through an index of pairs."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space other than single spaces between words.
UNEVEN = re.compile(r"^ | $| \s|[^\S ] ")
BEFORE_WORD = re.compile(r"(?= \S)")
#: Texts are merged together up to this many characters; more at once save time and take more memory.
GROUP_CHARS = 3_000_000
#: Chunks of text whose ids a worker remembers before it starts afresh, and the longest of them.
KNOWN_CHUNKS, KNOWN_CHARS = 200_000, 40


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder of one vocabulary file in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        letters = _byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.tokens |= {i: content.encode() for content, i in self.added.items()}
        self.split_added = regex.compile("|".join(f"({regex.escape(t)})" for t in self.added)) if self.added else None
        self.byte_ids = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in merges], np.int64)
        self.products = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        if len(set(self.products.tolist())) < len(merges):
            raise ValueError("two merges make the same token, so their order depends on the text")
        keys = self.pairs[:, 0] << 32 | self.pairs[:, 1]
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Words with their leading space, numbers, punctuation and white space; special tokens stand alone."""
        if not any(t in text for t in self.added):
            return PIECES.findall(text)
        return [piece for part in self.split_added.split(text) if part
                for piece in ([part] if part in self.added else PIECES.findall(part))]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as 32-bit integers; none for NULL and empty texts.

        Distinct chunks of the texts are encoded once, and short ones remembered for further calls.
        """
        if len(self.known) > KNOWN_CHUNKS:
            self.known = {}
        known = self.known
        chunks = [_chunks(t) for t in texts]
        new = list({c for own in chunks for c in own if c not in known})
        pieces = [self.pieces(c) for c in new]
        ids, ends = self._encode_pieces(list(chain.from_iterable(pieces)))
        bounds = (np.concatenate([[0], ends])[np.cumsum([0, *map(len, pieces)])] * ids.itemsize).tolist()
        data = ids.tobytes()
        known.update((c, data[i:j]) for c, i, j in zip(new, bounds, bounds[1:]))
        encoded = [b"".join(map(known.__getitem__, own)) for own in chunks]
        for chunk in new:
            if len(chunk) > KNOWN_CHARS:
                del known[chunk]
        return encoded

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and where each piece ends.

        The bytes of all pieces stand in one array, each with links to its neighbours in the piece.  An index
        maps each mergeable pair to its positions.  The pair of the lowest rank is merged wherever it stands, and
        the pairs that this makes join the index.  As each merge makes a token of its own, they always rank higher.
        """
        special = {i: self.added[p] for i, p in enumerate(pieces) if p in self.added}
        raw = [b"\0" if i in special else p.encode() for i, p in enumerate(pieces)]
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        for i, token in special.items():
            symbols[ends[i] - 1] = token
        n = len(symbols)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends - 1] = -1
        before[ends[:-1]] = -1
        before[:1] = -1
        positions: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def add(at: np.ndarray) -> None:
            found = self._ranks(symbols[at], symbols[after[at]])
            at, found = at[found >= 0], found[found >= 0]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for rank, part in zip(found[np.concatenate([[0], cuts])].tolist(), np.split(at, cuts) if len(cuts) else [at]):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(ranks, rank)
                positions[rank].append(part)

        add(np.flatnonzero(after >= 0))
        while ranks:
            rank = heapq.heappop(ranks)
            parts = positions.pop(rank)
            at = np.unique(np.concatenate(parts))
            left, right = self.pairs[rank]
            at = at[(symbols[at] == left) & (after[at] >= 0)]
            at = at[symbols[after[at]] == right]
            if left == right:
                at = _every_other(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self.products[rank]
            symbols[gone] = -1
            after[at] = after[gone]
            inner = at[after[at] >= 0]
            before[after[inner]] = inner
            previous = before[at]
            add(np.concatenate([previous[previous >= 0], inner]))
        kept = symbols >= 0
        return symbols[kept], np.cumsum(kept)[ends - 1] if len(ends) else ends

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_order[at], -1)

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of equal symbols that overlap, as in ``aaaa``, the first, third and so on of each run."""
    if len(at) < 2:
        return at
    follows = np.concatenate([[False], after[at[:-1]] == at[1:]])
    places = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(follows, 0, places))
    return at[(places - run_start) % 2 == 0]


def _chunks(text: str | None) -> list[str]:
    """Cut a text before each space with a character behind it, where a piece always starts."""
    if not text:
        return []
    return BEFORE_WORD.split(text) if "\0" in text or UNEVEN.search(text) else text.replace(" ", "\0 ").split("\0")


@lru_cache(2)
def codec(path: str) -> Codec:
    return Codec(path)


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(texts: pa.Array, vocabulary: str | None) -> pa.Array:
    """Token ids of each text, merged in groups of `GROUP_CHARS`."""
    groups = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)) // GROUP_CHARS
    parts = [pa.array([], pa.list_(pa.int32()))]
    for start, stop in pairwise([0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]):
        found = codec(_vocabulary(vocabulary)).encode(texts[start:stop].to_pylist())
        bounds = np.cumsum([0, *map(len, found)]) // 4
        parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32))))
    return pa.concat_arrays(parts)


def _texts(arrays: pa.Array, vocabulary: str | None) -> pa.Array:
    own, values, bounds = codec(_vocabulary(vocabulary)), arrays.values.to_numpy(), arrays.offsets.to_pylist()
    return pa.array((own.decode(values[i:j].tolist()) if known else None
                     for i, j, known in zip(bounds, bounds[1:], arrays.is_valid().to_pylist())), pa.string())


def encode(text: Column, vocabulary: str | None = None) -> Column:
    """Token ids of each whole text as an array; empty for NULL.

    Marked as nondeterministic, so that Spark doesn't encode once more for each use of the column."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _ids(texts, vocabulary)

    return ids.asNondeterministic()(text)


def decode(ids: Column, vocabulary: str | None = None) -> Column:
    """Text of each array of token ids; NULL for NULL."""
    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        return _texts(arrays, vocabulary)

    return texts(ids)


def encode_and_decode(text: Column, vocabulary: str | None = None) -> Column:
    """A struct of the token ids of each text, as by `encode`, and the ``text`` that `decode` gives back for them.

    One Python worker does both, where the two columns apart would take two for each task.
    """
    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, _texts(ids, vocabulary)], ["ids", "text"])

    return both.asNondeterministic()(text)
