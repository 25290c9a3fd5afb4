"""Packing token sequences of a fixed size with hardly any gap, by exact complements of length sums.

How pieces fit together depends on their lengths alone, of which there are no more than a sequence has tokens.  So a
plan is made from the number of pieces of each length, whatever the size of the corpus, and each piece then finds its
place in the plan by its number among those of its length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored
from lodgeflow.llm.token_files import END_ID, encoder, text_slices

SIZE = 4096


def token_pieces(docs: DataFrame, size: int = SIZE, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` and cut documents with more than ``size`` tokens into pieces of that size; the last may be shorter.

    ``tokenizer`` is as in `token_files.write_token_files`; ``end_id`` closes each document, also NULL and empty ones.
    Returns the stored table ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit integers) with ``part``
    and ``number``, which counts the pieces of equal length in a part.
    """
    ending = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
        part, numbers = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for some in chain.from_iterable(map(text_slices, batches)):
            rows = []
            for doc_id, data in zip(some.column("doc_id").to_pylist(), encode(some.column("text"))):
                data += ending
                for piece, at in enumerate(range(0, len(data), 4 * size)):
                    ids = data[at:at + 4 * size]
                    length = len(ids) // 4
                    rows.append((doc_id, piece, at // 4, length, ids, part, int(numbers[length])))
                    numbers[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary, part int, number long"), "token-pieces")


NAMES = ["doc_id", "piece", "start", "length", "ids", "part", "number"]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]


class Stock:
    """How many pieces of each length are left, with an index of the lengths that make up a sum.

    The index is a number whose bit ``n`` tells whether there are pieces of length ``n``, and its mirror image; shifted
    against each other, they show all pairs with a given sum at once.
    """

    def __init__(self, counts: np.ndarray):
        self.size, self.counts = len(counts) - 1, counts.tolist()
        self.has = sum(1 << n for n, c in enumerate(self.counts) if c)
        self.mirror = sum(1 << self.size - n for n, c in enumerate(self.counts) if c)

    def take(self, length: int, count: int = 1) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            self.has ^= 1 << length
            self.mirror ^= 1 << self.size - length

    def longest(self, limit: int) -> int:
        """The greatest length up to the limit; 0 if there is none."""
        return (self.has & ((2 << limit) - 1)).bit_length() - 1 if self.has & ((2 << limit) - 1) else 0

    def pair(self, total: int, limit: int | None = None) -> tuple[int, ...]:
        """Two lengths with this sum, as unequal as possible, the greater up to the limit."""
        both = self.has & (self.mirror >> self.size - total)
        if total % 2 == 0 and self.counts[total // 2] == 1:
            both &= ~(1 << total // 2)
        if limit is not None:
            both &= (2 << limit) - 1
        greater = both.bit_length() - 1
        return (greater, total - greater) if both and 2 * greater >= total else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths that fill a gap exactly; none if there are no such pieces."""
        if self.counts[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = self.longest(gap)
        while 3 * first >= gap and first:
            # The first is the greatest of the three; a length that is used twice or thrice needs as many pieces.
            found = self.pair(gap - first, first) if gap > first else ()
            if found and all(self.counts[n] >= c for n, c in Counter((first, *found)).items()):
                return (first, *found)
            first = self.longest(first - 1)
        return ()


def plan(counts: np.ndarray) -> np.ndarray:
    """Which pieces go together, from the number of pieces of each length; ``counts[n]`` is that of length ``n``.

    A sequence starts with the longest piece left.  As soon as one, two or three pieces fill its gap exactly, they do;
    until then, the longest that fits is added.  The same mixture is used as often as there are pieces for it.  Each row
    of the result places ``per`` pieces of a length in each of some sequences: ``length``, number of the first piece,
    ``per``, first sequence, and offset of the first piece.
    """
    stock, used, rows, sequence = Stock(counts), Counter(), [], 0
    while stock.has:
        gap, mixture = stock.size, Counter()
        while gap and (length := stock.longest(gap)):
            for n in (mixture and stock.exact(gap)) or (length,):
                stock.take(n)
                mixture[n] += 1
                gap -= n
        more = min(stock.counts[n] // c for n, c in mixture.items())
        offset = 0
        for n, c in mixture.items():
            if more:
                stock.take(n, more * c)
            rows.append((n, used[n], c, sequence, offset))
            used[n] += (1 + more) * c
            offset += n * c
        sequence += 1 + more
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of `token_pieces`, in as few sequences as the plan finds.

    The number of a piece among all of its length is its number in its part plus the pieces of that length in earlier
    parts.  Only counts by part and length are sorted, so a length that most pieces have is no burden.
    """
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    rows = plan(counts)
    starts = {n: tuple(np.searchsorted(rows[:, 0], [n, n + 1])) for n in np.unique(rows[:, 0]).tolist()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.zeros(len(length), np.int64)
        for n, own in length.groupby(length).groups.items():
            a, b = starts[n]
            at = length.index.get_indexer(own)
            row[at] = a + np.searchsorted(rows[a:b, 1], number.to_numpy()[at], "right") - 1
        _, first, per, sequence, offset = rows[row].T
        nth, within = np.divmod(number.to_numpy() - first, per)
        return pd.DataFrame({"sequence_id": sequence + nth, "offset": offset + within * length.to_numpy()})

    return pieces.join(firsts, ["length", "part"]).withColumn("place", place("length", F.col("number") + F.col("first"))).select(
        "doc_id", "piece", "start", "length", "ids", "place.*")
