"""Compression of vectors to short codes: each of several equal parts is replaced by the nearest entry of a codebook.

Codebooks are fitted to all vectors in rounds.  Between rounds each part keeps its closest entries in order, with lower
bounds of their distances and one bound for all others, and the bounds shrink by what the entries move.  A part whose
own entry lies below all bounds stays where it is; the others compare whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Entries besides its own that a part keeps bounds of at first, and at least.
CLOSE, LEAST_CLOSE = 4, 2
#: Bounds are compared with this much room for rounding; what lies closer together is compared in whole numbers.
ROOM = 1e-3
ROWS = 20_000


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of whole-number vectors to entries, which have one more axis."""
    return ((x[:, None, :] - entries) ** 2).sum(2)


@dataclass
class Bounds:
    """For a part of many vectors: the own entry, the next closest ones with lower bounds of their distances, nearest
    first, and a lower bound for all others."""

    own: np.ndarray
    close: np.ndarray
    lower: np.ndarray
    outer: np.ndarray

    @classmethod
    def measured(cls, x: np.ndarray, book: np.ndarray, width: int) -> Bounds:
        squares = distances(x, book[None])
        order = np.argsort(squares, axis=1, kind="stable")  # equal distances rank by index
        near = np.sqrt(np.take_along_axis(squares, order, 1))
        outer = near[:, width + 1] if len(book) > width + 1 else np.full(len(x), np.inf)
        return cls(order[:, 0], order[:, 1:width + 1], near[:, 1:width + 1], outer)

    def moved(self, x: np.ndarray, old: np.ndarray, book: np.ndarray, width: int) -> tuple[Bounds, int]:
        """Bounds after the entries moved from ``old`` to ``book``, keeping ``width`` close ones at most.

        Also returns how many close entries a part had to look at."""
        steps = np.sqrt(((book - old) ** 2).sum(1))
        outer = self.outer - steps.max(initial=0)
        lower = self.lower - steps[self.close]
        if lower.shape[1] > width:
            outer = np.minimum(outer, lower[:, width:].min(1))
            lower = lower[:, :width]
        new = Bounds(self.own.copy(), self.close[:, :lower.shape[1]].copy(), lower, outer)
        upper = np.sqrt(((x - book[self.own]) ** 2).sum(1)) + ROOM
        looked = (new.lower <= upper[:, None]).sum(1)
        far = upper >= outer
        some = np.flatnonzero((looked > 0) & ~far)
        if len(some):  # the nearest is the own entry or a close one
            known = np.sort(np.concatenate([new.own[some, None], new.close[some]], axis=1), axis=1)
            squares = distances(x[some], book[known])
            order = np.argsort(squares, axis=1, kind="stable")
            known, near = np.take_along_axis(known, order, 1), np.sqrt(np.take_along_axis(squares, order, 1))
            new.own[some], new.close[some], new.lower[some] = known[:, 0], known[:, 1:], near[:, 1:]
        if far.any():
            every = Bounds.measured(x[far], book, new.close.shape[1])
            new.own[far], new.close[far], new.lower[far], new.outer[far] = every.own, every.close, every.lower, every.outer
        return new, int(looked.max(initial=0))


STATE = "x array<long>, own array<int>, close array<int>, lower array<double>, outer array<double>"
OWN = ["x", "own", "close", "lower", "outer"]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), -1)
    bounds = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.ravel(), kind))


def _assigned(state: DataFrame, old: np.ndarray | None, books: np.ndarray, width: int) -> DataFrame:
    """The state of all vectors under new codebooks; without old ones all distances are measured."""
    parts, entries, _ = books.shape
    width = min(width, entries - 1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            x = _matrix(batch.column("x")).reshape(len(batch), parts, -1)
            if old is None:
                new, looked = [Bounds.measured(x[:, p], books[p], width) for p in range(parts)], np.zeros(len(batch))
            else:
                own, outer = _matrix(batch.column("own")), _matrix(batch.column("outer"))
                close, lower = (_matrix(batch.column(c)).reshape(len(batch), parts, -1) for c in ("close", "lower"))
                found = [Bounds(own[:, p], close[:, p], lower[:, p], outer[:, p]).moved(x[:, p], old[p], books[p], width) for p in range(parts)]
                new, looked = [b for b, _ in found], np.full(len(batch), max(n for _, n in found))
            error = sum(((x[:, p] - books[p][b.own]) ** 2).sum(1) for p, b in enumerate(new))
            columns = [_lists(np.stack([getattr(b, name) for b in new], 1), kind) for name, kind in
                       zip(OWN[1:], (pa.int32(), pa.int32(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("x"), *columns, pa.array(error, pa.int64()),
                 pa.array(looked, pa.int32())], ["vec_id", "label", *OWN, "error", "looked"])

    label = state.schema["label"].dataType.simpleString()
    return stored(state.mapInArrow(assign, f"vec_id long, label {label}, {STATE}, error long, looked int"), "vector-codes")


def _updated(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay.

    Tasks add up their vectors, so that a few rows per task are shuffled."""
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, size + 1), np.int64)
        for batch in batches:
            x, own = _matrix(batch.column("x")).reshape(len(batch), parts, size), _matrix(batch.column("own"))
            for p in range(parts):
                order = np.argsort(own[:, p], kind="stable")
                used, starts = np.unique(own[order, p], return_index=True)
                if len(used):
                    sums[p * entries + used, :size] += np.add.reduceat(x[order, p], starts)
                    sums[p * entries + used, size] += np.diff(np.append(starts, len(order)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size), pa.int32()), pa.array(sums.ravel())], ["place", "total"])

    totals = state.select("x", "own").mapInArrow(add, "place int, total long").groupBy("place").agg(F.sum("total")).toArrow()
    sums = np.zeros(parts * entries * (size + 1), np.int64)
    sums[totals[0].to_numpy()] = totals[1].to_numpy()
    sums = sums.reshape(parts, entries, size + 1)
    return np.where(sums[..., size:] > 0, sums[..., :size] // np.maximum(sums[..., size:], 1), books)


def coded_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all ``vectors`` and code each by them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors that are NULL or empty or hold NULL or non-finite
    components are left out, and so are those that have another length than that with the smallest id, or one that the
    parts don't divide.  The parts of the ``entries`` smallest ids are the first codebooks; fewer rows give fewer entries.
    Components may have up to 2^17 in size, so that squares stay whole numbers of 64 bits.

    Returns ``vec_id, label, codes`` (one index per part) and ``error``, the squared distance to the coded vector in
    units of 1 / ``SCALE``, and the codebooks by part, entry and component.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = vectors.where(sound & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), "label", F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("long")).alias("x"))
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "x").select("x").limit(entries).collect()
    size = len(first[0].x) if first else 0
    if not first or size % parts:
        return whole.limit(0).select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    whole = whole.where(F.size("x") == size)
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "x").select("x").limit(entries).collect()
    books = np.array([r.x for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width, old, state = CLOSE, None, whole
    for _ in range(rounds):
        state = _assigned(state, old, books, width)
        if old is not None:
            width = min(width, max(LEAST_CLOSE, state.agg(F.max("looked")).first()[0]))
        old, books = books, _updated(state, books)
    state = _assigned(state, old, books, width)
    return state.select("vec_id", "label", F.col("own").alias("codes"), "error"), books
