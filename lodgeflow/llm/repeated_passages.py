"""Remove passages that earlier documents hold already, through a compacted de Bruijn graph of words.

Runs of 13 words are the edges of the graph.  Edges that follow each other in a text and share their rarest part, the
5-word sequence with the lowest hash, are compacted to one path.  Equal edges always lie in paths with the same such
anchor, wherever they occur.  So only paths whose anchor occurs in several documents matter; equal paths are settled as
a whole, and edges are compared one by one only where paths with one anchor differ, which is where the graph branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored

EDGE_WORDS = 13
ANCHOR_WORDS = 5
#: Paths in monotonous text are cut after this many edges.
PATH_EDGES = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Size of the table of anchors that occur in several documents, which spares others the way to the join.  Anchors
#: that meet in one place only make it less selective.
PLACES = 1 << 25


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` values."""
    out = np.zeros(len(values) - length + 1, np.uint64)
    for i in range(length):
        out = (out + values[i:i + len(out)]) * MIX
    return out ^ out >> np.uint64(29)


def paths(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compacted paths of all texts: text number, first word, anchor, and where their edges start in the last array,
    which has the hashes of all edges (and one more start, the end of the last path)."""
    words = [(t or "").encode().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(_WordHashes().__getitem__, chain.from_iterable(words)), np.uint64, sizes.sum())
    none = np.zeros(0, np.int64)
    if len(hashes) < EDGE_WORDS:
        return none, none, none.astype(np.uint64), np.zeros(1, np.int64), none.astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    edges, anchors = _rolling(hashes, EDGE_WORDS), _rolling(hashes, ANCHOR_WORDS)
    lowest, width = anchors, 1
    span = EDGE_WORDS - ANCHOR_WORDS + 1
    while width < span:
        step = min(width, span - width)
        lowest, width = np.minimum(lowest[:len(lowest) - step], lowest[step:]), width + step
    at = np.flatnonzero(owner[:len(edges)] == owner[EDGE_WORDS - 1:])
    if not len(at):
        return none, none, none.astype(np.uint64), np.zeros(1, np.int64), none.astype(np.uint64)
    new = np.concatenate([[True], (lowest[at[1:]] != lowest[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])])
    place = np.arange(len(at))
    first = np.maximum.accumulate(np.where(new, place, 0))
    starts = np.flatnonzero((place - first) % PATH_EDGES == 0)
    text = owner[at[starts]]
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return text, at[starts] - offsets[text], lowest[at[starts]], np.append(starts, len(at)), edges[at]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple]]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            yield part, paths(part.column("text").to_pylist())


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """Anchors that occur in at least two documents."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (text, _, anchor, _, _) in _slices(batches):
            yield pa.RecordBatch.from_arrays([_signed(anchor), part.column("doc_id").take(pa.array(text))], ["anchor", "doc_id"])

    found = docs.select("doc_id", "text").mapInArrow(anchors, "anchor long, doc_id long")
    return found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")


def _anchor_table(anchors: DataFrame) -> np.ndarray:
    """A bit for each place that an anchor's hash leads to; 4 MB at any number of anchors."""
    place = F.pmod("anchor", F.lit(PLACES))
    cells = anchors.groupBy((place / 32).cast("int").alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(PLACES // 32, np.uint32)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return table


def _paths_at(docs: DataFrame, anchors: DataFrame, with_edges: bool) -> DataFrame:
    """Paths of all documents with one of these anchors, and possibly a few others, with the hashes of their edges if
    asked for."""
    table = docs.sparkSession.sparkContext.broadcast(_anchor_table(anchors))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (text, start, anchor, bounds, edges) in _slices(batches):
            place = anchor.view(np.int64) % PLACES
            kept = np.flatnonzero(table.value[place // 32] >> (place % 32).astype(np.uint32) & np.uint32(1))
            sizes = np.diff(bounds)[kept]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            own = edges[np.repeat(bounds[kept] - ends[:-1], sizes) + np.arange(ends[-1])]
            mixed = (own + np.arange(len(own), dtype=np.uint64) - np.repeat(ends[:-1], sizes).astype(np.uint64)) * MIX
            path = np.add.reduceat(mixed ^ mixed >> np.uint64(31), ends[:-1]) if len(kept) else own
            rows = pa.array(text[kept])
            last = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(own)) if with_edges else pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(rows), part.column("text_id").take(rows), pa.array(start[kept], pa.int32()),
                 _signed(anchor[kept]), _signed(path), last], ["doc_id", "text_id", "start", "anchor", "path", "edges"])

    return docs.mapInArrow(find, "doc_id long, text_id long, start int, anchor long, path long, edges "
                           + ("array<long>" if with_edges else "int"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Runs of edges that a document with a smaller ``doc_id`` holds too.

    Returns ``doc_id, text_id`` (a hash that tells rows with one ``doc_id`` apart), ``start`` (first word) and
    ``edges``: the words ``start`` to ``start + edges + 11`` are repeated.
    """
    known = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    found = stored(_paths_at(known, _shared_anchors(known), False), "paths")
    firsts = stored(found.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_doc")), "first-paths")
    whole = found.join(firsts, ["anchor", "path"]).where("doc_id > first_doc").select("doc_id", "text_id", "start", "edges")
    branching = stored(firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "branches")
    single = (_paths_at(known, branching, True).join(firsts.join(branching, "anchor"), ["anchor", "path"]).where("doc_id = first_doc")
              .select("doc_id", "text_id", "start", F.posexplode("edges").alias("place", "edge")))
    single = stored(single, "branching-edges")
    sources = single.groupBy("edge").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    parts = single.join(sources, "edge").where("doc_id > low").select(
        "doc_id", "text_id", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("edges"))
    return whole.unionByName(parts)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the words that lie in a run of 13 words which also starts in a document with a smaller id.

    Words are runs of anything but ASCII white space, and runs are judged on the texts as given.  Replaces ``text``
    by the words left, joined by single spaces, and adds ``n_words`` and ``n_removed``.  A NULL text gives an empty
    one.  Rows without a ``doc_id`` neither lose words nor make others lose them, nor do rows with equal ``doc_id``
    among each other.
    """
    spans = repeated_spans(docs).groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("start", "edges")).alias("_spans"))
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    packed = docs.select(F.struct(*own).alias("doc"), "doc_id", F.xxhash64("text").alias("text_id"))
    joined = packed.join(spans, ["doc_id", "text_id"], "left")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series, edges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, count in zip(texts, starts, edges):
            words = (text or "").encode().split()
            steps = np.zeros(len(words) + 1, np.int64)
            if first is not None:
                np.add.at(steps, first, 1)
                np.add.at(steps, first + count + EDGE_WORDS - 1, -1)
            keep = np.cumsum(steps[:-1]) == 0
            left = [w for w, k in zip(words, keep) if k] if first is not None else words
            rows.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    result = joined.withColumn("_cut", cut.asNondeterministic()("doc.text", F.col("_spans.start"), F.col("_spans.edges")))
    return result.select(*[F.col("_cut.text").alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in own], "_cut.n_words", "_cut.n_removed")
