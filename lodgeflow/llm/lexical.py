"""Ranked lexical search: the best documents for each of a set of queries, by Block-Max MaxScore over shards.

Documents are indexed in shards of bounded size, which tasks build and search by themselves.  A shard keeps a list of
documents for each term of the queries, in compressed blocks with the highest term count and the shortest document of
each.  These bound the scores that a list or a block can add, so most blocks are never unpacked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored
from lodgeflow.llm.token_files import text_slices

#: Documents of a list that are packed together.
BLOCK = 128
#: Text of the documents of a shard.
SHARD_BYTES = 16 << 20
#: Queries that are searched for at a time; their terms are sent to all tasks.
QUERIES = 10_000
#: Documents without an id carry this number, which ranks them last among equals.
NO_ID = np.iinfo(np.int64).max
INDEX = ("doc_ids array<long>, lengths array<long>, n_docs long, n_terms long, terms array<int>, sizes array<int>, "
         "first_docs array<int>, top_counts array<int>, least_lengths array<long>, blocks array<binary>")


def _plain_bytes() -> np.ndarray:
    """What each byte of a text becomes: letters A-Z small ones, other ASCII but digits and letters a space."""
    table = np.full(256, ord(" "), np.uint8)
    kept = [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]
    table[kept] = kept
    table[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    return table


PLAIN = _plain_bytes()


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in a row, and the number of the text that each comes from.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in small letters; NULL has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(PLAIN[np.frombuffer(data or b"", np.uint8)])
    parts = pc.split_pattern(pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, plain], offset=texts.offset), " ")
    words, owner = parts.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]


def shard_index(doc_ids: pa.Array, texts: pa.Array, vocabulary: pa.Array) -> dict:
    """The index of some documents, with a list for each term of the vocabulary that they hold."""
    words, owner = terms_of(texts)
    lengths = np.bincount(owner, minlength=len(texts))
    term = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    held, counts = np.unique((term * len(texts) + owner)[term >= 0], return_counts=True)
    term, doc = np.divmod(held, max(len(texts), 1))
    starts = np.flatnonzero(np.diff(term, prepend=-1))
    sizes = np.diff(np.append(starts, len(term)))
    place = np.arange(len(term)) - np.repeat(starts, sizes)
    cuts = np.flatnonzero(place % BLOCK == 0)
    pack = zstandard.ZstdCompressor(level=1).compress
    rows = np.stack([doc, counts], axis=1).astype("<i4")
    return {"doc_ids": pc.fill_null(doc_ids, NO_ID).to_numpy(zero_copy_only=False), "lengths": lengths,
            "n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum()), "terms": term[starts], "sizes": sizes,
            "first_docs": doc[cuts], "top_counts": np.maximum.reduceat(counts, cuts) if len(cuts) else counts,
            "least_lengths": np.minimum.reduceat(lengths[doc], cuts) if len(cuts) else counts,
            "blocks": [pack(rows[a:b].tobytes()) for a, b in zip(cuts, np.append(cuts[1:], len(doc)))]}


def build_index(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Index ``docs`` for the terms of ``vocabulary`` and store the shards, one row each."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for part in (p for b in batches for p in text_slices(b, SHARD_BYTES)):
            shard = shard_index(part.column("doc_id"), part.column("text"), known)
            yield pa.RecordBatch.from_pydict({name: pa.array([value], kind) for (name, value), kind in zip(shard.items(), TYPES)})

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, INDEX), "lexical-index")


LONGS, INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
TYPES = [LONGS, LONGS, pa.int64(), pa.int64(), INTS, INTS, INTS, INTS, LONGS, pa.list_(pa.binary())]


class Shard:
    """A shard ready to be searched, with the score that each block can add at most."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_terms: int):
        self.doc_ids, self.blocks = np.array(row["doc_ids"], np.int64), row["blocks"]
        self.norms = 50 + 50 * np.array(row["lengths"], np.int64) * n_docs // max(n_terms, 1)
        terms, sizes = np.array(row["terms"], np.int64), np.array(row["sizes"], np.int64)
        n_blocks = -(-sizes // BLOCK)
        ends = np.cumsum(n_blocks)
        self.weights, self.first_docs = weights, np.array(row["first_docs"], np.int64)
        least = 50 + 50 * np.array(row["least_lengths"], np.int64) * n_docs // max(n_terms, 1)
        self.block_tops = scores(np.repeat(weights[terms], n_blocks), np.array(row["top_counts"], np.int64), least)
        tops = np.maximum.reduceat(self.block_tops, ends - n_blocks) if len(terms) else terms
        #: Per term: its first and last block, and the highest score in its list.
        self.lists = {t: (a, b, top) for t, a, b, top in zip(terms.tolist(), (ends - n_blocks).tolist(), ends.tolist(), tops.tolist())}
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, term: int, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and the scores that it adds to them."""
        if number not in self.unpacked:
            doc, count = np.frombuffer(zstandard.ZstdDecompressor().decompress(self.blocks[number]), "<i4").reshape(-1, 2).T.astype(np.int64)
            self.unpacked[number] = doc, scores(self.weights[term], count, self.norms[doc])
        return self.unpacked[number]

    def search(self, terms: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of ``least`` or more that may be among the ``k`` best, and their scores.

        Lists are read whole, the most valuable first, as long as a document that is only in the remaining ones could
        still get in.  Of the others, only blocks are unpacked that can lift a document found so far high enough.
        """
        lists = sorted(((self.lists[t][2], t) for t in terms if t in self.lists), reverse=True)
        rest = np.append(np.cumsum([top for top, _ in lists][::-1])[::-1], 0)
        total, at = np.zeros(len(self.doc_ids), np.int64), 0
        while at < len(lists) and rest[at] >= least:
            term = lists[at][1]
            for number in range(*self.lists[term][:2]):
                doc, score = self.block(term, number)
                total[doc] += score
            at += 1
            if len(total) > k:
                least = max(least, int(np.partition(total, -k)[-k]))
        found = np.flatnonzero((total > 0) & (total + rest[at] >= least))
        total = total[found]
        blocks = [self.lists[t][0] + np.searchsorted(self.first_docs[slice(*self.lists[t][:2])], found, "right") - 1 for _, t in lists[at:]]
        tops = [np.where(b >= self.lists[t][0], self.block_tops[b], 0) for b, (_, t) in zip(blocks, lists[at:])]
        bound = total + sum(tops)
        for block, top, (_, term) in zip(blocks, tops, lists[at:]):
            open_ = np.flatnonzero((bound >= least) & (top > 0))
            bound -= top
            for number in np.unique(block[open_]).tolist():
                doc, score = self.block(term, number)
                own = open_[block[open_] == number]
                place = np.minimum(np.searchsorted(doc, found[own]), len(doc) - 1)
                added = np.where(doc[place] == found[own], score[place], 0)
                total[own] += added
                bound[own] += added
        good = (total >= least) & (total > 0) & (bound >= least)
        return self.doc_ids[found[good]], total[good]


def scores(weight: np.ndarray, count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a document that holds it ``count`` times; ``norm`` is 100 for one of mean length."""
    return weight * (1_000_000_000 * count // (1000 * count + 20 * norm))


def _best(doc_ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_ids, -score))[:k]
    return doc_ids[order], score[order]


def ranked(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores for each query, fewer where fewer share a term with it.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.  Returns ``item_id, rank, doc_id,
    score``; equal scores rank by ``doc_id``, and documents without one last.  Each row of ``queries`` is a query of its
    own, also if its id repeats or is NULL; queries and documents without terms give no rows.
    """
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = queries.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    for some in batched(rows, QUERIES):
        empty = empty.unionByName(_ranked(docs, some, k))
    return empty


def _ranked(docs: DataFrame, queries: Iterable, k: int) -> DataFrame:
    words, owner = terms_of(pa.array([q.text for q in queries], pa.string()))
    coded = words.dictionary_encode()
    vocabulary, pairs = coded.dictionary.to_pylist(), np.unique(np.stack([owner, coded.indices.to_numpy()]), axis=1)
    asked = [pairs[1][slice(*np.searchsorted(pairs[0], [i, i + 1]))].tolist() for i in range(len(queries))]
    index = build_index(docs, vocabulary)
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes").alias("df")).toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[held["terms"].to_numpy()] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held["df"].to_numpy() + 1)))
    asked = [[t for t in terms if weights[t] > 0] for terms in asked]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        heaps = [(none, none)] * len(asked)
        for row in (b.slice(i, 1).to_pylist()[0] for b in batches for i in range(len(b))):
            shard = Shard(row, weights, n_docs, n_terms)
            for i, terms in enumerate(asked):
                ids, score = heaps[i]
                new_ids, new = shard.search(terms, k, int(score[-1]) if len(score) == k else 1)
                heaps[i] = _best(np.append(ids, new_ids), np.append(score, new), k)
        sizes = [len(ids) for ids, _ in heaps]
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(np.repeat(np.arange(len(asked)), sizes), pa.int32()),
            "doc_id": np.concatenate([ids for ids, _ in heaps] or [none]), "score": np.concatenate([s for _, s in heaps] or [none])})

    found = index.drop("n_docs", "n_terms").mapInArrow(search, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], "query int, item_id long")
    return best.join(F.broadcast(names), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
