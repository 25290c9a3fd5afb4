"""Language identification with interpolated Kneser-Ney models of characters, one per language."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
#: About this many documents per language are learned from, chosen by a hash; a quarter of them set the limits.
SAMPLE_DOCS = 600
#: Documents with a higher cross-entropy than this share of their language's are rejected.
ACCEPTED_SHARE = 0.995
UNKNOWN = "und"
#: Texts are looked up together up to about this many characters, which bounds the memory that this takes.
GROUP_CHARS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _sequences(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For each character of the words, and the space behind each word: hashes of the 1 to ``ORDER`` characters up to
    it, hashes of the 0 to ``ORDER - 1`` before it, and where each word ends.  Marks stand before the start of a word.
    """
    marks = "\2" * (ORDER - 1)
    padded = np.frombuffer((marks + (" " + marks).join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    sizes = np.diff(np.concatenate([[0], ends]))
    at = np.arange(ends[-1]) + np.repeat(np.arange(1, len(words) + 1) * len(marks), sizes)
    contexts = [np.zeros(len(at), np.uint64)]
    for back in range(1, ORDER):
        contexts.append((contexts[-1] + padded[at - back]) * MIX)
    return [(c ^ padded[at]) * MIX for c in contexts], contexts, ends


@dataclass
class Model:
    """Per order, sorted hashes of character sequences with their discounted shares, and of contexts with the weight
    that they leave to the next lower order."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    characters: int

    @classmethod
    def fit(cls, words: list[str], counts: np.ndarray) -> Model:
        hashes, before, ends = _sequences(words)
        weights = np.repeat(counts, np.diff(np.concatenate([[0], ends]))).astype(float)
        grams, contexts = [], []
        for n, (gram, context) in enumerate(zip(hashes, before), 1):
            if n == ORDER:
                keys, first, inverse = np.unique(gram, return_index=True, return_inverse=True)
                count = np.bincount(inverse, weights)
            else:  # below the top order, a sequence counts once for each character that precedes it
                _, distinct = np.unique(hashes[n], return_index=True)
                keys, first, inverse = np.unique(gram[distinct], return_index=True, return_inverse=True)
                first, count = distinct[first], np.bincount(inverse).astype(float)
            parents, parent = np.unique(context[first], return_inverse=True)
            total = np.bincount(parent, count)
            grams.append((keys, (count - DISCOUNT) / total[parent]))
            contexts.append((parents, DISCOUNT * np.bincount(parent) / total))
        return cls(grams, contexts, len(grams[0][0]) + 1)

    def probabilities(self, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        share = np.full(len(grams[0]), 1 / self.characters)
        for gram, context, table, weights in zip(grams, contexts, self.grams, self.contexts):
            share = _lookup(table, gram, 0.0) + _lookup(weights, context, 1.0) * share
        return share


def _lookup(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], default)


def cross_entropies(models: list[Model], texts: Iterable[str | None]) -> np.ndarray:
    """Bits per character of each text under each model; 0 for texts without words.

    Each distinct word of the texts is looked up once, and so is each distinct sequence of characters."""
    index: dict[str, int] = {}
    coded = [[index.setdefault(w, len(index)) for w in (t or "").lower().split()] for t in texts]
    bits = np.zeros((len(coded), len(models)))
    if not index:
        return bits
    words = list(index)
    grams, contexts, ends = _sequences(words)
    _, first, inverse = np.unique(grams[-1], return_index=True, return_inverse=True)
    starts = np.concatenate([[0], ends[:-1]])
    per_word = np.stack([np.add.reduceat(-np.log2(m.probabilities([g[first] for g in grams], [c[first] for c in contexts]))[inverse], starts)
                         for m in models], axis=1)
    sizes = ends - starts
    for row, codes in enumerate(coded):
        if codes:
            bits[row] = per_word[codes].sum(0) / sizes[codes].sum()
    return bits


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], list[Model]]:
    """Learn one model per value of ``lang`` from about ``sample_docs`` whole documents each.

    Only counts of distinct words leave the executors, so their number is bounded by the sample.  Rows without
    ``lang`` or text are left out.
    """
    known = docs.where("lang is not null and text is not null")
    words = (sampled(known, sample_docs).where("xxhash64(text) % 4 != 0")
             .select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word != ''")
             .groupBy("lang", "word").count().toArrow().to_pandas().sort_values(["lang", "word"]))
    groups = [(lang, Model.fit(g["word"].tolist(), g["count"].to_numpy())) for lang, g in words.groupby("lang")]
    return [g[0] for g in groups], [g[1] for g in groups]


def sampled(known: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """About ``sample_docs`` documents per language, chosen by a hash.  One number per language is collected."""
    shares = known.groupBy("lang").agg((F.lit(float(sample_docs)) / F.count("*")).alias("share")).collect()
    if not shares:
        return known.limit(0)
    share = F.create_map(*[F.lit(x) for row in shares for x in row])[F.col("lang")]
    return known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000)


def predicted(docs: DataFrame, languages: list[str], models: list[Model]) -> DataFrame:
    """Add ``language``, a struct of ``lang``, ``score`` and ``cross_entropy``.

    The language is that with the lowest cross-entropy per character, and ``score`` its posterior share over a stretch
    of 20 characters.  NULL texts and texts without a letter are ``und`` with score 0, as is all if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast((languages, models))

    @F.pandas_udf("lang string, score double, cross_entropy double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, fitted = shared.value
        letters = np.fromiter((t is not None and any(map(str.isalpha, t)) for t in texts), bool, len(texts))
        if not names:
            letters[:] = False
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "cross_entropy": 0.0})
        group = texts.str.len().fillna(0).cumsum() // GROUP_CHARS
        bits = np.concatenate([cross_entropies(fitted, some) for _, some in texts.groupby(group, sort=False)] or [np.zeros((0, len(names)))])
        best = bits.argmin(1)
        lowest = bits.min(1)
        share = 1 / np.exp2(-20 * (bits - lowest[:, None])).sum(1)
        return pd.DataFrame({"lang": np.where(letters, np.array(names, object)[best], UNKNOWN),
                             "score": np.where(letters, share, 0.0), "cross_entropy": np.where(letters, lowest, 0.0)})

    return docs.withColumn("language", predict.asNondeterministic()("text"))


def identified(docs: DataFrame, learn_from: Column, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Learn from the labelled documents where ``learn_from`` holds, and predict the language of all.

    Adds ``language`` as `predicted` does, with ``accepted``: false where the text fits its language worse than nearly
    all documents of it that were kept apart for this, and for ``und``.
    """
    known = docs.where(learn_from).where("lang is not null and text is not null")
    languages, models = train(known, sample_docs)
    apart = predicted(sampled(known, sample_docs).where("xxhash64(text) % 4 = 0"), languages, models)
    limits = {r["lang"]: r["top"] for r in apart.where("language.lang = lang").groupBy("lang").agg(
        F.percentile_approx("language.cross_entropy", ACCEPTED_SHARE).alias("top")).collect()}
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("language.lang")] if limits else F.lit(0.0)
    return predicted(docs, languages, models).withColumn("language", F.struct(
        "language.*", F.coalesce((F.col("language.cross_entropy") <= limit) & (F.col("language.lang") != UNKNOWN), F.lit(False)).alias("accepted")))
