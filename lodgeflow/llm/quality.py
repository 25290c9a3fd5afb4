"""Document quality by weak supervision: rules vote or abstain, and a label model weighs their votes."""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Very frequent short words of English, German, French and Spanish prose.
COMMON_WORDS = frozenset(
    "the of and to in is that for it was on with as der die und das den von zu mit ist im nicht ein "
    "de la le les et des en un une que el los las por con para del una se".encode().split())

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_capitals long, n_common long, n_stuttered long")


def measures(text: str | None) -> tuple:
    """The figures that the rules judge, in the order of ``MEASURES``; all 0 for NULL or empty texts."""
    text = text or ""
    words = text.encode().split()
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if line in lines:
            repeated += bool(line.strip(SPACES))
        lines.add(line)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated,
            _repeated_words(words), sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            sum(w in COMMON_WORDS for w in words), sum(map(eq, words, words[1:])))


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW_WORDS`` words which the text holds at least twice."""
    count = len(words) - WINDOW_WORDS + 1
    if count < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for i in range(WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + count]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(steps) > 0).sum())


def _measured(text: Column) -> Column:
    """Column form of `measures`, marked as nondeterministic so that it runs once for all its uses."""
    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measures(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])

    return measure.asNondeterministic()(text)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes(m: Column) -> list[Column]:
    """One vote per rule: 1 for good text, -1 for bad text, 0 to abstain."""
    words = F.greatest(m["n_words"], F.lit(1))
    chars = F.greatest(m["word_chars"], F.lit(1))
    return [
        _vote(m["n_words"] < 30, m["n_words"] >= 100),
        _vote(m["n_repeat_words"] > 0.15 * words, m["n_repeat_words"] == 0),
        _vote(m["n_symbols"] > 0.1 * words, m["n_symbols"] < 0.02 * words),
        _vote(m["n_dup_lines"] >= 3, (m["n_dup_lines"] == 0) & (m["n_words"] >= 100)),
        _vote((chars < 3 * words) | (chars > 11 * words), chars.between(4 * words, 8 * words)),
        _vote(m["n_capitals"] > 0.25 * chars, m["n_capitals"] < 0.08 * chars),
        _vote(m["n_common"] < 0.03 * words, m["n_common"] > 0.1 * words),
        _vote(m["n_stuttered"] > 0.1 * words, m["n_stuttered"] < 0.02 * words),
    ]


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that texts with each vote pattern are good, by expectation-maximisation.

    Rules are taken as independent given the quality.  For each quality the model holds how often a rule
    votes good, bad or abstains; one pseudo-count per outcome keeps these above zero.  The first guess is the
    share of good votes, which also fixes which of the two classes is the good one.
    """
    cast = np.abs(patterns).sum(1)
    good = np.where(cast > 0, (patterns.sum(1) / np.maximum(cast, 1) + 1) / 2, 0.5)
    outcomes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = share * counts
            seen = np.einsum("p,pro->ro", weight, outcomes) + 1
            logs.append(np.log(weight.sum() + 1) + np.einsum("pro,ro->p", outcomes, np.log(seen / seen.sum(1, keepdims=True))))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


def judged(docs: DataFrame) -> DataFrame:
    """Add ``quality``, a struct of the measures, ``base_failed``, ``probability`` and ``kept``, to every document.

    Texts with fewer than 20 words, or with over 30% of their words in repeated passages, fail outright; NULL
    and empty texts do too.  The others stay if the label model finds them more likely good than bad.  The model
    is fitted to all documents through the counts of vote patterns, of which eight rules allow 3**8 at most.
    Repeated rows are judged alike, and other columns stay as they are, whatever their names.
    """
    clear = docs.drop("quality")
    measured = clear.select(F.struct("*").alias("doc"), _measured(F.col("text")).alias("quality"))
    voted = measured.withColumn("_votes", F.array(*votes(F.col("quality"))))
    found = voted.groupBy("_votes").agg(F.count("*").alias("n")).orderBy("_votes").collect()
    good = fit_label_model(np.array([r["_votes"] for r in found]), np.array([r["n"] for r in found])) if found else []
    table = docs.sparkSession.createDataFrame([(r["_votes"], float(p)) for r, p in zip(found, good)],
                                              "_votes array<int>, _good double")
    quality = F.col("quality")
    failed = (quality["n_words"] < MIN_WORDS) | (
        100 * quality["n_repeat_words"] > MAX_REPEAT_PERCENT * quality["n_words"])
    return voted.join(F.broadcast(table), "_votes", "left").withColumn("quality", F.struct(
        "quality.*", failed.alias("base_failed"), F.col("_good").alias("probability"),
        (~failed & (F.col("_good") > 0.5)).alias("kept"))).select("doc.*", "quality")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that `judged` keeps, with their own columns."""
    return judged(docs).where("quality.kept").select(*[c for c in docs.columns if c != "quality"])
