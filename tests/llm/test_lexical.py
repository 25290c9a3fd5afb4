import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lodgeflow.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, queries, k):
    counts = {i: Counter(terms(t)) for i, t in docs}
    n_docs, n_terms = sum(bool(c) for c in counts.values()), sum(map(Counter.total, counts.values()))
    df = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in queries:
        ranked = []
        for i, c in counts.items():
            m = 100 - 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                ranked.append((-score, i))
        found += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_ranks_equal_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(lexical, "SHARD_BYTES", shard_bytes)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["ÉTÉ", "Ab_c", "x-1", "İo", " "]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(1, 40))) for _ in range(400)]
    texts += [texts[0]] * 30 + [None, "", "-- !", "w59 " * 20000]
    docs = list(enumerate(texts))
    queries = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(25)] + [(90, None), (91, "?"), (92, "unknown")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, query string").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = sorted(tuple(r) for r in lexical.ranked(table, items, 20).collect())
    assert got == brute(docs, queries, 20)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (2, "a b"), (4, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "A a")], "item_id long, text string")
    got = lexical.ranked(docs, items).collect()
    assert [r.doc_id for r in sorted(got, key=lambda r: r.rank) if r.item_id == 1] == [2, 3, None] and len(got) == 6
    assert lexical.ranked(docs.limit(0), items).count() == lexical.ranked(docs, items.limit(0)).count() == 0


def test_small_blocks_reject_candidates_without_unpacking_them(monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK", 2)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(rng.choices(words, [1 / (i + 1) ** 2 for i in range(30)], k=rng.randrange(1, 30)))) for i in range(500)]
    row = lexical.shard_index(pa.array([i for i, _ in docs]), pa.array([t for _, t in docs]), pa.array(words))
    df = np.zeros(30)
    df[row["terms"]] = row["sizes"]
    weights = np.floor(1000 * np.log((2 * len(docs) + 2) / (2 * df + 1))).astype(np.int64)
    unpacked = 0
    for query in ([0, 29], [1, 2, 28, 27], [0, 1, 2, 3, 25], [5]):
        shard = lexical.Shard(row, weights, row["n_docs"], row["n_terms"])
        ids, score = lexical._best(*shard.search(query, 5, 1), 5)
        expected = brute(docs, [(0, " ".join(words[t] for t in query))], 5)
        assert [(i, s) for _, _, i, s in sorted(expected, key=lambda r: r[1])] == list(zip(ids.tolist(), score.tolist()))
        unpacked += sum(b - a for t, (a, b, _) in shard.lists.items() if t in query) - len(shard.unpacked)
    assert unpacked > 100
