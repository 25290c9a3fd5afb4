import random
import re

from lodgeflow.llm import repeated_passages


def plain_removal(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    runs = [[tuple(w[i:i + 13]) for i in range(len(w) - 12)] for w in words]
    first = {}
    for (doc, _), own in zip(rows, runs):
        for run in own if doc is not None else ():
            first[run] = min(first.get(run, doc), doc)
    out = []
    for (doc, _), w, own in zip(rows, words, runs):
        gone = {i + j for i, run in enumerate(own) if doc is not None and first[run] < doc for j in range(13)}
        out.append((str(doc), " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return sorted(out)


def test_removed_words_match_a_plain_search(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}é" for i in range(400)]
    passages = [rng.choices(vocabulary, k=n) for n in (13, 14, 30, 80, 12)]
    rows = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.randrange(60))
        for p in rng.sample(passages, rng.randrange(4)):
            cut = rng.randrange(len(p)) if rng.random() < 0.4 else 0
            place = rng.randrange(len(words) + 1)
            words[place:place] = p[cut:] if rng.random() < 0.5 else p[:len(p) - cut]
        rows.append((500 - i, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(1, None), (2, ""), (3, "x " * 500), (4, "x " * 300), (4, rows[5][1]), (5, "x " * 40 + "y"), (None, rows[7][1]), (600, rows[7][1]), (600, rows[7][1])]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, n_words int, path string").repartition(5)
    got = sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in repeated_passages.without_repeats(docs).collect())
    assert got == plain_removal(rows)
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0
