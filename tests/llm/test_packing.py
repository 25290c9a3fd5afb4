import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lodgeflow.llm import packing


def sequences(counts):
    """Lengths in each sequence of a plan, by offset."""
    rows = packing.plan(np.array(counts))
    total, placed = dict(enumerate(counts)), defaultdict(list)
    ends = {}
    for n, first, per, seq, offset in rows.tolist():
        later = [r[1] for r in rows.tolist() if r[0] == n and r[1] > first]
        ends[n, first] = min(later, default=total[n])
        for number in range(first, ends[n, first]):
            nth, within = divmod(number - first, per)
            placed[seq + nth].append((offset + within * n, n))
    return [sorted(p) for p in placed.values()]


def test_plans_place_every_piece_without_gaps():
    rng = random.Random(2)
    for size in (7, 40, 200):
        for _ in range(30):
            counts = [0] + [rng.choice([0, 0, 1, 2, 3, 50]) for _ in range(size)]
            found = sequences(counts)
            assert np.bincount([n for s in found for _, n in s], minlength=size + 1).tolist() == counts
            for s in found:
                assert [at for at, _ in s] == np.cumsum([0] + [n for _, n in s])[:-1].tolist() and s[-1][0] + s[-1][1] <= size


def test_exact_complements():
    # 6+4, 5+3+2 and 7+1+1+1 fill sequences of 10; best fit alone would put 7 and 3 together first.
    assert len(sequences([0, 3, 1, 1, 1, 1, 1, 1, 0, 0, 0])) == 3
    stock = packing.Stock(np.array([0, 1, 0, 2, 0, 0, 0, 0, 0, 0, 0]))
    assert (stock.exact(7), stock.exact(6), stock.exact(4), stock.exact(9), stock.exact(2)) == ((3, 3, 1), (3, 3), (3, 1), (), ())


def test_many_small_pieces_leave_no_gap():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 20000).astype(int) + 1, 4096)
    rows = packing.plan(np.bincount(lengths, minlength=4097))
    assert len(sequences(np.bincount(lengths, minlength=4097).tolist())) <= -(-lengths.sum() // 4096) + 1 and len(rows) < 40000


def test_documents_are_packed_whole(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["red", "Green,", "blue.", "İ."], k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "x " * 1000] + ["same text"] * 100
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, length int, part int").repartition(4)
    ids = {i: [*(tokenizer.encode(t or "", add_special_tokens=False).ids), 1] for i, t in enumerate(texts)}
    rows = packing.packed(packing.token_pieces(docs, 64), 64).collect()
    got, full = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 and r.start == 64 * r.piece
        got[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        full[r.sequence_id].append((r.offset, r.length))
    assert {i: sum((p[n] for n in sorted(p)), []) for i, p in got.items()} == ids
    for pieces in full.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(full) <= -(-sum(map(len, ids.values())) // 64) + 2
    assert packing.packed(packing.token_pieces(docs.limit(0), 64), 64).count() == 0
