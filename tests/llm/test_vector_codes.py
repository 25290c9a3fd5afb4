import math
import random

import numpy as np

from lodgeflow.llm import vector_codes


def brute(rows, parts, entries, rounds):
    x = [(i, [math.floor(4096 * v) for v in vec]) for i, vec in sorted(rows)]
    size = len(x[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v in x]
    books = [[cut[e][p] for e in range(min(entries, len(cut)))] for p in range(parts)]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        own = [[nearest(p, c[p])[1] for p in range(parts)] for c in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                members = [c[p] for c, o in zip(cut, own) if o[p] == e]
                if members:
                    books[p][e] = [sum(m) // len(members) for m in zip(*members)]
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    return {i: ([n for _, n in f], sum(d for d, _ in f)) for (i, _), f in zip(x, found)}, books


def test_codes_equal_brute_force(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(12)]
    rows = [(i * 3 - 50, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(i, list(rows[5][1])) for i in range(5000, 5100)]  # copies
    rows += [(i, [rng.choice([0.0, 1.0, -1.0]) for _ in range(16)]) for i in range(6000, 6100)]  # ties
    odd = [(9001, None), (9002, [1.0, None] * 8), (9003, [float("nan")] * 16), (9004, [float("inf")] * 16), (9005, []), (9006, [1.0])]
    table = spark.createDataFrame([(*r, r[0] % 3 or None, "x") for r in rows + odd],
                                  "vec_id long, embedding array<double>, label int, own string").repartition(3)
    for parts, entries in ((4, 8), (2, 16), (8, 3)):
        coded, books = vector_codes.coded_vectors(table, parts, entries, 5)
        expected, expected_books = brute(rows, parts, entries, 5)
        assert books.tolist() == expected_books
        assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [3.0, 4.0], None)], "vec_id long, embedding array<float>, label string")
    coded, books = vector_codes.coded_vectors(table, 2)
    assert books.shape == (2, 2, 1) and {r.vec_id: (r.codes, r.error) for r in coded.collect()} == {1: ([0, 0], 0), 2: ([1, 1], 0)}
    assert vector_codes.coded_vectors(table.limit(0), 2)[0].count() == 0
    assert vector_codes.coded_vectors(table, 3)[0].count() == 0


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(2)
    x = (rng.normal(0, 4000, (2000, 8)) + 20000 * rng.integers(0, 3, (2000, 1))).astype(np.int64)
    book = x[:16]
    bounds = vector_codes.Bounds.measured(x, book, 4)
    for width in (4, 3, 2):
        moved = book + rng.integers(-40, 40, book.shape)
        bounds, looked = bounds.moved(x, book, moved, width)
        book = moved
        assert (bounds.own == vector_codes.distances(x, book[None]).argmin(1)).all() and looked <= width and bounds.close.shape[1] == width
