import numpy as np

from lodgeflow.llm import vector_links


def plain_links(rows):
    usable = {k: np.array(v, float) for k, (_, v) in enumerate(rows)
              if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = {k: {j for j in usable if j != k and len(usable[j]) == len(usable[k]) and usable[k] @ usable[j] / np.linalg.norm(usable[k]) / np.linalg.norm(usable[j]) >= 0.95}
             if k in usable else set() for k in range(len(rows))}
    found = []
    for k in range(len(rows)):
        seen, todo = {k}, [k]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        found.append((rows[k][0], len(links[k]), min(rows[i][0] for i in seen), rows[k][0] == min(rows[i][0] for i in seen)))
    return sorted(found)


def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PIECE", 8)
    monkeypatch.setattr(vector_links, "INTERVAL", 64)
    rng = np.random.default_rng(2)
    points = [p.tolist() for p in np.float32(rng.normal(size=(150, 6)))]
    near = [(np.float32(points[i % 30]) + np.float32(rng.normal(size=6) * 0.15)).tolist() for i in range(120)]
    odd = [None, [0.0] * 6, [float("nan")] + [1.0] * 5, [float("inf")] * 6, [None] + [1.0] * 5, [1.0, 2.0], []]
    shorter = [p[:4] for p in [*points[:90], *near]]
    rows = [(999 - i, v) for i, v in enumerate([*points, *near, *points[:5] * 9, [2 * x for x in points[0]], *odd, *shorter, *shorter[:3], [2.0, 4.0]])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, node int")
    assert sorted(tuple(r) for r in vector_links.linked_vectors(frame.repartition(3)).collect()) == plain_links(rows)
    assert vector_links.linked_vectors(frame.limit(0)).count() == 0
    assert [r.n_links for r in vector_links.linked_vectors(frame.where("embedding is null")).collect()] == [0]
