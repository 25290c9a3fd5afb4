import random

import pytest
import xxhash

from lodgeflow.llm import simhash
from lodgeflow.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints):
    label = {i: i for i in range(len(ids))}
    for _ in ids:
        for i in range(len(ids)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= 3:
                    label[i] = label[j] = min(label[i], label[j], key=lambda k: ids[k])
    return [ids[label[i]] for i in range(len(ids))]


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(200, 202), (202, 201), (201, 200)]
    links += [(7, 7), (None, 3), (5, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200, 202: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block_rows", [1024, 2])
def test_groups_match_a_comparison_of_all_pairs(spark, block_rows):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(50)]
    texts = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=80)
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.randrange(80)] = "Edit"
            texts.append("\t".join(words))
    texts += [None, "", " \n ", "one", "ONE", "two words", "é è x y", "long " * 70000]
    rows = [(1000 - i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, block_rows=block_rows).collect()}
    prints = [plain_fingerprint(t) for t in texts[:-1]]
    assert [got[1000 - i].fingerprint % 2**64 for i in range(len(prints))] == prints
    prints.append(got[rows[-1][0]].fingerprint % 2**64)
    assert [got[r[0]].component_id for r in rows] == plain_groups([r[0] for r in rows], prints)


def test_every_pair_within_the_distance_is_connected_in_divided_blocks(spark):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    prints = {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(150)}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    frame = spark.createDataFrame(signed, "fingerprint long")
    whole, divided = (connected_components(simhash.fingerprint_links(frame, 3, n)).collect() for n in (10_000, 3))
    assert sorted(whole) == sorted(divided)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "s"), (2, "a b c d", "s"), (2, "a b c d", "s"), (9, "other words here", None), (None, "a b c d", "s")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9] and kept.columns == ["doc_id", "text", "source"]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.one_per_group(empty).count() == 0 and simhash.near_duplicates(empty).count() == 0


def test_different_texts_without_or_with_equal_ids_stay(spark):
    texts = ["a b c d", "other words here", "one more text of its own", None]
    rows = [(i, t, n) for i in (None, 5) for t in texts[2 * (i is None):][:2] for n in (1, 2)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted(
        [("5", texts[0]), ("5", texts[1]), ("None", texts[2]), ("None", "None")])
