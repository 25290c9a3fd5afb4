"""Operators on empty tables, on columns with clashing names, and on very long texts."""

import random
import time

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import bpe, mixing, personal_data, quality, repeated_passages, secret_scan, simhash
from tests.llm.test_spans_files_languages import BASE, plain_spans

CLASHING = ("target", "source_size", "text_id", "_good", "_votes", "_key", "queue", "doc", "size", "start", "within", "group")
OPERATORS = {"quality": quality.good_documents, "copies": simhash.one_per_group, "secrets": secret_scan.redacted, "mix": mixing.mixed,
             "passages": repeated_passages.without_repeats, "personal": personal_data.with_personal_data}


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_of_any_name_pass_unchanged(spark, name):
    words = "the house by the river was sold to a young couple in spring and they painted every door of it in green".split()
    rng = random.Random(3)
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(6)] + [None, ""]
    docs = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])
    rows = OPERATORS[name](docs).collect()
    assert len(rows) >= 6 and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_encoding_and_decoding_at_once_equals_both_apart(spark):
    docs = spark.createDataFrame([("Añb  c\n12",), (None,), ("",), ("x " * 9000,)], "text string")
    rows = docs.select(bpe.encode("text").alias("ids"), bpe.encode_and_decode("text").alias("both")).collect()
    assert all(r.both.ids == r.ids for r in rows) and [r.both.text for r in rows] == ["Añb  c\n12", "", "", "x " * 9000]
    assert docs.limit(0).select(bpe.encode_and_decode("text")).collect() == []


# The addresses and numbers below are made up.
def test_long_texts_are_searched_in_pieces(spark):
    rng = random.Random(5)
    parts = ["ann@example.org", "4111 1111 1111 1111", "10.2.3.4", "+49 30 1234567", "call", "É", "word", ", ", "\n", "DE89 3704 0044 0532 0130 00", "7"]
    texts = [" ".join(rng.choices(parts, k=6000)) for _ in range(3)] + ["1" * 17000 + " 4111111111111111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = docs.select("doc_id", personal_data._every_span(F.col("text"), F.col("text"), F.lit(0)).alias("spans"))
    expected = {r.doc_id: r.spans for r in whole.collect()}
    for r in personal_data.with_personal_data(docs).collect():
        assert r.personal_data == expected[r.doc_id]
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in BASE] == plain_spans(r.text)


def test_time_grows_with_the_matches_and_not_their_square(spark):
    docs = spark.createDataFrame([(" ".join(f"user{i}@example.org" for i in range(100_000)),)], "text string")
    start = time.monotonic()
    assert docs.select(F.size(personal_data.personal_spans(F.col("text")))).first()[0] == 100_000
    assert time.monotonic() - start < 200
