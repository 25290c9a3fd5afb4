"""Corpus jobs: each applies one operator to a whole table of ``sf_dir`` and returns one row per document or vector."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import (bpe, language, lexical, mixing, packing, personal_data, quality, repeated_passages, secret_scan,
                           simhash, token_files, vector_codes, vector_links)
from lodgeflow.session import table_path


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, sf_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoded_digests(documents(spark, sf_dir))


def encoded_digests(docs: DataFrame) -> DataFrame:
    """Digests of the token ids and of the decoded text of every row; NULL and empty texts have no ids.

    Repeated rows stay, and columns besides ``doc_id`` and ``text`` are dropped.
    """
    encoded = docs.select("doc_id", bpe.encode_and_decode(F.col("text")).alias("coded"))
    return encoded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return quality.judged(documents(spark, sf_dir)).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "probability")])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that the source mix takes, beside its size and its source's size and target."""
    return mixing.queued(documents(spark, sf_dir)).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).cast("long").alias("taken"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document: counts and a digest of those of known form, and all spans."""
    found = documents(spark, sf_dir).select("doc_id", secret_scan.spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *[span_count(F.col("found"), k) for k in secret_scan.KINDS[:3]],
        F.sha2(span_list(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from newly written token files."""
    return token_files.round_trip(documents(spark, sf_dir))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the common kinds, and all spans."""
    common = [k.name for k in personal_data.KINDS[:4]]
    found = personal_data.with_personal_data(documents(spark, sf_dir).select("doc_id", "text"))
    spans = F.col("personal_data")
    return found.select(
        "doc_id", *[span_count(spans, k) for k in common],
        F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(common))), 256).alias("base_sha256"),
        span_list(spans).alias("spans"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones, split by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identified(documents(spark, sf_dir), ~held_out & F.col("doc_id").isNotNull())
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.accepted")


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``."""
    return vector_links.linked_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat earlier documents, and a digest of the words left."""
    left = repeated_passages.without_repeats(documents(spark, sf_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of a document in token sequences of a fixed size, with a checksum of its ids."""
    return packing.packed(packing.token_pieces(documents(spark, sf_dir))).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical.ranked(documents(spark, sf_dir), spark.read.parquet(table_path(sf_dir, "benchmark")))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every vector, with the summed error of its label and a digest of the codebooks."""
    coded, books = vector_codes.coded_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("own_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
