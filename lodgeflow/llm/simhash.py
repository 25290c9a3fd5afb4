"""Near-duplicate documents by SimHash fingerprints, found through pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components, named_groups
from lodgeflow.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCKS = 6
#: Blocks with more fingerprints than this are divided further; 8 parts leave at most 2**12 in a group.
BLOCK_ROWS = 1024
FINE_PARTS = 8


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text; 0 for NULL or a text without words.

    A-Z are lower-cased and words are runs of anything but ASCII white space.  Each run of
    ``shingle_words`` words (all words of a shorter text) is hashed with XXH64; repeats count.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    twice = 2 * _bit_counts(hashes)
    return int(np.packbits(twice > len(hashes), bitorder="little").view("<u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, summed in bytes over runs of at most 255."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255 * 64):
        part = hashes[start:start + 255 * 64]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for run in range(0, len(bits), 255):
            counts += np.add.reduce(bits[run:run + 255], axis=0, dtype=np.uint8)
    return counts


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column form of `text_fingerprint`, as a signed long with the same bits."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id, fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` of its group.  NULL and empty texts share fingerprint 0 and so
    form one group.  Rows without a ``doc_id`` are grouped too but never name a group, unless it has no other.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                    "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(classes.select("fingerprint"), max_bits, block_rows)
    groups = named_groups(classes.withColumnRenamed("fingerprint", "node"), links).withColumnRenamed("node", "fingerprint")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Two such fingerprints agree in all but ``max_bits`` of ``BLOCKS`` blocks of bits, whichever those are.  So
    every choice of blocks is a key to group by.  Keys with many fingerprints are divided once more by the same
    argument over the remaining bits, which bounds every group.  A group yields a spanning forest of its links.
    """
    coarse = _masks((1 << 64) - 1, BLOCKS, max_bits)
    fine = [[m | x for x in _masks(~m & ((1 << 64) - 1), FINE_PARTS, max_bits)] for m in coarse]
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), _masked(m).alias("bits")) for i, m in enumerate(coarse)])).alias("k")
    ).select("fingerprint", "k.*")
    sizes = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    sized = keyed.join(sizes, ["choice", "bits"])
    fine_masks = F.array(*[F.array(*[F.lit(_signed(m)) for m in masks]) for masks in fine])
    divided = sized.where(F.col("n") > block_rows).select(
        "fingerprint", "choice", F.posexplode(fine_masks[F.col("choice")]).alias("part", "mask")
    ).select("fingerprint", "choice", "part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"))
    groups = (sized.where(F.col("n") <= block_rows).select("fingerprint", "choice", F.lit(-1).alias("part"), "bits")
              .unionByName(divided)
              .groupBy("choice", "part", "bits").agg(F.collect_list("fingerprint").alias("members"))
              .where(F.size("members") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def forest(members: pd.Series) -> pd.Series:
        return pd.Series([_spanning_links(np.asarray(m, np.int64).view(np.uint64), max_bits) for m in members])

    return groups.select(F.explode(forest("members")).alias("link")).select("link.*").distinct()


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[dict]:
    """Walk from fingerprint to fingerprint, comparing each only with those not reached yet."""
    links, waiting = [], np.sort(prints)
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            here = reached.pop()
            close = np.bitwise_count(waiting ^ here) <= max_bits
            if close.any():
                found, waiting = waiting[close], waiting[~close]
                links += [{"a": int(here.view(np.int64)), "b": b} for b in found.view(np.int64).tolist()]
                reached.extend(found)
    return links


def _masks(bits: int, parts: int, max_bits: int) -> list[int]:
    """Cut the set ``bits`` into ``parts`` blocks; one mask for each way to keep all but ``max_bits`` blocks."""
    places = [i for i in range(64) if bits >> i & 1]
    blocks = [sum(1 << int(i) for i in block) for block in np.array_split(places, parts)]
    return [sum(kept) for kept in combinations(blocks, parts - max_bits)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _masked(mask: int) -> Column:
    return F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    It is the one with the smallest ``doc_id``, and among different texts with that id the one with the smallest
    hash.  Rows without a ``doc_id`` stay only if their group has no other.  Of repeated rows, one stays.
    """
    key = F.struct("doc_id", F.md5("text").alias("text_hash"))
    prints = stored(docs.select(key.alias("_key"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("_key.doc_id").isNull().alias("unnamed"), "_key")).alias("first"))
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    kept = (classes.join(groups, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint").alias("group"))
            .agg(F.min("first").alias("first")).select("first._key"))
    return docs.select(F.struct("*").alias("doc"), key.alias("_key")).dropDuplicates(["_key"]).join(kept, "_key", "left_semi").select("doc.*")
