"""Merging changes into a table that is stored in buckets, each holding the keys of one hash value.

A merge reads and writes only the buckets that the changed keys fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.history import CLOSED, next_versions

#: Rows that a bucket holds on average before the number of buckets is doubled; one task writes a bucket.
ROWS_PER_BUCKET = 500_000


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a table of this many rows, a power of two."""
    return 1 << (rows // rows_per_bucket).bit_length()


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def side_by_side(old: DataFrame, new: DataFrame, key: str, buckets: int) -> DataFrame:
    """One row per key with its row in each table as the structs ``old`` and ``new``, NULL where it has none.

    Both tables have one row per non-NULL key.  Rows are shuffled once, by ``bucket``, so that a bucket is also
    written by one task.
    """
    place = bucket_of(key, buckets).alias("bucket"), F.col(key).alias("_key")
    rows = old.select(*place, F.struct("*").alias("old"), F.lit(None).alias("new")).union(
        new.select(*place, F.lit(None), F.struct(*old.columns)))
    return rows.repartition("bucket").groupBy("bucket", "_key").agg(F.max("old").alias("old"), F.max("new").alias("new"))


def upserted(old: DataFrame, new: DataFrame, key: str, buckets: int) -> DataFrame:
    """``old`` with the rows of ``new`` put in place of those with the same key, or added.

    Returns the columns of ``new`` with ``bucket`` and ``change``: ``kept``, ``replaced`` or ``inserted``.
    """
    change = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "inserted").otherwise("replaced")
    return side_by_side(old, new, key, buckets).select(
        "bucket", change.alias("change"), F.coalesce("new", "old").alias("row")).select("bucket", "change", "row.*")


#: Bucket of the versions that a merge closes; they are never read by later merges.
CLOSED_BUCKET = -1


def merged_versions(open_versions: DataFrame, fresh: DataFrame, key: str, buckets: int) -> DataFrame:
    """Open versions of a history after ``fresh`` ones were applied, and those closed by this.

    Returns the columns of ``fresh`` with ``bucket`` and ``added``, which tells whether the key is new.
    """
    rows = side_by_side(open_versions, fresh, key, buckets).select(
        "bucket", F.col("old").isNull().alias("added"), F.inline(next_versions("old", "new", fresh.columns)))
    closed = F.col("kind") == CLOSED
    return rows.withColumn("bucket", F.when(closed, CLOSED_BUCKET).otherwise(F.col("bucket"))).drop("kind")
