"""Histories of many deliveries at once, as runs of one delivery after the other would leave them.

Silver holds a version of a key from the delivery that brought it until the next one that brings a newer version.  A
booking is always part of the one big table.  A listing or host is only while a booking leads to it, so its versions
enter the history if their time in silver overlaps with that of such a booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.buckets import CLOSED_BUCKET, bucket_of
from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.operators.history import versions_from_feed
from lodgeflow.plans import models
from lodgeflow.sources.schemas import HISTORY_FEEDS, KEYS

#: End of the time in silver of versions that no later delivery replaces.
STILL_THERE = 2**31 - 1


def silver_versions(bronze: DataFrame, entity: str, cast_mode: str = "round", buckets: int | None = None) -> DataFrame:
    """All rows that silver ever held, with the deliveries ``since`` and ``until`` (exclusive) which they were there.

    ``after`` is the time of the key's next version.
    Rows are shuffled once, by key or, with a number of ``buckets``, by the key's ``bucket``, which is then added.
    """
    key = KEYS[entity]
    # The source file would only decide between rows that are equal in all other columns.
    rows, keys = bronze.drop("source_file"), [key]
    if buckets:
        rows, keys = rows.withColumn("bucket", bucket_of(key, buckets)), [key, "bucket"]
    newest = latest_per_key(rows, [*keys, "delivery_no"], placed_by=keys[-1:])
    later = Window.partitionBy(*keys).orderBy("delivery_no")
    newest = newest.select("*", F.coalesce(F.lead("delivery_no").over(later), F.lit(STILL_THERE)).alias("until"),
                           F.lead("created_at").over(later).alias("after"))
    return models.silver_rows(entity, newest, cast_mode, F.col("delivery_no").alias("since"), F.col("until"), F.col("after"),
                              *[F.col(c) for c in keys[1:]])


def _reached(versions: DataFrame, key: str, spans: DataFrame, how: str = "left_semi") -> DataFrame:
    """Versions that any of the ``spans`` (``to``, ``since``, ``until``) leads to while they are in silver.

    An inner join gives the pairs of both instead.
    """
    return versions.alias("v").join(spans.alias("s"), (F.col(f"v.{key}") == F.col("s.to")) & (F.col("v.since") < F.col("s.until"))
                                    & (F.col("s.since") < F.col("v.until")), how)


def _spans(rows: DataFrame, to: str) -> DataFrame:
    """Times in which any row leads to a key.  Of those that end together, the longest one covers all."""
    return rows.where(F.col(to).isNotNull()).groupBy(F.col(to).alias("to"), "until").agg(
        F.min("since").alias("since"), F.count(F.lit(1)).alias("n"))


def named_listings(bookings: DataFrame) -> DataFrame:
    """When bookings lead to each listing ``to``, and how many (``n``) do so until then, from their `silver_versions`."""
    return _spans(bookings, "listing_id")


def reached_versions(versions: dict[str, DataFrame], named: DataFrame) -> dict[str, DataFrame]:
    """The versions that each dimension history has after all deliveries were run in order.

    Takes the `silver_versions` and the `named_listings`.  The next version of a listing or host may never be reached, so
    only bookings keep the time ``after`` which they were replaced.
    """
    versions = versions | {e: versions[e].drop("after") for e in ("listings", "hosts")}
    pairs = _reached(versions["listings"].select("listing_id", "host_id", "since", "until"), "listing_id", named, "inner")
    led = pairs.select("v.host_id", F.greatest("v.since", "s.since").alias("since"), F.least("v.until", "s.until").alias("until"))
    return {"dim_bookings": versions["bookings"], "dim_listings": _reached(versions["listings"], "listing_id", named),
            "dim_hosts": _reached(versions["hosts"], "host_id", _spans(led, "host_id"))}


def closed_versions(rows: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Silver rows, one per key and time, as versions of a history, each closed by the key's next one.

    Open versions have the ``bucket`` of their key.  Rows that know the time ``after`` which the next one holds lie by
    bucket already and are not shuffled.
    """
    key, ts = columns[0], columns[-1]
    known = [c for c in rows.columns if c == "after"]
    dated = rows.select(*columns[:-1], F.col("created_at").alias(ts), bucket_of(key, buckets).alias("bucket"), *known).where(
        F.col(key).isNotNull() & F.col(ts).isNotNull())
    if not known:
        dated = dated.repartition("bucket").withColumn("after", F.lead(ts).over(Window.partitionBy("bucket", key).orderBy(ts)))
    dated = dated.withColumn("bucket", F.when(F.col("after").isNull(), F.col("bucket")).otherwise(CLOSED_BUCKET))
    return versions_from_feed(dated, key, ts).withColumn("valid_to", F.coalesce("after", "valid_to")).drop("after")


def staged_versions(staging: dict[str, DataFrame], buckets: dict[str, int], cast_mode: str = "round") -> dict[str, DataFrame]:
    """Versions of all staged keys for each history, one per timestamp, whichever delivery brought it and however late.

    They lie by the ``buckets`` of their history and know the time ``after`` which the next one holds.
    """
    found = {}
    for name in HISTORY_FEEDS:
        entity = name.removeprefix("dim_")
        key = KEYS[entity]
        dated = staging[entity].drop("delivery_no", "source_file").where(F.col("created_at").isNotNull())
        placed = dated.withColumn("bucket", bucket_of(key, buckets[name]))
        newest = latest_per_key(placed, [key, "bucket", "created_at"], placed_by=["bucket"])
        after = F.lead("created_at").over(Window.partitionBy(key, "bucket").orderBy("created_at"))
        found[name] = models.silver_rows(entity, newest.withColumn("after", after), cast_mode, F.col("after"))
    return found
