"""The warehouse's data tests and the suite that runs them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import quality as Q
from lodgeflow.plans import tables
from lodgeflow.sources.schemas import KEYS
from lodgeflow.sources.staging import scan_source

ENTITIES = ("bookings", "listings", "hosts")

# Freshness limits of the staged tables and the time at which ages are measured.
FRESHNESS_AS_OF = "2025-01-01 00:00:00"
FRESHNESS_WARN_HOURS = 24.0
FRESHNESS_ERROR_HOURS = 72.0

# Smallest per-night amount a staged booking should carry; below it the source test warns.
MIN_BOOKING_AMOUNT = 100


def source_amount_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged bookings whose per-night amount is below the minimum (warn level)."""
    b = scan_source(spark, sf_dir, "bookings")
    return Q.check_rule(b, F.col("booking_amount") < MIN_BOOKING_AMOUNT)


def key_uniqueness_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entity keys occurring in more than one staged row, per table."""
    parts = [
        Q.check_unique(scan_source(spark, sf_dir, e), KEYS[e]).select(
            F.lit(e).alias("table_name"), F.col(KEYS[e]).alias("key_value"), "occurrences")
        for e in ENTITIES
    ]
    return reduce(DataFrame.unionByName, parts)


def null_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged rows with a NULL key and all rows, per table."""
    parts = [
        scan_source(spark, sf_dir, e).agg(
            F.count_if(F.col(KEYS[e]).isNull()).alias("null_key_rows"), F.count(F.lit(1)).alias("rows")
        ).select(F.lit(e).alias("table_name"), "null_key_rows", "rows")
        for e in ENTITIES
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver bookings naming no silver listing and silver listings naming no silver host."""
    b, l, h = (tables.silver(spark, sf_dir, e) for e in ENTITIES)
    bookings = Q.check_references(b, "listing_id", l, "listing_id").select(
        F.lit("bookings.listing_id").alias("relation"), F.col("booking_id").alias("child_id"),
        F.col("listing_id").alias("parent_id"))
    listings = Q.check_references(l, "host_id", h, "host_id").select(
        F.lit("listings.host_id").alias("relation"), F.col("listing_id").alias("child_id"),
        F.col("host_id").alias("parent_id"))
    return bookings.unionByName(listings)


def source_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age of the newest staged row of each table against the warn and error limits."""
    parts = [
        Q.check_freshness(scan_source(spark, sf_dir, e), "created_at", FRESHNESS_AS_OF,
                          FRESHNESS_WARN_HOURS, FRESHNESS_ERROR_HOURS).select(F.lit(e).alias("table_name"), "*")
        for e in ENTITIES
    ]
    return reduce(DataFrame.unionByName, parts)


def _line(name: str, severity: str, failures) -> DataFrame:
    return failures.select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
        Q.status_of(F.col("failures"), severity).alias("status"),
    )


def dq_test_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every data test with its severity, failure count and status, one row per test.

    Uniqueness, not-null and relationship tests run on the silver tables; the amount rule
    and freshness on the staged tables.
    """
    lines = [_line("booking_amount_min", Q.WARN,
                   source_amount_rule(spark, sf_dir).agg(F.count(F.lit(1)).alias("failures")))]
    silver = {e: tables.silver(spark, sf_dir, e) for e in ENTITIES}
    for e in ENTITIES:
        key = KEYS[e]
        lines.append(_line(f"unique_{key}", Q.ERROR,
                           Q.check_unique(silver[e], key).agg(F.count(F.lit(1)).alias("failures"))))
    for e in ENTITIES:
        key = KEYS[e]
        lines.append(_line(f"not_null_{key}", Q.ERROR,
                           silver[e].agg(F.count_if(F.col(key).isNull()).alias("failures"))))
    orphans = orphan_references(spark, sf_dir)
    for name, rel in [("relationships_booking_listing", "bookings.listing_id"),
                      ("relationships_listing_host", "listings.host_id")]:
        lines.append(_line(name, Q.ERROR, orphans.agg(F.count_if(F.col("relation") == rel).alias("failures"))))
    fresh = source_freshness(spark, sf_dir)
    for e in ENTITIES:
        lines.append(_line(f"freshness_{e}", Q.ERROR, fresh.where(F.col("table_name") == e).agg(
            F.count_if(F.col("status") != Q.PASS).alias("failures"))))
    return reduce(DataFrame.unionByName, lines)
