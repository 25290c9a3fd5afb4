"""Reports on the staged deliveries: current state without the mark, repeated rows, and
what the incremental bronze loads took or skipped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.operators.incremental import classify_offered
from lodgeflow.sources.schemas import KEYS
from lodgeflow.sources.staging import scan_source

ENTITIES = ("bookings", "listings", "hosts")


def latest_bookings_from_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest staged version of every booking, late rows included."""
    return latest_per_key(scan_source(spark, sf_dir, "bookings"), KEYS["bookings"])


def repeated_rows(df: DataFrame, key: str, batch: str = "delivery_no") -> DataFrame:
    """Per batch: rows, distinct rows, exact repeats, and keys present with several versions.

    Distinct rows are counted by grouping on every column (NULL equals NULL); the per-row
    counts then aggregate per batch and key, so no batch or key is gathered whole.
    """
    cols = df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(batch, key).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy(batch).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("versions").cast("bigint").alias("distinct_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("versions") >= 2)).alias("keys_with_versions"),
    ).select(batch, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
             "keys_with_versions")


def repeated_rows_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact repeated rows and multi-version keys per staged table and delivery."""
    parts = [
        repeated_rows(scan_source(spark, sf_dir, e), KEYS[e]).select(
            F.lit(e).alias("table_name"), "delivery_no", "rows", "distinct_rows", "repeated_rows",
            "keys_with_versions")
        for e in ENTITIES
    ]
    return reduce(DataFrame.unionByName, parts)


def load_audit(staging: DataFrame) -> DataFrame:
    """Per delivery: rows offered, appended, skipped for a NULL timestamp or for not
    clearing the mark, and the mark the run used."""
    c = classify_offered(staging)
    return c.groupBy("delivery_no").agg(
        F.count(F.lit(1)).alias("rows_offered"),
        F.count_if("appended").alias("rows_appended"),
        F.max("mark_before").alias("mark_before"),
        F.count_if(F.col("reason") == "null_created_at").alias("rows_null_created_at"),
        F.count_if(F.col("reason") == "not_after_mark").alias("rows_not_after_mark"),
    )


def bronze_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Offered, appended and skipped rows of every bronze load run, per table."""
    parts = [
        load_audit(scan_source(spark, sf_dir, e)).select(
            F.lit(e).alias("table_name"), "delivery_no", "rows_offered", "rows_appended", "mark_before",
            "rows_null_created_at", "rows_not_after_mark")
        for e in ENTITIES
    ]
    return reduce(DataFrame.unionByName, parts)


def late_rows_skipped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged rows the incremental bronze loads never appended, with the reason and mark."""
    parts = [
        classify_offered(scan_source(spark, sf_dir, e)).where(~F.col("appended")).select(
            F.lit(e).alias("table_name"), F.col(KEYS[e]).alias("record_id"), "created_at", "delivery_no",
            "source_file", "reason", "mark_before")
        for e in ENTITIES
    ]
    return reduce(DataFrame.unionByName, parts)
