"""Streaming jobs: the bronze load, the silver upsert and the host history run as
Structured Streaming queries over deliveries, with checkpointed progress.

Their stored state lives under the session's checkpoint folder, named by a digest of the
staged inputs, so a repeated call resumes the same streams and finds nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans.builds import STATE_VERSION
from lodgeflow.session import checkpoint_root, input_fingerprint, table_path
from lodgeflow.sources.staging import scan_source
from lodgeflow.streaming.loads import BronzeStream, HostHistoryStream, SilverStream


def stream_root(spark: SparkSession, sf_dir: str, name: str, *tables: str) -> str:
    digest = input_fingerprint(*[table_path(sf_dir, t) for t in tables], salt=STATE_VERSION)
    return f"{checkpoint_root(spark)}/lodgeflow/{name}-{digest}"


def bronze_stream(spark: SparkSession, sf_dir: str) -> BronzeStream:
    root = stream_root(spark, sf_dir, "bronze-bookings-stream", "bookings")
    return BronzeStream(spark, scan_source(spark, sf_dir, "bookings"), root).run()


def bronze_bookings_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze bookings loaded by a stream of deliveries under the high-water mark."""
    return bronze_stream(spark, sf_dir).result()


def silver_bookings_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver bookings maintained by keyed upserts of each streamed bronze delivery."""
    bronze = bronze_stream(spark, sf_dir)
    root = stream_root(spark, sf_dir, "silver-bookings-stream", "bookings")
    return SilverStream(spark, bronze.table, root).run(bronze.marks.versions()).result()


def host_history_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 host history from the staged host deliveries, one micro-batch per delivery."""
    root = stream_root(spark, sf_dir, "host-history-stream", "hosts")
    return HostHistoryStream(spark, scan_source(spark, sf_dir, "hosts"), root).run().result()
