"""The warehouse as of the last delivery, computed in one declarative plan.

Loading deliveries one at a time under a high-water mark and upserting each into silver
leaves a state that can be stated directly: bronze holds the staged rows that clear the
running mark of their delivery, and silver holds the newest bronze version of each key
(later runs only ever append strictly newer rows, so the newest version overall is the one
the last upsert wrote).  This module builds those tables as lazy DataFrames, so a report
can run from the staged tables in a single Spark job, with filters and column pruning
reaching the Parquet scans.  The stored, run-by-run pipeline lives in ``warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators.incremental import replay_loads
from lodgeflow.plans import models
from lodgeflow.sources.staging import scan_source

ENTITIES = ("bookings", "listings", "hosts")


def staged(spark: SparkSession, sf_dir: str, entity: str) -> DataFrame:
    return scan_source(spark, sf_dir, entity)


def bronze(spark: SparkSession, sf_dir: str, entity: str) -> DataFrame:
    """Bronze table of ``entity`` after every delivery was loaded in order."""
    return replay_loads(staged(spark, sf_dir, entity))


def silver(spark: SparkSession, sf_dir: str, entity: str, cast_mode: str = "round") -> DataFrame:
    """Silver table of ``entity`` after every delivery was loaded and upserted."""
    b = bronze(spark, sf_dir, entity)
    if entity == "listings":
        return models.silver_listings(b, cast_mode)
    return models.SILVER_BUILDERS[entity](b)


def obt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The one big table after the last delivery."""
    return models.obt(
        silver(spark, sf_dir, "bookings"), silver(spark, sf_dir, "listings"), silver(spark, sf_dir, "hosts")
    )
