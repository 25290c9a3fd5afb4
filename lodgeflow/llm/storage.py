"""Intermediate tables in the shared checkpoint folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.session import checkpoint_root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``<checkpoint dir>/corpus-<application id>``; that parent can be deleted
    when the application has ended."""
    return f"{checkpoint_root(spark)}/corpus-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
