"""Readers for staged tables and delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgeflow.session import table_path
from lodgeflow.sources.schemas import STAGING_SCHEMAS


def scan_source(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a staged table in full, with its declared column order and types."""
    df = spark.read.parquet(table_path(sf_dir, name))
    schema = STAGING_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])


def scan_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; with a schema, columns come back in its order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema])
    return df


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read delivered CSV files with a header line and an explicit schema.

    Quoted fields may hold commas, and a doubled quote inside a quoted field is one quote.
    Rows that do not fit the schema fail the read.  ``multi_line`` allows quoted line
    breaks at the cost of reading each file in one task.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
