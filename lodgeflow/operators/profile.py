"""Column profiles of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the values that a sketch keeps: up to so many distinct values are counted exactly, more of them
#: with a standard error of 0.8%.
SKETCH_SIZE = 14


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: its name and position, and its rows, NULLs and distinct non-NULL values.

    All columns are counted in one pass.  Distinct values go into mergeable sketches of a fixed size, so no value is
    shuffled.  They take 64-bit hashes of the values, which cost less than their texts.
    """
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.struct(
        F.count(c).alias("filled"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_SIZE)).alias("distinct"),
    ).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col("rows").alias("row_count"),
        (F.col("rows") - F.col(f"c{i}.filled")).alias("null_count"),
        F.when(F.col(f"c{i}.filled") > 0, F.col(f"c{i}.distinct")).otherwise(0).cast("long").alias("distinct_values"),
    ) for i, c in enumerate(df.columns)])))
