"""Differences between two states of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def differing_rows(old: DataFrame, new: DataFrame, key: str, ts: str, added: str = "added", removed: str = "removed",
                   changed: str = "changed", within: Column | None = None) -> DataFrame:
    """Keys whose rows differ, with the kind of ``change`` and ``ts`` before and after.

    Both tables have one row per non-NULL key and the same columns.  NULL equals NULL and texts are compared exactly.
    One shuffle brings both rows of a key together.  Where rows can differ only ``within`` a condition, all others are
    known to be equal if their ``ts`` is, and nothing else of them is shuffled.
    """
    row = F.struct(*old.columns) if within is None else F.struct(ts, F.when(within, F.struct(*old.columns)).alias("row"))
    rows = old.select(F.col(key).alias("record_id"), row.alias("old"), F.lit(None).alias("new")).union(
        new.select(key, F.lit(None), row))
    both = rows.groupBy("record_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), added).when(F.col("new").isNull(), removed).otherwise(changed)
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "record_id", change.alias("change"), F.col(f"old.{ts}").alias(f"{ts}_before"), F.col(f"new.{ts}").alias(f"{ts}_after"))
