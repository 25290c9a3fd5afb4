"""Data tests: each returns the violating rows, and ``summarize`` turns a count into a
status line.  A ``warn`` test reports without stopping anything; an ``error`` test marks a
run failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, ERROR, PASS = "warn", "error", "pass"


def check_rule(df: DataFrame, violation: Column) -> DataFrame:
    """Rows for which ``violation`` is true; NULL counts as passing."""
    return df.where(F.coalesce(violation, F.lit(False)))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their occurrence counts.

    A grouped count aggregates partially before the shuffle, so a key repeated in a large
    share of rows costs one row per input partition.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key."""
    return df.where(F.col(key).isNull())


def check_references(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (an anti-join)."""
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("_pk"), "left_anti")


def check_freshness(df: DataFrame, ts: str, as_of: str, warn_after_hours: float,
                    error_after_hours: float) -> DataFrame:
    """Age in hours of the newest non-NULL ``ts`` at ``as_of`` and the resulting status.

    ``as_of`` is passed in so results repeat; a table with no timestamp is an error.
    """
    newest = F.max(ts)
    age = F.timestamp_diff("MICROSECOND", newest, F.lit(as_of).cast("timestamp_ntz")) / 3.6e9
    return df.agg(newest.alias("newest_created_at"), age.alias("age_hours")).select(
        "newest_created_at",
        "age_hours",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_after_hours), ERROR)
        .when(F.col("age_hours") > warn_after_hours, WARN)
        .otherwise(PASS)
        .alias("status"),
    )


def status_of(failures: Column, severity: str) -> Column:
    """Status of a test from its failure count: ``pass`` at zero, else the severity."""
    return F.when(failures == 0, PASS).otherwise(F.lit(severity))
