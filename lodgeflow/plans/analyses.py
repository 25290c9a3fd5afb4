"""Ad-hoc analyses over bronze bookings: a flag-selected filter and a column-list projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.plans import tables

# Nights value the example filter compares with.
NIGHTS_FLAG_VALUE = 5
# Columns the example projection lists, in order.
PROJECTED_COLUMNS = ["nights_booked", "booking_id", "booking_amount"]


def filter_nights(df: DataFrame, flag: int = NIGHTS_FLAG_VALUE) -> DataFrame:
    """Rows with exactly five nights when ``flag`` is 5, otherwise rows with other nights.

    NULL nights pass neither branch.
    """
    c = F.col("nights_booked")
    return df.where(c == NIGHTS_FLAG_VALUE) if flag == NIGHTS_FLAG_VALUE else df.where(c != NIGHTS_FLAG_VALUE)


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols)


def nights_five_bookings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze bookings of exactly five nights."""
    return filter_nights(tables.bronze(spark, sf_dir, "bookings"), 5)


def nights_not_five_bookings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze bookings whose nights are not five."""
    return filter_nights(tables.bronze(spark, sf_dir, "bookings"), 0)


def booking_columns_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nights, id and amount of every bronze booking."""
    return select_columns(tables.bronze(spark, sf_dir, "bookings"), PROJECTED_COLUMNS)
