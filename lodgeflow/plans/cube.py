"""Headline figures of the dashboard for every single choice of its filters, stored so that readers needn't scan bookings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.plans import dashboard as D
from lodgeflow.plans import tables
from lodgeflow.plans.builds import warehouse_root
from lodgeflow.plans.dashboard_sql import REPORT_WITH
from lodgeflow.sources.publish import write_table

FILTERS = ["price_per_night_tag", "superhost_label", "bedrooms", "booking_month"]


def kpi_cube(rows: DataFrame) -> DataFrame:
    """Figures of `dashboard.kpis` for each value, or all values, of each filter column; NULL stands for all.

    ``rows`` has no NULL in these columns.  Rows are first added up by filter values and price, so the sixteen
    combinations multiply these groups and not the bookings.  Host names are counted apart, from distinct ones.
    """
    groups = rows.groupBy(*FILTERS, "price_per_night").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_superhost").alias("superhosts"),
        F.sum("accommodates").alias("guests"), F.count("accommodates").alias("known_guests"))
    priced = F.sum(F.when(F.col("price_per_night").isNotNull(), F.col("n")))
    total = F.sum("n")
    figures = groups.cube(*FILTERS).agg(
        total.alias("total_bookings"),
        F.try_divide(F.sum(F.col("price_per_night") * F.col("n")).cast("double"), priced).alias("avg_price"),
        F.percentile(F.col("price_per_night").cast("double"), F.lit(0.5), F.col("n")).alias("median_price"),
        (F.sum("superhosts") / total * 100.0).alias("superhost_rate"),
        F.try_divide(F.sum("guests").cast("double"), F.sum("known_guests")).alias("avg_guests"))
    names = rows.select(*FILTERS, "host_name").distinct().cube(*FILTERS).agg(F.count_distinct("host_name").alias("unique_hosts"))
    same = reduce(lambda a, b: a & b, [F.col(f"f.{c}").eqNullSafe(F.col(f"n.{c}")) for c in FILTERS])
    return figures.where("total_bookings > 0").alias("f").join(names.alias("n"), same).select(
        *[f"f.{c}" for c in FILTERS], "total_bookings", "unique_hosts", "avg_price", "median_price", "superhost_rate", "avg_guests")


def dashboard_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the cube of the default selection and return it."""
    cube = kpi_cube(D.apply_filters(D.report_base(tables.obt(spark, sf_dir))))
    return write_table(cube, f"{warehouse_root(spark, sf_dir)}-published", "dashboard_cube", "gold")


DASHBOARD_CUBE_SQL = REPORT_WITH + f"""
SELECT {", ".join(FILTERS)}, count(*), count(DISTINCT host_name), CAST(sum(price_per_night) AS DOUBLE) / count(price_per_night),
       median(CAST(price_per_night AS DOUBLE)), 100.0 * avg(CAST(is_superhost AS INT)), avg(accommodates)
FROM f GROUP BY CUBE ({", ".join(FILTERS)}) HAVING count(*) > 0"""
