"""Where a job gets the warehouse tables it reports on.

Where a warehouse was built for a folder, jobs read its tables as the last build left them: a
report then scans only the columns it needs from one stored table.  A folder without a
warehouse needs none: its tables are planned from the staged deliveries in the job itself
(``replay``), which gives identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import replay
from lodgeflow.plans.builds import built_warehouse


def bronze(spark: SparkSession, sf_dir: str, entity: str) -> DataFrame:
    wh = built_warehouse(spark, sf_dir)
    return wh.bronze(entity) if wh else replay.bronze(spark, sf_dir, entity)


def silver(spark: SparkSession, sf_dir: str, entity: str) -> DataFrame:
    wh = built_warehouse(spark, sf_dir)
    return wh.silver(entity) if wh else replay.silver(spark, sf_dir, entity)


def obt(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = built_warehouse(spark, sf_dir)
    return wh.obt() if wh else replay.obt(spark, sf_dir)
