"""Streamed, restartable versions of the bronze load, the silver upsert and the host
history, one micro-batch per delivery.

Each batch writes only folders named after its delivery (a bronze partition, a silver
version, a history version), so a replayed batch overwrites its own output and a restart
never appends twice.  Versions are logged after they are written.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.operators.incremental import FIRST_RUN
from lodgeflow.functions.expressions import MARK_FLOOR
from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.operators.history import CLOSED, OPEN, scd2_merge
from lodgeflow.operators.upsert import upsert
from lodgeflow.plans import models
from lodgeflow.session import shuffles_removed
from lodgeflow.sources.schemas import KEYS, SILVER_SCHEMAS, STAGING_SCHEMAS
from lodgeflow.streaming.deliveries import delivery_numbers, run_per_delivery
from lodgeflow.streaming.state import VersionLog


def _partition(spark: SparkSession, root: str, delivery: int, schema: StructType) -> DataFrame:
    """Rows of one delivery's partition; a delivery that appended nothing has no folder."""
    data = StructType([f for f in schema if f.name != "delivery_no"])
    df = _read_optional(spark, f"{root}/delivery_no={delivery}", data)
    if df is None:
        df = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in data])
    return df.withColumn("delivery_no", F.lit(delivery).cast("int")).select(*[f.name for f in schema])


def _read_optional(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class BronzeStream:
    """Append staged rows of an entity to a bronze table, one delivery per micro-batch,
    keeping rows strictly above the table's high-water mark (all rows in the first run)."""

    def __init__(self, spark: SparkSession, staged: DataFrame, root: str, entity: str = "bookings"):
        self.spark, self.staged, self.root, self.entity = spark, staged, root.rstrip("/"), entity
        self.table = f"{self.root}/table"
        self.marks = VersionLog(spark, f"{self.root}/_loaded")

    def _mark_before(self, delivery: int) -> tuple[bool, str | None]:
        """Whether this is the first run, and the largest stored timestamp before it.

        Each loaded partition logs its largest timestamp as it is written; every partition
        lies strictly above the earlier ones, so the running maximum of those notes is the
        table's maximum.
        """
        earlier = {v: n for v, n in self.marks.entries().items() if v < delivery}
        maxima = [n for n in earlier.values() if n]
        return delivery == FIRST_RUN, (max(maxima) if maxima else None)

    def load(self, delivery: int, batch_id: int | None = None) -> None:
        first, mark = self._mark_before(delivery)
        batch = self.staged.where(F.col("delivery_no") == delivery)
        if not first:
            batch = batch.where(F.col("created_at") > F.lit(mark or MARK_FLOOR).cast("timestamp_ntz"))
        obs = Observation(f"bronze_stream_{delivery}")
        batch = batch.observe(obs, F.date_format(F.max("created_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m"))
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("delivery_no").parquet(self.table))
        self.marks.add(delivery, obs.get["m"])

    def run(self, deliveries: list[int] | None = None) -> "BronzeStream":
        deliveries = delivery_numbers(self.staged) if deliveries is None else deliveries
        run_per_delivery(self.spark, deliveries, f"{self.root}/_checkpoint", self.load)
        return self

    def result(self) -> DataFrame:
        schema = STAGING_SCHEMAS[self.entity]
        loaded = self.marks.versions()
        df = _read_optional(self.spark, self.table, schema)
        if df is None or not loaded:
            return self.staged.where(F.lit(False))
        return df.where(F.col("delivery_no").isin(loaded)).select(*[f.name for f in schema])


class SilverStream:
    """Upsert the newest version of each key of every appended bronze delivery into a
    stored silver table, one delivery per micro-batch.

    The table is stored in a few parts, of which a newer one replaces the keys of older ones.
    A batch upserts its rows into the newest parts that are no larger than itself and leaves
    larger ones as they are, so a row is rewritten a few times and not with every delivery.
    The log notes the parts after each batch, oldest first, as deliveries with their size.
    """

    def __init__(self, spark: SparkSession, bronze_root: str, root: str, entity: str = "bookings",
                 cast_mode: str = "round"):
        self.spark, self.bronze_root, self.root = spark, bronze_root.rstrip("/"), root.rstrip("/")
        self.entity, self.cast_mode = entity, cast_mode
        self.log = VersionLog(spark, f"{self.root}/_versions")

    def _parts(self, version: int | None) -> list[list[int]]:
        return [] if version is None else json.loads(self.log.entries()[version])

    def _rows(self, parts: list[list[int]]) -> DataFrame:
        """The rows of some parts, each key as the newest of them has it."""
        stored = [self.spark.read.schema(SILVER_SCHEMAS[self.entity]).parquet(f"{self.root}/run={d}") for d, _ in parts]
        if len(stored) == 1:
            return stored[0]
        numbered = reduce(DataFrame.unionByName, [df.withColumn("part", F.lit(i)) for i, df in enumerate(stored)])
        return latest_per_key(numbered, KEYS[self.entity], "part").drop("part")

    def apply(self, delivery: int, batch_id: int | None = None) -> None:
        batch = _partition(self.spark, self.bronze_root, delivery, STAGING_SCHEMAS[self.entity])
        src = models.silver_rows(self.entity, latest_per_key(batch, KEYS[self.entity]), self.cast_mode)
        parts, merged, size = self._parts(self.log.before(delivery)), [], batch.count()
        while parts and parts[-1][1] <= size:
            merged.insert(0, parts.pop())
            size += merged[0][1]
        table = upsert(self._rows(merged) if merged else None, src, KEYS[self.entity])
        with shuffles_removed(self.spark):
            table.write.mode("overwrite").parquet(f"{self.root}/run={delivery}")
        self.log.add(delivery, json.dumps([*parts, [delivery, size]]))

    def run(self, deliveries: list[int]) -> "SilverStream":
        run_per_delivery(self.spark, deliveries, f"{self.root}/_checkpoint", self.apply)
        return self

    def result(self) -> DataFrame:
        parts = self._parts(self.log.latest())
        return self._rows(parts) if parts else self.spark.createDataFrame([], SILVER_SCHEMAS[self.entity])


HOST_HISTORY_COLUMNS = ["host_id", "host_name", "host_since", "is_superhost", "response_rate", "created_at"]


class HostHistoryStream:
    """Type-2 host history straight from staged deliveries, one delivery per micro-batch.

    Each batch keeps the newest staged row per host (rows without key or time dropped) and
    merges it into the open versions; closed versions are written once, in the folder of
    the batch that closed them.
    """

    def __init__(self, spark: SparkSession, staged: DataFrame, root: str):
        self.spark, self.staged, self.root = spark, staged, root.rstrip("/")
        self.log = VersionLog(spark, f"{self.root}/_versions")

    def apply(self, delivery: int, batch_id: int | None = None) -> None:
        batch = self.staged.where(F.col("delivery_no") == delivery)
        batch = batch.where(F.col("host_id").isNotNull() & F.col("created_at").isNotNull())
        feed = latest_per_key(batch, "host_id").select(*HOST_HISTORY_COLUMNS)
        prev = self.log.before(delivery)
        open_prev = None
        # The log notes how many versions each batch left open; an empty set has no folder.
        if prev is not None and self.log.entries().get(prev) != "0":
            open_prev = self.spark.read.parquet(f"{self.root}/run={prev}/kind={OPEN}")
        merged = scd2_merge(open_prev, feed, "host_id", "created_at")
        obs = Observation(f"host_history_{delivery}")
        merged = merged.observe(obs, F.count_if(F.col("kind") == OPEN).alias("n"))
        merged.write.mode("overwrite").partitionBy("kind").parquet(f"{self.root}/run={delivery}")
        self.log.add(delivery, str(obs.get["n"]))

    def run(self, deliveries: list[int] | None = None) -> "HostHistoryStream":
        deliveries = delivery_numbers(self.staged) if deliveries is None else deliveries
        run_per_delivery(self.spark, deliveries, f"{self.root}/_checkpoint", self.apply)
        return self

    def result(self) -> DataFrame:
        cols = ["host_id", "host_name", "host_since", "is_superhost", "response_rate", "valid_from", "valid_to"]
        versions = self.log.versions()
        df = _read_optional(self.spark, self.root) if versions else None
        if df is None:
            return self.staged.where(F.lit(False)).select(
                "host_id", "host_name", "host_since", "is_superhost", "response_rate",
                F.col("created_at").alias("valid_from"), F.col("created_at").alias("valid_to"))
        keep = ((F.col("kind") == CLOSED) & F.col("run").isin(versions)) | \
               ((F.col("kind") == OPEN) & (F.col("run") == versions[-1]))
        return df.where(keep).select(*cols)
