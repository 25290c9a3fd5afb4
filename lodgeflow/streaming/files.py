"""Restartable loading of delivered CSV files into raw tables.

Files arrive on a Structured Streaming file source, whose checkpoint remembers every file already loaded: a restart
goes on with the files that are missing, and a run over the same files loads nothing.  Each micro-batch parses its
lines (see ``sources.landing``), appends typed records to the raw table of each entity, writes rejected lines to a
quarantine table and records what each file gave.  Outputs of a batch go to folders named by the batch, so a batch
that is repeated after a stop overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lodgeflow.sources import landing
from lodgeflow.sources.schemas import CSV_SCHEMAS

ENTITIES = tuple(CSV_SCHEMAS)
LINE_SCHEMA = "source_file string, line_no int, line string"
PLACE = [StructField("source_file", StringType()), StructField("line_no", IntegerType())]
SCHEMAS = {f"raw/{e}": StructType([*PLACE, *fields]) for e, fields in CSV_SCHEMAS.items()} | {
    "quarantine": "source_file string, line_no int, entity string, line string",
    "files": "source_file string, entity string, records_loaded long, records_rejected long"}


def numbered_lines(parts: DataFrame) -> DataFrame:
    """Lines of files that were read in several parts, with their number in the file.

    ``parts`` has the ``path`` of each line's file, the ``block`` where the part of the file starts, a number ``at``
    that grows by one from line to line within a part, and the ``line``.  Lines are counted per part, and the counts of
    a file's earlier parts are added up; only these counts are sorted.
    """
    counts = parts.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    name = F.regexp_extract("path", r"(landing/[^/]+/[^/]+/[^/]+)$", 1)
    return parts.join(starts, ["path", "block"]).select(
        name.alias("source_file"), (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line")


class LandingLoad:
    """Raw, quarantine and file tables under ``out_root``, filled from a stream of landing files."""

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark, self.out = spark, out_root.rstrip("/")

    def load_files(self, landing_root: str, max_files_per_batch: int = 1000) -> LandingLoad:
        """Load new CSV files under ``<landing_root>/landing/<entity>/<delivery>/``.

        A large file is read by several tasks.  Its lines are stored once, so that they keep their numbers if an
        executor is lost.
        """
        def batch(files: DataFrame, batch_id: int) -> None:
            path = f"{self.out}/lines/batch={batch_id}"
            files.withColumn("at", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
            self._load(numbered_lines(self.spark.read.parquet(path)), batch_id)

        files = self.spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_batch).text(
            f"{landing_root.rstrip('/')}/landing/*/*/*.csv")
        return self._run(files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                                      F.col("value").alias("line")), batch)

    def load_lines(self, table: str) -> LandingLoad:
        """Load landing files from a Parquet table that has their numbered lines."""
        folder, _, name = table.rstrip("/").rpartition("/")
        # The braces match this name only; with a pattern the source takes both a single file and a folder of files.
        lines = self.spark.readStream.schema(LINE_SCHEMA).parquet(f"{folder}/{{{name}}}")
        return self._run(lines, self._load)

    def _run(self, rows: DataFrame, batch) -> LandingLoad:
        query = (rows.writeStream.foreachBatch(batch).option("checkpointLocation", f"{self.out}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        outputs = {f"raw/{e}": landing.parse_entity(lines, e) for e in ENTITIES}
        outputs |= {"quarantine": landing.quarantine(lines), "files": landing.file_report(lines)}
        for name, rows in outputs.items():
            rows.write.mode("overwrite").parquet(f"{self.out}/{name}/batch={batch_id}")

    def table(self, name: str, after: int = -1) -> DataFrame:
        """One of the tables ``raw/<entity>``, ``quarantine`` and ``files``, from the batches with a higher number."""
        try:
            rows = self.spark.read.parquet(f"{self.out}/{name}").where(F.col("batch") > after)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], SCHEMAS[name])
        return rows.drop("batch")

    def report(self) -> DataFrame:
        """Per loaded file: entity, records loaded and records rejected."""
        return self.table("files").groupBy("source_file", "entity").agg(
            *[F.sum(c).alias(c) for c in ("records_loaded", "records_rejected")])

    def last_batch(self) -> int:
        """Number of the newest loaded batch, -1 if there is none."""
        try:
            return self.spark.read.parquet(f"{self.out}/files").agg(F.max("batch")).first()[0]
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return -1
