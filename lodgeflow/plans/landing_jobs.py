"""Jobs over raw landing lines: typed parses per entity and the quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.incremental import replay_loads
from lodgeflow.plans.builds import warehouse, warehouse_root
from lodgeflow.plans.warehouse import ENTITIES, Warehouse
from lodgeflow.session import checkpoint_root, table_path
from lodgeflow.sources import landing
from lodgeflow.sources.schemas import STAGING_SCHEMAS
from lodgeflow.sources.staging import scan_source
from lodgeflow.streaming.files import LandingLoad


def landing_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "landing_lines")).select("source_file", "line_no", "line")


def landing_bookings_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Well-formed booking records of the landing files as typed rows."""
    return landing.parse_entity(landing_lines(spark, sf_dir), "bookings")


def landing_listings_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Well-formed listing records of the landing files as typed rows."""
    return landing.parse_entity(landing_lines(spark, sf_dir), "listings")


def landing_hosts_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Well-formed host records of the landing files as typed rows."""
    return landing.parse_entity(landing_lines(spark, sf_dir), "hosts")


def landing_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landing line that is neither a header, empty, nor a well-formed record."""
    return landing.quarantine(landing_lines(spark, sf_dir))


def quarantine_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Why each quarantined line was rejected, and what could be saved of it.

    The report and a typed table of saved records per entity are written to a new folder
    ``lodgeflow/repairs-...`` under the checkpoint folder, apart from the raw tables.
    """
    folder = f"{checkpoint_root(spark)}/lodgeflow/repairs-{uuid.uuid4().hex}"
    landing.repairs(landing_lines(spark, sf_dir)).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    for entity in landing.ENTITIES:
        landing.repaired_records(report, entity).write.parquet(f"{folder}/{entity}")
    return report


def landing_load(spark: SparkSession, sf_dir: str) -> LandingLoad:
    """The raw tables of a folder's landing files, with all new files loaded."""
    return LandingLoad(spark, warehouse_root(spark, sf_dir, "landing")).load_lines(table_path(sf_dir, "landing_lines"))


def staged_file_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load new landing files into the raw tables, each once, and report what each file gave."""
    return landing_load(spark, sf_dir).report()


def landing_to_warehouse_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load new landing files into the built warehouse as one more delivery; returns its one big table.

    The run works on a copy of the warehouse that shares its folders, so the staged deliveries can still be built on.
    """
    wh = warehouse(spark, sf_dir)
    landed = wh.fork(f"{wh.root}-landed-{wh.current().run}")
    run_landed(landed, landing_load(spark, sf_dir))
    return landed.obt()


def run_landed(wh: Warehouse, load: LandingLoad) -> None:
    """Run the warehouse once on the raw records of all batches that it hasn't taken yet.

    The run record names the last batch taken, so a stopped run takes them again and a finished one never does.
    """
    taken, newest, run = wh.current().landed, load.last_batch(), wh.current().run + 1
    if newest > taken:
        wh.run_delivery(run, {e: load.table(f"raw/{e}", after=taken).withColumn("delivery_no", F.lit(run)).select(
            *STAGING_SCHEMAS[e].names) for e in ENTITIES}, landed=newest)


def landing_deliveries(lines: DataFrame, entity: str) -> DataFrame:
    """Well-formed landing records of an entity as staged rows: the delivery number is
    read from the ``dNNN`` folder of each file."""
    parsed = landing.parse_entity(lines, entity)
    delivery = F.regexp_extract("source_file", r"/d(\d+)/", 1).cast("int")
    return parsed.withColumn("delivery_no", delivery).select(*[f.name for f in STAGING_SCHEMAS[entity]])


def landing_bronze_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze bookings after the staged deliveries and then the landing deliveries were
    loaded in delivery order under the high-water mark.

    The landing files continue the staged deliveries; their well-formed records join the
    load with the delivery number of their folder, malformed lines stay in the quarantine.
    """
    staged = scan_source(spark, sf_dir, "bookings")
    landed = landing_deliveries(landing_lines(spark, sf_dir), "bookings")
    return replay_loads(staged.unionByName(landed))
