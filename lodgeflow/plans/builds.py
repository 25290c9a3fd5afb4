"""Build jobs: each runs the stored warehouse over a folder's staged deliveries and
returns one of its tables or a report of the build.

The warehouse of a folder lies under the session's checkpoint folder and is named by the
folder's path, so all jobs over it share one warehouse, and new deliveries are added to it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import history as H
from lodgeflow.operators.compare import differing_rows
from lodgeflow.operators.incremental import depends_on
from lodgeflow.operators.profile import column_profile
from lodgeflow.plans.backlog import staged_versions
from lodgeflow.plans.warehouse import DIMENSIONS, ENTITIES, Warehouse
from lodgeflow.plans import models
from lodgeflow.session import checkpoint_root
from lodgeflow.sources.publish import write_table
from lodgeflow.sources.schemas import KEYS
from lodgeflow.sources.staging import scan_source

# Bumped whenever the stored layout or a table's meaning changes, so old state is not reused.
STATE_VERSION = "warehouse-5"

_OPEN: dict[tuple[str, str], Warehouse] = {}


def warehouse_root(spark: SparkSession, sf_dir: str, name: str = "warehouse") -> str:
    digest = hashlib.sha1(f"{STATE_VERSION} {sf_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/lodgeflow/{name}-{digest}"


def open_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The warehouse of a folder as its last run left it.  Its run records are read once per application."""
    key = spark.sparkContext.applicationId, warehouse_root(spark, sf_dir)
    if key not in _OPEN:
        _OPEN[key] = Warehouse(spark, key[1], {e: scan_source(spark, sf_dir, e) for e in ENTITIES})
    return _OPEN[key]


def warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The warehouse of a folder after every staged delivery; only those not yet loaded are run."""
    return open_warehouse(spark, sf_dir).run_all()


def built_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse | None:
    """The warehouse of a folder if a build of it has ended, else None.  Never starts a build."""
    wh = open_warehouse(spark, sf_dir)
    return wh if wh.built() else None


def warehouse_incremental_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the newest delivery on its own into the warehouse of all earlier ones; report what it changed per table.

    If the newest delivery is loaded already, nothing is run and the report is that of its run.  Where it was loaded
    together with earlier ones, it is run on its own in a warehouse beside the present one.
    """
    wh = open_warehouse(spark, sf_dir)
    newest = wh.last_offered()
    if wh.current() and newest > 1 and [r.run for r in wh.records() if r.run >= newest - 1][:1] == [newest]:
        wh = Warehouse(spark, f"{wh.root}-before-{newest}", wh.staging)
    wh.run_all(upto=newest - 1)
    wh.run_all(upto=newest)
    return wh.last_changes()


def refreshed_warehouse(wh: Warehouse) -> Warehouse:
    """A warehouse of all staged rows, built beside the given one, which stays as it is."""
    fresh = wh.fork(f"{wh.root}-refreshed-{wh.current().run}")
    return fresh.refresh() if fresh.current().run == wh.current().run else fresh


def _silver_differences(old: Warehouse, new: Warehouse, within: dict[str, Column] | None = None, **changes: str) -> DataFrame:
    """Current records that differ between two warehouses, which they can only ``within`` a condition by entity."""
    return reduce(DataFrame.unionByName, [
        differing_rows(old.silver(e), new.silver(e), KEYS[e], "created_at", within=(within or {}).get(e), **changes).select(
            F.lit(e).alias("table_name"), "*")
        for e in ENTITIES])


def warehouse_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all staged rows anew, late ones and those without a time included; report the records that this repairs."""
    wh = warehouse(spark, sf_dir)
    return _silver_differences(wh, refreshed_warehouse(wh), added="missing", changed="stale")


FAULTY_DELIVERY = 36


def delivery_rollback(spark: SparkSession, sf_dir: str, delivery: int = FAULTY_DELIVERY) -> DataFrame:
    """Take one delivery back out of all tables, as if it had never come; report the current records that this changes.

    Later deliveries meet other marks without it and may load rows that they skipped before, so they are loaded anew, into
    a warehouse beside the present one.
    """
    wh = warehouse(spark, sf_dir)
    others = {e: df.where(F.col("delivery_no") != delivery) for e, df in wh.staging.items()}
    within = {e: depends_on(df, delivery) for e, df in wh.staging.items()}
    return _silver_differences(wh, Warehouse(spark, f"{wh.root}-without-{delivery}", others).run_all(), within)


def history_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the dimension histories from all staged versions, late ones in their place in time; report what this corrects.

    Histories cover the keys that they had and those that the refreshed one big table holds.
    """
    wh = warehouse(spark, sf_dir)
    fresh = refreshed_warehouse(wh)
    rebuilt = fresh.fork(f"{wh.root}-histories-{wh.current().run}")
    if rebuilt.current().run == fresh.current().run:
        found = {}
        for name, versions in staged_versions(wh.staging, rebuilt.history_buckets()).items():
            key = versions.columns[0]
            # The refreshed one big table holds every staged booking.
            if name != "dim_bookings":
                covered = wh.dimension(name).select(key).unionByName(fresh.obt().select(key)).distinct()
                versions = versions.join(covered, key, "left_semi").drop("after")
            found[name] = versions
        rebuilt.replace_histories(found)
    return reduce(DataFrame.unionByName, [H.corrected_versions(wh.dimension(d), rebuilt.dimension(d)).select(
        F.lit(d).alias("dimension"), "*") for d in DIMENSIONS])


LAYERS = {"bronze": [f"bronze_{e}" for e in ENTITIES], "silver": [f"silver_{e}" for e in ENTITIES],
          "gold": ["obt", "fact", *DIMENSIONS]}


def warehouse_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every warehouse table in its layer and profile the published columns."""
    wh = warehouse(spark, sf_dir)
    return reduce(DataFrame.unionByName, [
        column_profile(write_table(wh.table(t), f"{wh.root}-published", t, layer)).select(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "*")
        for layer, names in LAYERS.items() for t in names])


def bronze_bookings_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze bookings after every delivery was appended under the high-water mark."""
    return warehouse(spark, sf_dir).bronze("bookings")


def bronze_listings_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze listings after every delivery was appended under the high-water mark."""
    return warehouse(spark, sf_dir).bronze("listings")


def bronze_hosts_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze hosts after every delivery was appended under the high-water mark."""
    return warehouse(spark, sf_dir).bronze("hosts")


def silver_bookings_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver bookings as stored after the last upsert."""
    return warehouse(spark, sf_dir).silver("bookings")


def silver_listings_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver listings as stored after the last upsert."""
    return warehouse(spark, sf_dir).silver("listings")


def silver_hosts_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver hosts as stored after the last upsert."""
    return warehouse(spark, sf_dir).silver("hosts")


def obt_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored one big table after the last run."""
    return warehouse(spark, sf_dir).obt()


def fact_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored booking fact table after the last run."""
    return warehouse(spark, sf_dir).fact()


def warehouse_full_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every delivery through bronze, silver, OBT and fact; report each table's rows."""
    return warehouse(spark, sf_dir).row_counts()


def _dimension(spark, sf_dir, dim) -> DataFrame:
    return warehouse(spark, sf_dir).dimension(dim)


def dim_bookings_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of bookings after the last run."""
    return _dimension(spark, sf_dir, "dim_bookings")


def dim_listings_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of listings after the last run."""
    return _dimension(spark, sf_dir, "dim_listings")


def dim_hosts_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of hosts after the last run."""
    return _dimension(spark, sf_dir, "dim_hosts")


def snapshot_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions, open versions and keys of each history after the last run."""
    wh = warehouse(spark, sf_dir)
    out = None
    for dim in DIMENSIONS:
        key = models.DIMENSION_FEEDS[dim]["key"]
        h = wh.dimension(dim)
        row = h.agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("valid_to") == H.ts_literal(H.OPEN_END)).alias("open_versions"),
            F.count_distinct(key).alias("keys"),
        ).select(F.lit(dim).alias("dimension"), "versions", "open_versions", "keys")
        out = row if out is None else out.unionByName(row)
    return out


HOSTS_AS_OF = "2023-07-01 00:00:00"


def dim_hosts_as_of(spark: SparkSession, sf_dir: str, t: str = HOSTS_AS_OF) -> DataFrame:
    """Each host's attributes as they stood at time ``t``."""
    h = _dimension(spark, sf_dir, "dim_hosts")
    return H.as_of(h, t).select(
        "host_id", "host_name", "host_since", "is_superhost", "response_rate_quality", "valid_from"
    )


def booking_status_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count of status transitions between consecutive versions of each booking."""
    t = H.transitions(_dimension(spark, sf_dir, "dim_bookings"), "booking_id", "booking_status")
    return t.groupBy(F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"))


def listing_tag_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count of price band moves between consecutive versions of each listing."""
    t = H.transitions(_dimension(spark, sf_dir, "dim_listings"), "listing_id", "price_per_night_tag")
    return t.groupBy(F.col("from_value").alias("from_tag"), F.col("to_value").alias("to_tag")).agg(
        F.count(F.lit(1)).alias("moves"))


def superhost_status_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hosts gaining or losing superhost status per month of the later version."""
    t = H.transitions(_dimension(spark, sf_dir, "dim_hosts"), "host_id", "is_superhost")
    before, after = F.coalesce("from_value", F.lit(False)), F.coalesce("to_value", F.lit(False))
    change = F.when(~before & after, "gained").when(before & ~after, "lost")
    return (
        t.select(F.date_format("to_time", "yyyy-MM").alias("month"), change.alias("change"))
        .where(F.col("change").isNotNull())
        .groupBy("month", "change")
        .agg(F.count(F.lit(1)).alias("hosts"))
    )
