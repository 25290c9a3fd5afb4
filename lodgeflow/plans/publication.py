"""What the warehouse hands to others after each delivery: tested bookings and a feed of changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import quality as Q
from lodgeflow.plans import builds, obt_states
from lodgeflow.plans.backlog import STILL_THERE
from lodgeflow.plans.checks import MIN_BOOKING_AMOUNT
from lodgeflow.plans.warehouse import ENTITIES
from lodgeflow.sources.publish import stored_once
from lodgeflow.sources.schemas import KEYS


def tests_by_delivery(staged_bookings: DataFrame, versions: dict[str, DataFrame], listed: DataFrame, moved: DataFrame, last: int) -> DataFrame:
    """Results of the data tests after each delivery: ``delivery_no, check_name, failures, severity, status``.

    The amount rule covers the staged rows so far and only warns; all others test the silver tables as they then stood.
    """
    low = staged_bookings.where(F.col("booking_amount") < MIN_BOOKING_AMOUNT).select("delivery_no", F.lit(1).alias("failures"))
    amounts = obt_states.running_totals(low, last, "failures").select(
        "delivery_no", F.lit("booking_amount_min").alias("check_name"), "failures")
    orphans = obt_states.moves(listed.where("listing_known"), "listing_id", obt_states.broken_reference())
    parts = [amounts, *[obt_states.key_failures(versions[e], KEYS[e], last) for e in ENTITIES],
             obt_states.reference_failures(moved, obt_states.LISTING_TEST, last),
             obt_states.reference_failures(orphans, obt_states.HOST_TEST, last)]
    severity = F.when(F.col("check_name") == "booking_amount_min", Q.WARN).otherwise(Q.ERROR)
    return reduce(DataFrame.unionByName, parts).select(
        "*", severity.alias("severity"), F.when(F.col("failures") == 0, Q.PASS).otherwise(severity).alias("status"))


def run_outcomes(results: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per delivery: whether an error marks its run as failed, the tests behind it, and the rows published."""
    def names(status: str):
        return F.array_sort(F.collect_list(F.when(F.col("status") == status, F.col("check_name"))))

    tests = results.groupBy("delivery_no").agg(names(Q.ERROR).alias("failed_checks"), names(Q.WARN).alias("warned_checks"))
    return tests.join(rows, "delivery_no").withColumn("failed", F.size("failed_checks") > 0)


def tested_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test the warehouse after every delivery and publish the bookings whose listing and host are known.

    Four tables lie beside the warehouse for each last run: ``results`` of the tests, ``held`` bookings with the test that
    each breaks, ``published`` rows of the one big table, and ``runs`` with the outcome of every delivery, which is returned.
    """
    wh = builds.warehouse(spark, sf_dir)
    last = wh.current().run
    folder = f"{wh.root}-tested/run-{last:06d}"
    versions = obt_states.all_versions({e: wh.bronze(e) for e in ENTITIES})
    listed = obt_states.listing_states(versions["listings"], versions["hosts"])
    broken = obt_states.broken_reference()
    states = stored_once(obt_states.obt_states(versions["bookings"], listed).select(
        "booking_id", "listing_id", "host_id", "since", "until", broken.alias("check_name")), f"{folder}/states")
    moved = stored_once(obt_states.moves(states, "booking_id", F.col("check_name")), f"{folder}/moves")
    results = stored_once(tests_by_delivery(wh.staging["bookings"], versions, listed, moved, last), f"{folder}/results")
    held = stored_once(states.where((F.col("until") == STILL_THERE) & F.col("check_name").isNotNull()).drop("since", "until"),
                       f"{folder}/held")
    stored_once(wh.obt().join(held, "booking_id", "left_anti"), f"{folder}/published")
    runs = stored_once(run_outcomes(results, obt_states.held_and_published(moved, last)), f"{folder}/runs")
    return runs.select("delivery_no", "failed_checks", "warned_checks", "published_rows", "held_rows", "released_rows")


def obt_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of the one big table that a delivery inserted or updated, from a stored feed.

    Each run of the warehouse adds one part to the feed, with the deliveries that it loaded.  A part is written once; one
    that was stopped is written anew.
    """
    wh = builds.warehouse(spark, sf_dir)
    bronze, parts, before = {e: wh.bronze(e) for e in ENTITIES}, [], 0
    for run in (r.run for r in wh.records()):
        part = obt_states.change_feed({e: df.where(F.col("delivery_no") <= run) for e, df in bronze.items()}, before)
        parts.append(stored_once(part, f"{wh.root}-feed/run-{run:06d}"))
        before = run
    return reduce(DataFrame.unionByName, parts)
