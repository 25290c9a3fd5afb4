"""The stored, run-by-run warehouse on small built deliveries."""

import os
from copy import deepcopy

import duckdb
import pytest

from pyspark.sql import functions as F

from lodgeflow.operators.compare import differing_rows
from lodgeflow.operators.history import corrected_versions
from lodgeflow.operators.incremental import depends_on
from lodgeflow.operators.profile import column_profile
from lodgeflow.plans import builds, history_sql, model_sql, replay
from lodgeflow.plans.backlog import closed_versions, silver_versions
from lodgeflow.plans.warehouse import DIMENSIONS, ENTITIES, Warehouse
from lodgeflow.sources.publish import write_table
from lodgeflow.sources.schemas import HISTORY_FEEDS, KEYS
from lodgeflow.sources.staging import scan_source
from tests.builders import write_staged


def norm(rows):
    def one(v):
        if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float, bool)):
            return float(v)
        return v
    return sorted((tuple(one(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def staged_dir(spark, tmp_path_factory):
    return write_staged(spark, str(tmp_path_factory.mktemp("staged")))


def new_warehouse(spark, staged_dir, root):
    return Warehouse(spark, root, {e: scan_source(spark, staged_dir, e) for e in ENTITIES})


def duck(staged_dir):
    con = duckdb.connect()
    for name in ENTITIES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(staged_dir, name + '.parquet')}')")
    return con


def test_full_build_matches_one_pass_plan_and_sql(spark, staged_dir, scratch_dir):
    wh = new_warehouse(spark, staged_dir, os.path.join(scratch_dir, "wh")).run_all()
    con = duck(staged_dir)
    for e in ENTITIES:
        assert norm(wh.bronze(e).collect()) == norm(replay.bronze(spark, staged_dir, e).collect())
        assert norm(wh.silver(e).collect()) == norm(replay.silver(spark, staged_dir, e).collect())
    assert norm(wh.obt().collect()) == norm(con.execute(model_sql.OBT_SQL).fetchall())
    assert norm(wh.fact().collect()) == norm(con.execute(model_sql.FACT_SQL).fetchall())
    for dim, sql in zip(DIMENSIONS, (history_sql.DIM_BOOKINGS_SNAPSHOT_SQL, history_sql.DIM_LISTINGS_SNAPSHOT_SQL,
                                     history_sql.DIM_HOSTS_SNAPSHOT_SQL)):
        assert norm(wh.dimension(dim).collect()) == norm(con.execute(sql).fetchall())
    counts = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    # Booking 108 ties the mark and 109 has no timestamp, so neither loads; the NULL key loads
    # into bronze but not silver.
    assert counts["bronze_bookings"] == 13 and counts["silver_bookings"] == 9 and counts["obt"] == 9


def test_first_build_writes_every_table_once(spark, staged_dir, scratch_dir):
    wh = new_warehouse(spark, staged_dir, os.path.join(scratch_dir, "wh")).run_all()
    assert [r.run for r in wh.records()] == [3]
    for table in ("silver_bookings", "obt", "fact", "dim_bookings"):
        assert os.listdir(os.path.join(scratch_dir, "wh", table)) == ["run-000003"]


def test_newest_delivery_runs_alone_after_a_build_of_all(spark, staged_dir, scratch_dir):
    stepwise = new_warehouse(spark, staged_dir, os.path.join(scratch_dir, "steps")).run_all(upto=2).run_all()
    built = builds.warehouse(spark, staged_dir)
    assert norm(builds.warehouse_incremental_run(spark, staged_dir).collect()) == norm(stepwise.last_changes().collect())
    assert [r.run for r in built.records()] == [3] and [r.run for r in stepwise.records()] == [2, 3]


def test_history_of_built_rows(spark, staged_dir, scratch_dir):
    wh = new_warehouse(spark, staged_dir, os.path.join(scratch_dir, "wh")).run_all()
    hosts = sorted((r.host_id, str(r.valid_from), str(r.valid_to)) for r in wh.dimension("dim_hosts").collect())
    # Host 2 re-sent later closes its first version; host 6 ties the mark and never loads;
    # host 99 is unknown and host 5 appears once a booking reaches its listing.
    assert (2, "2024-01-01 00:00:00", "2024-04-01 00:00:00") in hosts
    assert (2, "2024-04-01 00:00:00", "9999-12-31 00:00:00") in hosts
    assert not any(h[0] in (6, 99) for h in hosts)
    assert any(h[0] == 5 for h in hosts)
    listings = [r for r in wh.dimension("dim_listings").collect() if r.listing_id == 10]
    assert len(listings) == 2


def test_restart_and_repeat_change_nothing(spark, staged_dir, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    first = new_warehouse(spark, staged_dir, root).run_all(upto=1)
    assert [r.run for r in first.records()] == [1]
    # A stop in the middle of run 2: bronze of run 2 is written but the run never commits.
    stopped = deepcopy(first.current())
    stopped.run = 2
    first._append_bronze(stopped, "bookings", first.staging["bookings"].where("delivery_no = 2"), False)
    resumed = new_warehouse(spark, staged_dir, root).run_all()
    assert [r.run for r in resumed.records()] == [1, 2, 3]
    full = new_warehouse(spark, staged_dir, os.path.join(scratch_dir, "clean")).run_all()
    for e in ENTITIES:
        assert norm(resumed.bronze(e).collect()) == norm(full.bronze(e).collect())
        assert norm(resumed.silver(e).collect()) == norm(full.silver(e).collect())
    for dim in DIMENSIONS:
        assert norm(resumed.dimension(dim).collect()) == norm(full.dimension(dim).collect())
    again = new_warehouse(spark, staged_dir, root).run_all()
    assert [r.run for r in again.records()] == [1, 2, 3]
    assert norm(again.obt().collect()) == norm(full.obt().collect())


def test_obt_split_of_hot_keys_keeps_every_row(spark):
    from lodgeflow.plans import models
    from tests.conftest import data_dir

    folder = data_dir("odd")
    b, l, h = (replay.silver(spark, folder, e) for e in ("bookings", "listings", "hosts"))
    b = b.withColumn("listing_id", F.when(F.col("booking_id") % 9 != 0, F.col("listing_id")))  # some have no listing
    plain = models.obt(b, l, h, rows_per_task=10**9)
    # A tiny task size makes many keys hot and splits each over many tasks.
    split = models.obt(b, l, h, rows_per_task=7)
    assert norm(split.collect()) == norm(plain.collect())
    assert split.count() == b.count()


def test_a_changed_key_rewrites_one_bucket(spark, staged_dir, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), {e: scan_source(spark, staged_dir, e) for e in ENTITIES}, rows_per_bucket=2)
    wh.run_all()
    assert norm(wh.silver("bookings").collect()) == norm(replay.silver(spark, staged_dir, "bookings").collect())
    before = wh.current()
    # A made-up host is sent once more, later than all others.
    host = wh.staging["hosts"].where("host_id = 3").limit(1).withColumn("created_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    after = wh.run_delivery(4, {e: host if e == "hosts" else wh.staging[e].limit(0) for e in ENTITIES})
    assert before.buckets["silver_hosts"] > 1 and after.buckets == before.buckets
    for table in ("silver_hosts", "dim_hosts"):
        changed = [p for p, f in after.folders[table].items() if before.folders[table].get(p) != f and not p.startswith("closed")]
        assert len(changed) == 1
    assert after.folders["silver_bookings"] == before.folders["silver_bookings"]
    [row] = [r for r in wh.last_changes().collect() if r.table_name == "silver_hosts"]
    assert (row.rows_before, row.rows_after, row.rows_replaced) == (5, 5, 1)
    assert wh.dimension("dim_hosts").where("host_id = 3").count() == 3


def test_refresh_repairs_what_the_mark_kept_out(spark, staged_dir, scratch_dir):
    wh = new_warehouse(spark, staged_dir, os.path.join(scratch_dir, "wh")).run_all()
    old = norm(wh.silver("bookings").collect())
    fresh = wh.fork(os.path.join(scratch_dir, "fresh")).refresh()
    found = differing_rows(wh.silver("bookings"), fresh.silver("bookings"), "booking_id", "created_at", "missing", changed="stale")
    assert {(r.record_id, r.change, r.created_at_before) for r in found.collect()} == {(108, "missing", None), (109, "missing", None)}
    assert norm(wh.silver("bookings").collect()) == old and fresh.obt().count() == len(old) + 2
    assert fresh.bronze("bookings").count() == wh.staging["bookings"].count()


def test_shuffles_of_a_build_are_removed(spark, staged_dir, scratch_dir):
    def shuffled():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}

    before = shuffled()
    new_warehouse(spark, staged_dir, os.path.join(scratch_dir, "wh")).run_all()
    assert not shuffled() - before


def test_only_disputed_rows_are_compared_whole(spark, staged_dir, scratch_dir):
    staging = {e: scan_source(spark, staged_dir, e) for e in ENTITIES}
    whole = Warehouse(spark, os.path.join(scratch_dir, "all"), staging).run_all()
    for batch in (1, 2, 3):
        others = {e: df.where(F.col("delivery_no") != batch) for e, df in staging.items()}
        without = Warehouse(spark, os.path.join(scratch_dir, f"without-{batch}"), others).run_all()
        for e in ENTITIES:
            args = whole.silver(e), without.silver(e), KEYS[e], "created_at"
            found = differing_rows(*args, within=depends_on(staging[e], batch))
            assert norm(found.collect()) == norm(differing_rows(*args).collect())


def test_column_profile(spark, scratch_dir):
    rows = spark.range(30000).selectExpr("id AS Id", "if(id % 3 = 0, null, id % 2 = 0) AS flag", "if(id < 9, '', ' ') AS text")
    stored = write_table(rows, scratch_dir, "t", " gold ")
    found = {r.column_name: tuple(r)[1:] for r in column_profile(stored).collect()}
    assert found["flag"] == (2, 30000, 10000, 2) and found["text"] == (3, 30000, 0, 2)
    assert abs(found["id"][3] - 30000) < 1500 and os.path.isdir(os.path.join(scratch_dir, "gold", "t"))
    assert [r.distinct_values for r in column_profile(stored.limit(0)).collect()] == [0, 0, 0]
    # Values are hashed as they are stored; making texts of them took most of the time.
    assert "as string" not in column_profile(stored)._jdf.queryExecution().optimizedPlan().toString()


def test_booking_history_follows_from_stored_versions_without_a_shuffle(spark, staged_dir, scratch_dir):
    wh = new_warehouse(spark, staged_dir, os.path.join(scratch_dir, "wh")).run_all()
    [folder] = {os.path.dirname(f) for f in wh.current().folders["dim_bookings"].values()}
    stored = spark.read.parquet(folder)
    assert not {"scd_id", "updated_at", "valid_from"} & set(stored.columns)
    versions = silver_versions(wh.bronze("bookings"), "bookings", buckets=2)
    path = os.path.join(scratch_dir, "versions")
    versions.write.parquet(path)
    history = closed_versions(spark.read.parquet(path), HISTORY_FEEDS["dim_bookings"], 2).drop("bucket")
    assert "Exchange" not in history._jdf.queryExecution().executedPlan().toString()
    assert norm(history.collect()) == norm(wh.dimension("dim_bookings").collect())


def test_corrected_versions_are_found_without_their_ids(spark, staged_dir, scratch_dir):
    wh = new_warehouse(spark, staged_dir, os.path.join(scratch_dir, "wh")).run_all()
    history = wh.dimension("dim_hosts")
    later = history.withColumn("host_name", F.when(F.col("host_id") == 3, "Renamed").otherwise(F.col("host_name")))
    found = corrected_versions(history.where("host_id <> 2"), later)
    assert "md5" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.record_id, r.change) for r in found.collect()} == {(2, "added"), (3, "changed")}
