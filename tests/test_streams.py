"""Streamed loads over built deliveries: results equal the batch loads, and a stopped
stream resumes without applying a delivery twice."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import replay
from lodgeflow.sources.schemas import STAGING_SCHEMAS
from lodgeflow.sources.staging import scan_source
from lodgeflow.streaming.loads import BronzeStream, HostHistoryStream, SilverStream
from tests.builders import HOSTS, write_staged


def norm(rows):
    def one(v):
        if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float, bool)):
            return float(v)
        return v
    return sorted((tuple(one(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def staged_dir(spark, tmp_path_factory):
    return write_staged(spark, str(tmp_path_factory.mktemp("staged")))


def test_bronze_and_silver_streams_resume_and_match_batch_loads(spark, staged_dir, scratch_dir):
    staged = scan_source(spark, staged_dir, "bookings")
    root = os.path.join(scratch_dir, "bronze")
    BronzeStream(spark, staged, root).run([1, 2])
    resumed = BronzeStream(spark, staged, root).run([1, 2, 3])
    assert norm(resumed.result().collect()) == norm(replay.bronze(spark, staged_dir, "bookings").collect())
    again = BronzeStream(spark, staged, root).run([1, 2, 3])
    assert again.result().count() == resumed.result().count()

    silver_root = os.path.join(scratch_dir, "silver")
    SilverStream(spark, resumed.table, silver_root).run([1])
    silver = SilverStream(spark, resumed.table, silver_root).run([1, 2, 3])
    assert norm(silver.result().collect()) == norm(replay.silver(spark, staged_dir, "bookings").collect())


def test_silver_stream_rewrites_rows_a_few_times_only(spark, scratch_dir):
    days = [dt.datetime(2024, 1, d) for d in range(1, 17)]
    # Each delivery brings 20 new bookings and changes 5 of every earlier one.
    rows = [(i, d, day) for d, day in enumerate(days, 1) for k in range(d) for i in range(20 * k, 20 * k + (20 if k == d - 1 else 5))]
    staged = spark.createDataFrame(rows, "booking_id long, delivery_no int, created_at timestamp_ntz")
    staged = staged.select(*[(F.col(f.name) if f.name in staged.columns else F.col("delivery_no") if f.name == "nights_booked"
                              else F.lit(None)).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMAS["bookings"]])
    bronze = os.path.join(scratch_dir, "bronze")
    staged.write.partitionBy("delivery_no").parquet(bronze)
    silver = SilverStream(spark, bronze, os.path.join(scratch_dir, "silver")).run(list(range(1, 17)))
    newest = {i: d for i, d, _ in rows}
    assert {r.booking_id: r.nights_booked for r in silver.result().collect()} == newest and silver.result().count() == len(newest)
    written = sum(spark.read.parquet(os.path.join(silver.root, f"run={d}")).count() for d in range(1, 17))
    assert written < 2 * len(rows)
    silver.apply(16)
    assert silver.result().count() == len(newest)


def brute_host_history(rows):
    """Per delivery, newest row per host, then the timestamp rule against the open version."""
    end = dt.datetime(9999, 12, 31)
    versions = {}
    for d in sorted({r[6] for r in rows}):
        batch = {}
        for r in rows:
            if r[6] != d or r[0] is None or r[5] is None:
                continue
            rank = tuple((x is not None, x) for x in (r[5], r[1], r[2], r[3], r[4], r[6], r[7]))
            if r[0] not in batch or rank > batch[r[0]][0]:
                batch[r[0]] = (rank, r)
        for key, (_, r) in batch.items():
            hist = versions.setdefault(key, [])
            if hist and r[5] <= hist[-1][5]:
                continue
            if hist:
                hist[-1] = hist[-1][:6] + (r[5],)
            hist.append((r[0], r[1], r[2], r[3], r[4], r[5], end))
    return sorted(v for hist in versions.values() for v in hist)


def test_host_history_stream_matches_brute_force(spark, staged_dir, scratch_dir):
    staged = scan_source(spark, staged_dir, "hosts")
    root = os.path.join(scratch_dir, "history")
    HostHistoryStream(spark, staged, root).run([1])
    out = HostHistoryStream(spark, staged, root).run([1, 2, 3]).result()
    assert sorted(tuple(r) for r in out.collect()) == brute_host_history(HOSTS)
