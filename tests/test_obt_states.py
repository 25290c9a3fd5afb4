"""States of the one big table over time, against the tables that each delivery leaves by SQL."""

import os

import duckdb
import pytest

from lodgeflow.plans import builds, history_sql, model_sql, publication, replay
from lodgeflow.plans.obt_states import all_versions, change_feed, listing_states, obt_states
from lodgeflow.sources.schemas import OBT_COLUMNS
from tests.builders import write_staged
from tests.conftest import data_dir
from tests.test_queries_sql import rows_of

ENTITIES = ("bookings", "listings", "hosts")


def connect(folder, condition="true"):
    con = duckdb.connect()
    for t in ENTITIES:
        path = os.path.join(folder, f"{t}.parquet")
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}') WHERE {condition}")
    return con


def tables_after(folder, last):
    """Rows of the one big table by booking after each delivery."""
    return [{}, *[{r[0]: r for r in connect(folder, f"delivery_no <= {d}").execute(model_sql.OBT_SQL).fetchall()}
                  for d in range(1, last + 1)]]


def expected_feed(folder, last):
    found, tables = [], tables_after(folder, last)
    for d, (old, new) in enumerate(zip(tables, tables[1:]), 1):
        for key, row in new.items():
            if key not in old:
                found.append((d, "insert", (), *row))
            elif row != old[key]:
                found.append((d, "update", tuple(c for c, a, b in zip(OBT_COLUMNS, old[key], row) if a != b), *row))
    return rows_of(found)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return write_staged(spark, str(tmp_path_factory.mktemp("staged")))


def test_feed_of_built_deliveries(spark, built):
    bronze = {e: replay.bronze(spark, built, e) for e in ENTITIES}
    expected = expected_feed(built, 3)
    assert rows_of(change_feed(bronze).collect()) == expected
    assert rows_of(change_feed(bronze, after=2).collect()) == [r for r in expected if r[0] == 3]


def test_feed_compares_before_it_joins(spark, built):
    feed = change_feed({e: replay.bronze(spark, built, e) for e in ENTITIES})
    plan = feed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Window")  # so joined rows are not shuffled again


def test_splitting_frequent_listings_keeps_every_state(spark):
    versions = all_versions({e: replay.bronze(spark, data_dir("odd"), e) for e in ENTITIES})
    listed = listing_states(versions["listings"], versions["hosts"])
    whole, split = (obt_states(versions["bookings"], listed, rows_per_task=n) for n in (10**9, 5))
    assert rows_of(split.collect()) == rows_of(whole.collect())


def test_stored_feed_holds_what_each_delivery_changed(spark):
    folder = data_dir("sf0.001")
    got = rows_of(publication.obt_change_feed(spark, folder).collect())
    assert got == expected_feed(folder, 48)
    assert rows_of(publication.obt_change_feed(spark, folder).collect()) == got


def test_bookings_are_held_back_until_listing_and_host_arrive(spark):
    folder = data_dir("sf0.001")
    rows = {r.delivery_no: r for r in publication.tested_publish(spark, folder).collect()}
    assert sorted(rows) == list(range(1, 49))
    before = set()
    for d in range(1, 49):
        con = connect(folder, f"delivery_no <= {d}")
        with_silver = "WITH " + model_sql.silver_ctes(*ENTITIES)
        orphans = {r[0] for r in con.execute(with_silver + """
            SELECT listing_id FROM silver_listings WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT host_id FROM silver_hosts)""").fetchall()}
        known = {r[0] for r in con.execute(with_silver + " SELECT listing_id FROM silver_listings").fetchall()}
        bookings = con.execute(with_silver + " SELECT booking_id, listing_id FROM silver_bookings").fetchall()
        lost = {b for b, l in bookings if l is not None and l not in known}
        held = lost | {b for b, l in bookings if l in orphans}
        failed = ["relationships_booking_listing"] * bool(lost) + ["relationships_listing_host"] * bool(orphans)
        warned = con.execute("SELECT count(*) FROM bookings WHERE booking_amount < 100").fetchone()[0] > 0
        assert tuple(rows[d]) == (d, failed, ["booking_amount_min"] * warned, len(bookings) - len(held), len(held), len(before - held))
        before = held


def test_a_delivery_is_taken_back(spark):
    folder = data_dir("sf0.001")
    got = rows_of(builds.delivery_rollback(spark, folder).collect())
    expected = []
    for e in ENTITIES:
        sql = getattr(model_sql, f"SILVER_{e.upper()}_SQL")
        old, new = ({r[0]: r for r in connect(folder, c).execute(sql).fetchall()} for c in ("true", "delivery_no <> 36"))
        for key in old.keys() | new.keys():
            a, b = old.get(key), new.get(key)
            if a != b:
                change = "added" if a is None else "removed" if b is None else "changed"
                expected.append((e, key, change, a and a[-1], b and b[-1]))
    assert got == rows_of(expected) and len(got) > 0


def test_rebuilt_histories_put_late_versions_in_their_place(spark):
    folder = data_dir("sf0.001")
    got = {(r.dimension, r.record_id, r.valid_from): tuple(r)[3:] for r in builds.history_full_refresh(spark, folder).collect()}
    con, end = connect(folder), "TIMESTAMP '9999-12-31 00:00:00'"
    for e in ENTITIES:
        key = f"{e[:-1]}_id"
        kept = {(r[0], r[1]): r[2] for r in con.execute(
            f"SELECT {key}, valid_from, valid_to FROM ({getattr(history_sql, f'DIM_{e.upper()}_SNAPSHOT_SQL')})").fetchall()}
        staged = {(r[0], r[1]): r[2] for r in con.execute(f"""
            SELECT {key}, created_at, coalesce(lead(created_at) OVER (PARTITION BY {key} ORDER BY created_at), {end})
            FROM (SELECT DISTINCT {key}, created_at FROM {e} WHERE {key} IS NOT NULL AND created_at IS NOT NULL)""").fetchall()}
        changes = {k[1:]: v for k, v in got.items() if k[0] == f"dim_{e}"}
        reached = {k for k, _ in kept} | {k for k, _ in changes}
        assert set(kept) <= set(staged) and len(changes) > 0
        for version, until in staged.items():
            if version[0] in reached:
                if version not in kept:
                    assert changes[version] == ("added", None, until)
                elif kept[version] != until:
                    assert changes[version] == ("changed", kept[version], until)
        assert all(v in staged for v in changes)
