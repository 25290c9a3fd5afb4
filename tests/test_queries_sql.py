"""Jobs against their DuckDB statements on the smallest scale and on the odd tables."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import (analyses, builds, checks, checks_sql, cube, dashboard_sql, history_sql, landing_jobs, market,
                             model_sql, reports, restatement, staging_reports, stays)
from lodgeflow.plans.warehouse import ENTITIES
from tests.conftest import data_dir

# Jobs that read only staged tables or plan the warehouse in the same job.
PLANNED = {
    "latest_bookings_from_staging": (staging_reports.latest_bookings_from_staging,
                                     checks_sql.LATEST_BOOKINGS_FROM_STAGING_SQL),
    "repeated_rows_report": (staging_reports.repeated_rows_report, checks_sql.REPEATED_ROWS_REPORT_SQL),
    "bronze_load_audit": (staging_reports.bronze_load_audit, checks_sql.BRONZE_LOAD_AUDIT_SQL),
    "late_rows_skipped": (staging_reports.late_rows_skipped, checks_sql.LATE_ROWS_SKIPPED_SQL),
    "host_name_cleaning": (market.host_name_cleaning, checks_sql.HOST_NAME_CLEANING_SQL),
    "monthly_revenue_by_status": (market.monthly_revenue_by_status, checks_sql.MONTHLY_REVENUE_BY_STATUS_SQL),
    "city_market_summary": (market.city_market_summary, checks_sql.CITY_MARKET_SUMMARY_SQL),
    "host_portfolio": (market.host_portfolio, checks_sql.HOST_PORTFOLIO_SQL),
    "top_hosts_by_bookings": (market.top_hosts_by_bookings, checks_sql.TOP_HOSTS_BY_BOOKINGS_SQL),
    "property_room_mix": (market.property_room_mix, checks_sql.PROPERTY_ROOM_MIX_SQL),
    "hot_listing_skew_report": (market.hot_listing_skew_report, checks_sql.HOT_LISTING_SKEW_REPORT_SQL),
    "silver_listings_truncate_tags": (market.silver_listings_truncate_tags, checks_sql.SILVER_LISTINGS_TRUNCATE_TAGS_SQL),
    "source_amount_rule": (checks.source_amount_rule, checks_sql.SOURCE_AMOUNT_RULE_SQL),
    "key_uniqueness_check": (checks.key_uniqueness_check, checks_sql.KEY_UNIQUENESS_CHECK_SQL),
    "null_key_check": (checks.null_key_check, checks_sql.NULL_KEY_CHECK_SQL),
    "orphan_references": (checks.orphan_references, checks_sql.ORPHAN_REFERENCES_SQL),
    "source_freshness": (checks.source_freshness, checks_sql.SOURCE_FRESHNESS_SQL),
    "nights_five_bookings": (analyses.nights_five_bookings, checks_sql.NIGHTS_FIVE_BOOKINGS_SQL),
    "nights_not_five_bookings": (analyses.nights_not_five_bookings, checks_sql.NIGHTS_NOT_FIVE_BOOKINGS_SQL),
    "booking_columns_projection": (analyses.booking_columns_projection, checks_sql.BOOKING_COLUMNS_PROJECTION_SQL),
    "report_base": (reports.report_base, dashboard_sql.REPORT_BASE_SQL),
    "filter_options": (reports.filter_options, dashboard_sql.FILTER_OPTIONS_SQL),
    "record_counts": (reports.record_counts, dashboard_sql.RECORD_COUNTS_SQL),
    "dashboard_kpis": (reports.dashboard_kpis, dashboard_sql.DASHBOARD_KPIS_SQL),
    "kpis_filtered": (reports.kpis_filtered, dashboard_sql.KPIS_FILTERED_SQL),
    "monthly_booking_trend": (reports.monthly_booking_trend, dashboard_sql.MONTHLY_BOOKING_TREND_SQL),
    "monthly_trend_by_segment": (reports.monthly_trend_by_segment, dashboard_sql.MONTHLY_TREND_BY_SEGMENT_SQL),
    "price_by_bedrooms": (reports.price_by_bedrooms, dashboard_sql.PRICE_BY_BEDROOMS_SQL),
    "segment_share": (reports.segment_share, dashboard_sql.SEGMENT_SHARE_SQL),
    "price_spread_box": (reports.price_spread_box, dashboard_sql.PRICE_SPREAD_BOX_SQL),
    "price_density_violin": (reports.price_density_violin, dashboard_sql.PRICE_DENSITY_VIOLIN_SQL),
    "superhost_pricing": (reports.superhost_pricing, dashboard_sql.SUPERHOST_PRICING_SQL),
    "response_quality_share": (reports.response_quality_share, dashboard_sql.RESPONSE_QUALITY_SHARE_SQL),
    "host_tenure_price": (reports.host_tenure_price, dashboard_sql.HOST_TENURE_PRICE_SQL),
    "segment_summary": (reports.segment_summary, dashboard_sql.SEGMENT_SUMMARY_SQL),
    "listing_occupancy": (stays.listing_occupancy, stays.LISTING_OCCUPANCY_SQL),
    "raw_records": (reports.raw_records, dashboard_sql.RAW_RECORDS_SQL),
    "dashboard_cube": (cube.dashboard_cube, cube.DASHBOARD_CUBE_SQL),
    "revenue_restatement": (restatement.revenue_restatement, restatement.REVENUE_RESTATEMENT_SQL),
}

# Jobs over the stored warehouse, which they build delivery by delivery first.
STORED = {
    "bronze_bookings_load": (builds.bronze_bookings_load, model_sql.BRONZE_BOOKINGS_SQL),
    "bronze_listings_load": (builds.bronze_listings_load, model_sql.BRONZE_LISTINGS_SQL),
    "bronze_hosts_load": (builds.bronze_hosts_load, model_sql.BRONZE_HOSTS_SQL),
    "silver_bookings_build": (builds.silver_bookings_build, model_sql.SILVER_BOOKINGS_SQL),
    "silver_listings_build": (builds.silver_listings_build, model_sql.SILVER_LISTINGS_SQL),
    "silver_hosts_build": (builds.silver_hosts_build, model_sql.SILVER_HOSTS_SQL),
    "obt_build": (builds.obt_build, model_sql.OBT_SQL),
    "fact_build": (builds.fact_build, model_sql.FACT_SQL),
    "dim_bookings_snapshot": (builds.dim_bookings_snapshot, history_sql.DIM_BOOKINGS_SNAPSHOT_SQL),
    "dim_listings_snapshot": (builds.dim_listings_snapshot, history_sql.DIM_LISTINGS_SNAPSHOT_SQL),
    "dim_hosts_snapshot": (builds.dim_hosts_snapshot, history_sql.DIM_HOSTS_SNAPSHOT_SQL),
    "snapshot_run": (builds.snapshot_run, history_sql.SNAPSHOT_RUN_SQL),
    "dim_hosts_as_of": (builds.dim_hosts_as_of, history_sql.DIM_HOSTS_AS_OF_SQL),
    "booking_status_changes": (builds.booking_status_changes, history_sql.BOOKING_STATUS_CHANGES_SQL),
    "listing_tag_changes": (builds.listing_tag_changes, history_sql.LISTING_TAG_CHANGES_SQL),
    "superhost_status_changes": (builds.superhost_status_changes, history_sql.SUPERHOST_STATUS_CHANGES_SQL),
    "bookings_with_history": (stays.bookings_with_history, stays.BOOKINGS_WITH_HISTORY_SQL),
    # Reports again, now reading the stored tables.
    "segment_summary_stored": (reports.segment_summary, dashboard_sql.SEGMENT_SUMMARY_SQL),
    "host_portfolio_stored": (market.host_portfolio, checks_sql.HOST_PORTFOLIO_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


_CONS = {}


def duck(folder):
    if folder not in _CONS:
        con = duckdb.connect()
        for t in ("bookings", "listings", "hosts", "landing_lines"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
        _CONS[folder] = con
    return _CONS[folder]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PLANNED))
def test_planned_job_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    fn, sql = PLANNED[name]
    assert rows_of(fn(spark, folder).collect()) == rows_of(duck(folder).execute(sql).fetchall())


def test_the_newest_delivery_is_loaded_alone(spark):
    folder = data_dir("sf0.001")
    changes = {r.table_name: tuple(r)[1:] for r in builds.warehouse_incremental_run(spark, folder).collect()}
    con = duck(folder)
    early = duckdb.connect()
    for t in ENTITIES:
        early.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}') WHERE delivery_no < 48")
    silver = {e: getattr(model_sql, f"SILVER_{e.upper()}_SQL") for e in ENTITIES}
    for e in ENTITIES:
        key = f"{e[:-1]}_id"
        before, after = ({r[0] for r in c.execute(silver[e]).fetchall()} for c in (early, con))
        loaded = {r[0] for r in con.execute(f"SELECT {key} FROM ({getattr(model_sql, f'BRONZE_{e.upper()}_SQL')}) WHERE delivery_no = 48").fetchall()}
        assert changes[f"silver_{e}"] == (len(before), len(after), len(before & loaded))
        counts = [c.execute(f"SELECT count(*) FROM ({getattr(model_sql, f'BRONZE_{e.upper()}_SQL')})").fetchone()[0] for c in (early, con)]
        assert changes[f"bronze_{e}"] == (*counts, 0)
    assert changes["obt"] == changes["fact"] == (*changes["silver_bookings"][:2], None)
    assert {r.table_name: tuple(r)[1:] for r in builds.warehouse_incremental_run(spark, folder).collect()} == changes


@pytest.mark.parametrize("name", list(STORED))
def test_stored_job_matches_sql(spark, name):
    folder = data_dir("sf0.001")
    fn, sql = STORED[name]
    assert rows_of(fn(spark, folder).collect()) == rows_of(duck(folder).execute(sql).fetchall())


def test_dq_suite_statuses(spark):
    rows = {r.check_name: r for r in checks.dq_test_suite(spark, data_dir("sf0.001")).collect()}
    assert len(rows) == 12
    amount = rows["booking_amount_min"]
    assert amount.severity == "warn" and amount.failures > 0 and amount.status == "warn"
    assert rows["unique_booking_id"].status == "pass" and rows["not_null_host_id"].status == "pass"
    orphans = checks.orphan_references(spark, data_dir("sf0.001"))
    assert rows["relationships_booking_listing"].failures == orphans.where("relation = 'bookings.listing_id'").count()
    assert all(r.status == ("pass" if r.failures == 0 else r.severity) for r in rows.values())


def test_full_refresh_lists_what_the_marks_kept_out(spark):
    folder, con = data_dir("sf0.001"), duck(data_dir("sf0.001"))
    got = rows_of(builds.warehouse_full_refresh(spark, folder).collect())
    expected = []
    for e in ENTITIES:
        loaded = getattr(model_sql, f"SILVER_{e.upper()}_SQL")
        fresh = loaded.replace("delivery_no = 1 AS first_run", "true AS first_run")
        rows = [{r[0]: r for r in con.execute(sql).fetchall()} for sql in (loaded, fresh)]
        expected += [(e, k, "stale" if k in rows[0] else "missing", rows[0][k][-1] if k in rows[0] else None, r[-1])
                     for k, r in rows[1].items() if rows[0].get(k) != r]
    assert got == rows_of(expected) and len(got) > 0


def test_landed_files_reach_the_one_big_table_once(spark, scratch_dir):
    folder = data_dir("sf0.001")
    got = rows_of(landing_jobs.landing_to_warehouse_run(spark, folder).collect())
    con = duckdb.connect()
    for e in ENTITIES:
        landed = landing_jobs.landing_deliveries(landing_jobs.landing_lines(spark, folder), e).withColumn("delivery_no", F.lit(49))
        landed.write.parquet(os.path.join(scratch_dir, e))
        con.execute(f"CREATE VIEW {e} AS SELECT * FROM read_parquet('{os.path.join(folder, e + '.parquet')}') UNION ALL BY NAME "
                    f"SELECT * FROM read_parquet('{scratch_dir}/{e}/*.parquet')")
    assert got == rows_of(con.execute(model_sql.OBT_SQL).fetchall())
    assert rows_of(landing_jobs.landing_to_warehouse_run(spark, folder).collect()) == got


def test_every_table_is_profiled(spark):
    folder = data_dir("sf0.001")
    rows = builds.warehouse_column_profile(spark, folder).collect()
    assert len(rows) == 3 * 2 + 9 + 11 + 6 + 10 + 12 + 7 + 27 + 13 + 8 + 11 + 10
    obt = {r.column_name: r for r in rows if r.table_name == "obt"}
    for name, r in obt.items():
        exact = duck(folder).execute(f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM ({model_sql.OBT_SQL})").fetchone()
        assert (r.row_count, r.null_count) == exact[:2] and abs(r.distinct_values - exact[2]) <= 0.05 * exact[2]
