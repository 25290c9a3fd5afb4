"""Report properties that the SQL comparisons do not cover: approximations, display text,
order, and the shape of the plans."""

import bisect

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import dashboard as D
from lodgeflow.plans import market, replay, reports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def selection(spark):
    return D.apply_filters(D.report_base(replay.obt(spark, data_dir("odd")))).cache()


def within_rank(prices, value, q, tolerance=0.01):
    """True when ``value`` is a price whose rank is within tolerance*n of rank q*n."""
    n = len(prices)
    lo, hi = bisect.bisect_left(prices, value), bisect.bisect_right(prices, value)
    if lo == hi:
        return False
    target = q * n
    if lo <= target <= hi - 1:
        return True
    return min(abs(lo - target), abs(hi - 1 - target)) <= tolerance * n + 1


def test_kpis_approx_close_to_exact(spark, selection):
    exact = D.kpis(selection).first()
    approx = D.kpis_approx(selection).first()
    assert approx.total_bookings == exact.total_bookings
    assert approx.avg_price == exact.avg_price and approx.superhost_rate == exact.superhost_rate
    assert abs(approx.unique_hosts - exact.unique_hosts) <= 0.05 * exact.unique_hosts
    prices = sorted(float(r[0]) for r in selection.where("price_per_night IS NOT NULL").select("price_per_night").collect())
    assert within_rank(prices, approx.median_price, 0.5)


def test_segment_summary_approx_medians(spark, selection):
    exact = {(r[0], r[1]): r for r in D.segment_summary(selection).collect()}
    approx = {(r[0], r[1]): r for r in D.segment_summary_approx(selection).collect()}
    assert exact.keys() == approx.keys()
    for key, row in approx.items():
        assert row.bookings == exact[key].bookings and row.avg_guests == exact[key].avg_guests
        prices = sorted(float(r[0]) for r in selection.where(
            (F.col(D.TAG) == key[0]) & (F.col(D.LABEL) == key[1]) & F.col(D.PRICE).isNotNull()).select(D.PRICE).collect())
        assert (row.median_price is None) == (not prices)
        if prices:
            assert within_rank(prices, row.median_price, 0.5)


def test_price_quantiles_per_country(spark):
    out = market.price_quantiles_approx(spark, data_dir("odd")).collect()
    listings = replay.silver(spark, data_dir("odd"), "listings").where("price_per_night IS NOT NULL").collect()
    by_country = {}
    for r in listings:
        by_country.setdefault(r.country, []).append(float(r.price_per_night))
    assert {r.country for r in out} == set(by_country)
    for r in out:
        prices = sorted(by_country[r.country])
        assert r.n == len(prices)
        for q, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], [r.p10, r.p25, r.p50, r.p75, r.p90]):
            assert within_rank(prices, v, q)


def test_segment_summary_display_text(spark, selection):
    summary = D.segment_summary(selection)
    shown = {(r.segment, r.host_type): r for r in D.segment_summary_display(summary).collect()}
    for r in summary.collect():
        s = shown[(r.price_per_night_tag, r.superhost_label)]
        assert s.avg_price == ("$nan" if r.avg_price is None else f"${r.avg_price:.2f}")
        assert s.median_price == ("$nan" if r.median_price is None else f"${r.median_price:.2f}")
        assert s.avg_bedrooms == f"{r.avg_bedrooms:.1f}" and s.avg_guests == f"{r.avg_guests:.1f}"


def test_report_orders(spark, selection):
    trend = [r.booking_month for r in D.monthly_trend(selection).collect()]
    assert trend == sorted(trend)
    means = [r.avg_price for r in D.price_by_bedrooms(selection).collect()]
    present = [m for m in means if m is not None]
    assert present == sorted(present) and means[:len(present)] == present
    shares = D.segment_share(selection).collect()
    assert [r.bookings for r in shares] == sorted((r.bookings for r in shares), reverse=True)
    assert abs(sum(r.pct for r in shares) - 100.0) < 1e-9


def test_record_counts_law(spark):
    r = reports.record_counts(spark, data_dir("odd")).first()
    assert 0 < r.shown <= r.total


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm_and_push_filters(spark):
    df = reports.kpis_filtered(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters" in text and "ReadSchema" in text


def test_dashboard_refresh_covers_every_report(spark):
    out = reports.dashboard_refresh(spark, data_dir("sf0.001"))
    names = {r.report for r in out.select("report").distinct().collect()}
    assert {"filter_options", "record_counts", "kpis", "monthly_trend", "price_by_bedrooms", "segment_share",
            "price_spread", "price_density", "superhost_pricing", "response_quality_share", "host_tenure",
            "segment_summary"} <= names
    kpis = {r.metric: r.value for r in out.where("report = 'kpis'").collect()}
    exact = reports.dashboard_kpis(spark, data_dir("sf0.001")).first()
    assert kpis["total_bookings"] == exact.total_bookings and kpis["median_price"] == exact.median_price


def test_dashboard_refresh_equals_single_reports(spark, selection):
    import math

    got = {(r.report, r.item, r.metric): r.value for r in reports.refresh(
        D.report_base(replay.obt(spark, data_dir("odd")))).collect()}

    def check(report, df, keys, metrics):
        for r in df.collect():
            item = "|".join("NULL" if r[k] is None else str(r[k]) for k in keys) if keys else ""
            for m in metrics:
                want = None if r[m] is None else float(r[m])
                have = got[(report, item, m)]
                assert (have is None and want is None) or math.isclose(have, want, rel_tol=1e-9, abs_tol=1e-9), \
                    (report, item, m, have, want)

    check("kpis", D.kpis(selection), [], ["total_bookings", "unique_hosts", "avg_price", "median_price",
                                         "superhost_rate", "avg_guests"])
    check("monthly_trend", D.monthly_trend(selection), [D.MONTH], ["bookings", "avg_price"])
    check("price_by_bedrooms", D.price_by_bedrooms(selection), ["bedrooms"], ["avg_price"])
    check("segment_share", D.segment_share(selection), [D.TAG], ["bookings", "pct"])
    check("superhost_pricing", D.superhost_pricing(selection), [D.LABEL], ["avg_price", "median_price"])
    check("response_quality_share", D.response_quality_share(selection), ["response_rate_quality"], ["bookings", "pct"])
    check("host_tenure", D.host_tenure(selection), ["host_name", D.LABEL, "host_year"], ["avg_price", "bookings"])
    check("segment_summary", D.segment_summary(selection), [D.TAG, D.LABEL],
          ["bookings", "avg_price", "median_price", "avg_bedrooms", "avg_guests"])
    check("price_spread", D.price_spread(selection), [D.TAG], D.BOX_COLUMNS)


def test_filters_none_versus_empty_and_month_span():
    from lodgeflow.plans.dashboard import _month_span

    assert _month_span("2023-01", "2023-12") == ("2023-01-01 00:00:00", "2024-01-01 00:00:00")
    assert _month_span("2023-02", "2023-02") == ("2023-02-01 00:00:00", "2023-03-01 00:00:00")
    assert _month_span("2023-1", "2023-12") is None


def test_empty_segment_list_keeps_null_tags(spark):
    rows = [(None, 1, "2024-01"), ("low", 1, "2024-01"), ("high", None, "2024-02")]
    df = spark.createDataFrame(rows, f"{D.TAG} string, bedrooms int, {D.MONTH} string").withColumn(
        "booking_date", F.to_timestamp(F.concat(D.MONTH, F.lit("-01"))).cast("timestamp_ntz")).withColumn(
        D.LABEL, F.lit("Superhost"))
    assert D.apply_filters(df).count() == 1
    assert D.apply_filters(df, D.Filters(segments=())).count() == 2
    assert D.apply_filters(df, D.Filters(segments=(), bedrooms=(0, 5), months=("2024-01", "2024-01"))).count() == 2
