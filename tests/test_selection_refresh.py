"""The dashboard of a narrowed selection against its single reports."""

from lodgeflow.plans import dashboard as D
from lodgeflow.plans import reports, selection_refresh
from tests.conftest import data_dir


def test_every_report_of_the_selection_is_listed_once(spark, scratch_dir):
    base = reports.base(spark, data_dir("odd")).persist()
    filters = D.Filters(segments=("medium", "high"), bedrooms=(1, 3))
    rows = selection_refresh.refresh_selection(base, filters, f"{scratch_dir}/out").collect()
    found = {(r.report, r.row_key, r.measure): r.value if r.label is None else r.label for r in rows}
    assert len(found) == len(rows)
    selection = D.apply_filters(base, filters)
    kpis = D.kpis(selection).first().asDict()
    assert {m: found["dashboard_kpis", "", m] for m in kpis} == kpis
    assert found["record_counts", "", "total"] == base.count() and found["record_counts", "", "shown"] == selection.count()
    for r in D.segment_summary(selection).collect():
        assert found["segment_summary", f"{r.price_per_night_tag}|{r.superhost_label}", "bookings"] == r.bookings
    assert found["filter_options", "low", "price_tags"] == "low"
    assert spark.read.parquet(f"{scratch_dir}/out/records").count() == selection.count()
