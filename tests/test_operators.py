"""Generic operators against brute-force Python versions on small built rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.operators.history import OPEN_END, as_of, scd2_merge, transitions
from lodgeflow.operators.incremental import classify_offered, delivery_marks, replay_loads
from lodgeflow.operators.upsert import upsert

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "k bigint, v string, created_at timestamp_ntz, delivery_no int"


def ts(h):
    return None if h is None else T0 + dt.timedelta(hours=h)


def nullable_sort_key(row):
    return tuple((x is not None, x) for x in row)


def brute_latest(rows):
    best = {}
    for r in rows:
        k, rest = r[0], (r[2], r[1], r[3])
        if k is None:
            continue
        if k not in best or nullable_sort_key(rest) > nullable_sort_key(best[k][1]):
            best[k] = (r, rest)
    return sorted(v[0] for v in best.values())


def brute_loads(rows):
    """Load deliveries one at a time under the strict high-water mark."""
    table = []
    for d in sorted({r[3] for r in rows}):
        batch = [r for r in rows if r[3] == d]
        if d == 1:
            table += batch
            continue
        stamps = [r[2] for r in table if r[2] is not None]
        mark = max(stamps) if stamps else dt.datetime(1900, 1, 1)
        table += [r for r in batch if r[2] is not None and r[2] > mark]
    return table


row_strategy = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"])),
    st.one_of(st.none(), st.integers(0, 6)),
    st.integers(1, 4),
)


def test_latest_per_key_sorts_only_after_the_shuffle(spark):
    df = spark.createDataFrame([(1, "a", None)], "k int, v string, created_at timestamp_ntz")
    plan = latest_per_key(df, "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("SortAggregate") < plan.index("Exchange")


@settings(max_examples=25, deadline=None)
@given(st.lists(row_strategy, min_size=0, max_size=14))
def test_latest_per_key_matches_brute_force(spark, rows):
    rows = [(k, v, ts(h), d) for k, v, h, d in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in latest_per_key(df, "k").collect())
    assert got == brute_latest(rows)


@settings(max_examples=25, deadline=None)
@given(st.lists(row_strategy, min_size=0, max_size=14))
def test_replayed_loads_match_run_by_run_loads(spark, rows):
    rows = [(k, v, ts(h), d) for k, v, h, d in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in replay_loads(df).collect()), key=nullable_sort_key)
    assert got == sorted(brute_loads(rows), key=nullable_sort_key)


def test_marks_and_reasons_with_ties_late_and_null_rows(spark):
    # Delivery 1 has a NULL timestamp (loaded: first run); delivery 2 ties the mark and has
    # a NULL and a late row; delivery 3 has nothing new; delivery 4 moves on.
    rows = [(1, "a", ts(5), 1), (2, "a", None, 1), (3, "a", ts(5), 2), (4, "a", None, 2), (5, "a", ts(2), 2),
            (6, "a", ts(7), 2), (7, "a", ts(7), 3), (8, "a", ts(9), 4)]
    df = spark.createDataFrame(rows, SCHEMA)
    marks = {r.delivery_no: r.mark_before for r in delivery_marks(df).collect()}
    assert marks == {1: None, 2: ts(5), 3: ts(7), 4: ts(7)}
    got = {r.k: (r.appended, r.reason) for r in classify_offered(df).collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (False, "not_after_mark"), 4: (False, "null_created_at"),
                   5: (False, "not_after_mark"), 6: (True, None), 7: (False, "not_after_mark"), 8: (True, None)}


def test_upsert_replaces_whole_rows_inserts_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k bigint, v string")
    source = spark.createDataFrame([(1, "new"), (3, "added")], "k bigint, v string")
    assert sorted(tuple(r) for r in upsert(target, source, "k").collect()) == [(1, "new"), (2, "keep"), (3, "added")]
    assert sorted(tuple(r) for r in upsert(None, source, "k").collect()) == [(1, "new"), (3, "added")]


def apply_feeds(spark, feeds):
    open_rows, closed = None, []
    for feed in feeds:
        df = spark.createDataFrame(feed, "k bigint, a string, t timestamp_ntz")
        merged = scd2_merge(open_rows, df, "k", "t").collect()
        closed += [r for r in merged if r.kind == "closed"]
        open_list = [r for r in merged if r.kind == "open"]
        open_rows = spark.createDataFrame([tuple(r)[:-1] for r in open_list],
                                          "k bigint, a string, t timestamp_ntz, scd_id string, updated_at timestamp_ntz, "
                                          "valid_from timestamp_ntz, valid_to timestamp_ntz") if open_list else None
    rows = closed + (open_rows.collect() if open_rows is not None else [])
    return sorted((r.k, r.a, r.valid_from, r.valid_to) for r in rows)


def test_scd2_merge_follows_timestamp_strategy(spark):
    end = dt.datetime(9999, 12, 31)
    feeds = [
        [(1, "x", ts(1)), (2, "y", ts(1))],
        [(1, "x", ts(2)), (2, "changed but same time", ts(1)), (3, "z", ts(3))],
        [(1, "earlier", ts(0)), (3, "z2", ts(4))],
        [(1, "x", ts(2)), (3, "z2", ts(4))],
    ]
    assert apply_feeds(spark, feeds) == [
        (1, "x", ts(1), ts(2)), (1, "x", ts(2), end), (2, "y", ts(1), end), (3, "z", ts(3), ts(4)), (3, "z2", ts(4), end)]
    assert OPEN_END == "9999-12-31 00:00:00"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5)), max_size=4), min_size=1, max_size=4))
def test_scd2_laws(spark, raw_feeds):
    feeds = []
    for f in raw_feeds:
        per_key = {}
        for k, h in f:
            per_key[k] = (k, f"v{h}", ts(h))
        feeds.append(list(per_key.values()))
    rows = apply_feeds(spark, feeds)
    by_key = {}
    for k, a, start, end in rows:
        by_key.setdefault(k, []).append((start, end))
    for k, spans in by_key.items():
        spans.sort()
        assert sum(1 for s in spans if s[1] == dt.datetime(9999, 12, 31)) == 1
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert e1 == s2 and s1 < e1


def test_as_of_and_transitions(spark):
    end = dt.datetime(9999, 12, 31)
    h = spark.createDataFrame([(1, "a", ts(1), ts(5)), (1, "b", ts(5), end), (2, "c", ts(6), end)],
                              "k bigint, s string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert sorted(r.s for r in as_of(h, "2024-01-01 04:00:00").collect()) == ["a"]
    assert sorted(r.s for r in as_of(h, "2024-01-01 05:00:00").collect()) == ["b"]
    t = transitions(h, "k", "s").collect()
    assert [(r.from_value, r.to_value) for r in t] == [("a", "b")]
