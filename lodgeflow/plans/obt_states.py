"""The one big table over time: every state that its rows were in after some delivery.

Bronze tells which delivery brought each version, so all states follow from it in one job, without running the deliveries
one by one.  A booking's row changes when the booking does, and also when its listing or that listing's host arrives or changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.joins import JoinSpec, hot_keys, join_chain
from lodgeflow.plans.backlog import silver_versions
from lodgeflow.plans.models import ROWS_PER_TASK
from lodgeflow.sources.schemas import KEYS, OBT_COLUMNS, SILVER_SCHEMAS

SPAN = ("since", "until")


def with_absence(versions: DataFrame, key: str) -> DataFrame:
    """Versions marked as ``known``, and one row without attributes for the deliveries before a key's first version."""
    first, known = F.min("since").over(Window.partitionBy(key)), F.col("known")
    marked = versions.withColumn("first", first).withColumn("known", F.explode(
        F.when(F.col("since") == F.col("first"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    absent = {"since": F.lit(0), "until": F.col("first")}
    return marked.select(*[F.when(known, F.col(c)).otherwise(absent.get(c)).alias(c) for c in versions.columns if c != key], key, "known")


def _during(left: str, right: str) -> Column:
    return (F.col(f"{left}.since") < F.col(f"{right}.until")) & (F.col(f"{right}.since") < F.col(f"{left}.until"))


def _common_span(joined: DataFrame, *sides: str) -> DataFrame:
    """Reduce the spans of the joined sides to the deliveries that they share."""
    since, until = (f([F.col(f"{name}_{side}") for side in sides]) for f, name in (
        (lambda c: F.greatest(*c), "since"), (lambda c: F.least(*c), "until")))
    return joined.select("*", since.alias("since"), until.alias("until")).drop(*[f"{name}_{s}" for s in sides for name in SPAN])


def listing_states(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """States of listings with the attributes of their host, named as in the one big table.

    ``listing_known`` and ``host_known`` tell whether silver held the listing and its host.
    """
    def columns(entity: str, key: str, prefix: str) -> dict[str, str]:
        own = [c for c in SILVER_SCHEMAS[entity].names if c != key]
        return ({f"{prefix}_created_at" if c == "created_at" else c: c for c in own}
                | {f"{prefix}_known": "known"} | {f"{c}_{prefix}": c for c in SPAN})

    joined = join_chain([
        JoinSpec(with_absence(listings, "listing_id"), "l", {"listing_id": "listing_id"} | columns("listings", "listing_id", "listing")),
        JoinSpec(with_absence(hosts, "host_id"), "h", columns("hosts", "host_id", "host"), join_on=("l.host_id", "host_id"),
                 also=_during("l", "h")),
    ])
    return _common_span(joined, "listing", "host")


def obt_states(bookings: DataFrame, listed: DataFrame, rows_per_task: int = ROWS_PER_TASK, hot: DataFrame | None = None) -> DataFrame:
    """States of the one big table's rows: its columns, ``listing_known``, ``host_known``, ``since`` and ``until`` (exclusive).

    Takes the silver versions of bookings and the `listing_states`.  The states of a booking follow each other without a
    gap.  Frequent listings are split over several tasks as in the one big table; ``hot`` has them if they are known.
    Further columns of both sides are kept.
    """
    joined = join_chain([
        JoinSpec(bookings, "b", {c: c for c in bookings.columns if c not in ("after", *SPAN)} | {f"{c}_booking": c for c in SPAN}),
        JoinSpec(listed, "d", {c: c for c in listed.columns if c not in ("listing_id", *SPAN)} | {f"{c}_listing": c for c in SPAN},
                 join_on=("b.listing_id", "listing_id"), also=_during("b", "d"),
                 hot=hot_keys(bookings, "listing_id", rows_per_task) if hot is None else hot, spread_by="b.booking_id"),
    ])
    return _common_span(joined, "booking", "listing")


def all_versions(bronze: dict[str, DataFrame], after: int = 0, cast_mode: str = "round") -> dict[str, DataFrame]:
    """Silver versions by entity that were current after delivery ``after`` or later."""
    return {e: silver_versions(df, e, cast_mode).where(F.col("until") > after) for e, df in bronze.items()}


#: Columns of the one big table that follow from a booking's listing.
LISTING_COLUMNS = [c for c in OBT_COLUMNS if c not in SILVER_SCHEMAS["bookings"].names]


def _differing(columns: list[str], before: str) -> Column:
    """Names of the columns whose values differ from those in the struct ``before``."""
    return F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"{before}.{c}")), F.lit(c)) for c in columns]))


def _with_changes(states: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """States with the columns that differ from the key's state before (``<name>_changes``, NULL for its first one), the
    delivery that began them (``<name>_since``), and the state ``before``."""
    earlier = Window.partitionBy(key).orderBy("since")
    compared = states.withColumn("before", F.lag(F.struct(*columns)).over(earlier))
    return compared.withColumns({f"{name}_changes": F.when(F.col("before").isNotNull(), _differing(columns, "before")),
                                 f"{name}_since": F.col("since")})


def _with_left_listing(bookings: DataFrame, listed: DataFrame, hot: DataFrame) -> DataFrame:
    """Versions of bookings with ``moved``, and for those that moved from another listing its state until then as ``left``."""
    own = [c for c in bookings.columns if c != "before"]
    moved = F.col("before").isNotNull() & ~F.col("before.listing_id").eqNullSafe(F.col("listing_id"))
    versions = bookings.select(*own, moved.alias("moved"), F.when(moved, F.col("before.listing_id")).alias("left_id"))
    states = listed.select("listing_id", *SPAN, F.struct(*LISTING_COLUMNS).alias("left"))
    left = join_chain([
        JoinSpec(versions.where("left_id is not null"), "m", {c: c for c in (*own, "moved")}),
        JoinSpec(states, "p", {"left": "left"}, join_on=("m.left_id", "listing_id"), hot=hot, spread_by="m.booking_id",
                 also=(F.col("p.since") < F.col("m.since")) & (F.col("m.since") <= F.col("p.until"))),
    ])
    others = versions.where("left_id is null").drop("left_id")
    return others.unionByName(left, allowMissingColumns=True)


def change_feed(bronze: dict[str, DataFrame], after: int = 0, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows of the one big table that each delivery later than ``after`` inserted or updated, as they stood after it.

    ``changed_columns`` names the columns that an update changed.  A version that repeats all values is no change.
    Bookings and listings are each compared with their own state before, so the wide rows of both are not shuffled.
    """
    versions = all_versions(bronze, after)
    listed = listing_states(versions["listings"], versions["hosts"])
    bookings = _with_changes(versions["bookings"].drop("after"), "booking_id", SILVER_SCHEMAS["bookings"].names, "booking")
    hot = hot_keys(versions["bookings"], "listing_id", rows_per_task)
    states = obt_states(_with_left_listing(bookings, listed, hot),
                        _with_changes(listed, "listing_id", LISTING_COLUMNS, "listing").drop("before"), hot=hot)
    none = F.array().cast("array<string>")
    begins = F.col("since") == F.col("booking_since")
    is_new = begins & F.col("booking_changes").isNull()
    by_listing = F.when(begins & F.col("moved"), _differing(LISTING_COLUMNS, "left")).when(
        F.col("since") == F.col("listing_since"), F.col("listing_changes"))
    changed = F.when(is_new, none).otherwise(F.concat(
        F.when(begins, F.col("booking_changes")).otherwise(none), F.coalesce(by_listing, none)))
    found = states.where(F.col("since") > after).select(
        F.col("since").alias("delivery_no"), F.when(is_new, "insert").otherwise("update").alias("change"),
        changed.alias("changed_columns"), *OBT_COLUMNS)
    return found.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))


#: Why a booking is held back, as the name of the data test that it breaks.
LISTING_TEST, HOST_TEST = "relationships_booking_listing", "relationships_listing_host"


def broken_reference(listing: str = "listing_id") -> Column:
    """The reference test that a state breaks, NULL if none.  NULL references break nothing."""
    known = [F.coalesce(c, F.lit(False)) for c in ("listing_known", "host_known")]
    return F.when(F.col(listing).isNotNull() & ~known[0], LISTING_TEST).when(F.col("host_id").isNotNull() & ~known[1], HOST_TEST)


def running_totals(events: DataFrame, last: int, *names: str) -> DataFrame:
    """Sums of the ``names`` columns over all events up to each delivery from 1 to ``last``; one row per delivery."""
    summed = events.groupBy("delivery_no").agg(*[F.sum(c).alias(c) for c in names])
    runs = events.sparkSession.range(1, last + 1).select(F.col("id").cast("int").alias("delivery_no"))
    so_far = Window.orderBy("delivery_no")
    return runs.join(summed, "delivery_no", "left").select(
        "delivery_no", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names])


def moves(states: DataFrame, key: str, broken: Column) -> DataFrame:
    """How many keys each delivery took from one outcome of the reference tests to another.

    ``before`` and ``broken`` name the test that the key broke before and after, and ``is_new`` holds for a key's first
    state.  The result has a few rows per delivery.
    """
    earlier = Window.partitionBy(key).orderBy("since")
    return states.select(key, "since", broken.alias("broken")).select(
        F.col("since").alias("delivery_no"), "broken", F.lag("broken").over(earlier).alias("before"),
        (F.row_number().over(earlier) == 1).alias("is_new")).groupBy("delivery_no", "broken", "before", "is_new").agg(
        F.count(F.lit(1)).alias("n"))


def _number(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("long")


def key_failures(versions: DataFrame, key: str, last: int) -> DataFrame:
    """Failures of the uniqueness and not-null tests of a silver key after each delivery."""
    names = [f"unique_{key}", f"not_null_{key}"]
    overlap = F.lag("until").over(Window.partitionBy(key).orderBy("since", "until")) > F.col("since")
    events = versions.select(F.col("since").alias("delivery_no"), _number(overlap & F.col(key).isNotNull()).alias(names[0]),
                             _number(F.col(key).isNull()).alias(names[1]))
    return running_totals(events, last, *names).unpivot("delivery_no", names, "check_name", "failures")


def reference_failures(moved: DataFrame, test: str, last: int) -> DataFrame:
    """Failures of a reference test after each delivery."""
    change = _number(F.col("broken") == test) - _number(F.col("before") == test)
    return running_totals(moved.select("delivery_no", (change * F.col("n")).alias("failures")), last, "failures").select(
        "delivery_no", F.lit(test).alias("check_name"), "failures")


def held_and_published(moved: DataFrame, last: int) -> DataFrame:
    """Rows of the one big table that are published and held back after each delivery, and those that it released."""
    held, was_held = _number(F.col("broken").isNotNull()), _number(F.col("before").isNotNull())
    events = moved.select("delivery_no", *[(value * F.col("n")).alias(name) for name, value in (
        ("all_rows", _number(F.col("is_new"))), ("held_rows", held - was_held), ("released", was_held * (1 - held)))])
    totals = running_totals(events, last, "all_rows", "held_rows", "released")
    before = F.lag("released", 1, 0).over(Window.orderBy("delivery_no"))
    return totals.select("delivery_no", (F.col("all_rows") - F.col("held_rows")).alias("published_rows"), "held_rows",
                         (F.col("released") - before).alias("released_rows"))
