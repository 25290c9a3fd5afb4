"""Type-2 history (SCD2) with timestamp-based change detection.

A history table holds one row per version of a key with ``valid_from`` and ``valid_to``
(``[valid_from, valid_to)``; an open version ends at 9999-12-31).  Applying a feed with one
row per key: a new key opens a version; a strictly later timestamp closes the open version
at that time and opens a new one, even when no attribute changed; an equal, earlier or
missing timestamp, or a key absent from the feed, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import OPEN_END, ts_literal, version_id
from lodgeflow.operators.compare import differing_rows

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]
OPEN, CLOSED = "open", "closed"


def versions_from_feed(feed: DataFrame, key: str, ts: str) -> DataFrame:
    """Feed rows as fresh open versions, with version id and interval columns."""
    return feed.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        *feed.columns,
        version_id(key, ts).alias("scd_id"),
        F.col(ts).alias("updated_at"),
        F.col(ts).alias("valid_from"),
        ts_literal(OPEN_END).alias("valid_to"),
    )


#: Columns of a version that follow from its key and time, so they need not be stored or compared.
DERIVED = ["scd_id", "updated_at", "valid_from"]


def with_derived(stored: DataFrame, key: str, ts: str) -> DataFrame:
    """Versions stored without the `DERIVED` columns, as a whole history."""
    return stored.select(*[c for c in stored.columns if c != "valid_to"], version_id(key, ts).alias("scd_id"),
                         F.col(ts).alias("updated_at"), F.col(ts).alias("valid_from"), "valid_to")


def scd2_merge(open_versions: DataFrame | None, feed: DataFrame, key: str, ts: str) -> DataFrame:
    """Apply a feed to the open versions of a history.

    Returns the new open versions and the versions this feed closes, tagged in a ``kind``
    column (``open`` or ``closed``).  Versions closed earlier are not read or rewritten:
    only open versions take part in the one full outer join on the key.
    """
    fresh = versions_from_feed(feed, key, ts)
    cols = fresh.columns
    if open_versions is None:
        return fresh.withColumn("kind", F.lit(OPEN))
    o, f = open_versions.select(*cols).alias("o"), fresh.alias("f")
    joined = o.join(f, F.col(f"o.{key}") == F.col(f"f.{key}"), "full_outer")
    sides = joined.select(*[F.when(F.col(f"{a}.{key}").isNotNull(), F.struct(f"{a}.*")).alias(name)
                            for a, name in (("o", "old"), ("f", "new"))])
    return sides.select(F.inline(next_versions("old", "new", cols)))


def next_versions(old: str, new: str, columns: list[str]) -> Column:
    """Versions of a key after the struct ``new`` was applied to its open version ``old``; either may be NULL.

    Returns an array of structs with the columns and ``kind``: the open version and, where the new one is later, the
    version that it closes.
    """
    def version(kind: str, **changed: str) -> str:
        fields = ", ".join(f"'{c}', {changed.get(c, f'{{0}}.`{c}`')}" for c in columns)
        return f"named_struct({fields}, 'kind', '{kind}')"

    later = f"{new}.updated_at > {old}.updated_at"
    return F.expr(f"""array_compact(array(
        if({old} is null or coalesce({later}, false), {version(OPEN).format(new)}, {version(OPEN).format(old)}),
        if({later}, {version(CLOSED, valid_to=f'{new}.updated_at').format(old)}, null)))""")


def scd2_init(feed: DataFrame, key: str, ts: str) -> DataFrame:
    """First snapshot: every feed row opens a version."""
    return versions_from_feed(feed, key, ts)


def as_of(history: DataFrame, t) -> DataFrame:
    """Versions valid at time ``t``: ``valid_from <= t < valid_to``."""
    t = ts_literal(t) if isinstance(t, str) else t
    return history.where((F.col("valid_from") <= t) & (t < F.col("valid_to")))


def transitions(history: DataFrame, key: str, attr: str, order_by: str = "valid_from") -> DataFrame:
    """Consecutive pairs of a key's versions: ``from_value``, ``to_value`` and the later
    version's ``to_time``.

    A key has at most one version per applied feed, so each window partition is bounded
    by the number of feeds, however many rows the key's entity has elsewhere.
    """
    w = Window.partitionBy(key).orderBy(order_by)
    return history.select(
        key,
        F.lag(attr).over(w).alias("from_value"),
        F.col(attr).alias("to_value"),
        F.col(order_by).alias("to_time"),
        (F.row_number().over(w) > 1).alias("has_prev"),
    ).where("has_prev").drop("has_prev")


def corrected_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Versions of a rebuilt history that the old one lacks (``added``) or holds with other values (``changed``).

    Versions are matched by key and time, so what follows from these is equal and takes no part in the shuffle.
    """
    key = old.columns[0]
    named = [h.withColumn("version", F.struct(F.col(key).alias("record_id"), "valid_from")).drop(*DERIVED) for h in (old, new)]
    return differing_rows(*named, "version", "valid_to").select("record_id.*", "change", "valid_to_before", "valid_to_after")
