"""Keyed upsert: matched rows are replaced whole, new keys are inserted, none are deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(target: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` (one row per key) into ``target``.

    Written as an anti-join of the target against the source keys plus the source rows,
    so it is one shuffle on the key and never holds a key group in memory.
    """
    if target is None:
        return source
    keep = target.join(source.select(key), key, "left_anti")
    return keep.unionByName(source.select(*target.columns))
