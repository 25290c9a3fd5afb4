"""Keep the current version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_by: str = "created_at", placed_by: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row with the largest ``order_by``.

    A key may have several columns, of which only the first one has to be non-NULL.

    NULL ``order_by`` ranks lowest.  Ties go to the row that sorts last on the remaining
    columns in table order, NULL lowest, so exact repeats count once and the choice never
    depends on how rows are partitioned.

    Rows are shuffled first, by the key or by those of its columns that ``placed_by`` names, and the result stays
    partitioned so.  Comparing whole rows means sorting them by key: before the shuffle a task would sort as many
    rows as a block of the input holds, and hardly any of them repeat a key.
    """
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in df.columns if c not in (*keys, order_by)]
    version = ", ".join(f"`{c}`" for c in [order_by, *rest] if c not in keys)
    rows = df.where(F.col(keys[0]).isNotNull()).repartition(*(placed_by or keys))
    picked = rows.groupBy(*keys).agg(F.expr(f"max(struct({version}))").alias("_v"))
    return picked.select(*keys, "_v.*").select(*df.columns)
