"""Incremental append under a high-water mark.

A load run appends the rows of its batch whose timestamp is strictly above the largest
timestamp already in the target.  The first run, which finds no target, appends every row,
including rows with no timestamp.  Later runs never load a row that is equal to the mark,
older than it, or without a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import MARK_FLOOR, ts_literal


def high_water_mark(target: DataFrame, ts: str = "created_at") -> DataFrame:
    """One-row frame with the target's largest ``ts``, or the floor when it has none."""
    return target.agg(F.coalesce(F.max(ts), ts_literal(MARK_FLOOR)).alias("mark"))


def incremental_append(source: DataFrame, target: DataFrame | None, ts: str = "created_at") -> DataFrame:
    """Rows of ``source`` that a load run appends to ``target``.

    ``target=None`` means no table yet: everything loads.  Otherwise only rows strictly above the
    target's mark pass, which is found in the same job and pushed to the scan of ``source``.
    """
    if target is None:
        return source
    return source.where(F.col(ts) > high_water_mark(target, ts).scalar())


def depends_on(source: DataFrame, batch_no: int, batch: str = "delivery_no", ts: str = "created_at") -> Column:
    """Condition for the rows that loading ``source`` with or without one batch may treat differently.

    The batch itself appends rows above the mark of the earlier ones.  Later batches skip rows for its sake only up to its
    largest timestamp.
    """
    low, high = (high_water_mark(source.where(c), ts).scalar() for c in (F.col(batch) < batch_no, F.col(batch) <= batch_no))
    return F.coalesce((F.col(ts) > low) & (F.col(ts) <= high), F.lit(True))


FIRST_RUN = 1


def delivery_marks(staging: DataFrame, batch: str = "delivery_no", ts: str = "created_at") -> DataFrame:
    """Mark each run sees when batches load one at a time in increasing ``batch`` order.

    Every row a run appends lies strictly above all earlier rows, so the table's largest
    timestamp after run k is the running maximum of the per-batch maxima up to k.  The
    result has one row per batch present: ``mark_before`` is NULL for the first batch and the
    largest timestamp of earlier batches otherwise; ``first_run`` holds for batch
    ``FIRST_RUN`` alone, since a table without rows in it exists from then on; ``effective_mark``
    applies the floor used when the table holds no timestamp.

    The window runs over one row per batch, a set bounded by the number of deliveries.
    """
    per_batch = staging.groupBy(batch).agg(F.max(ts).alias("batch_max"))
    earlier = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        batch,
        F.max("batch_max").over(earlier).alias("mark_before"),
        (F.col(batch) == FIRST_RUN).alias("first_run"),
    ).select(
        batch,
        "mark_before",
        "first_run",
        F.when(F.col("first_run"), F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.coalesce("mark_before", ts_literal(MARK_FLOOR)))
        .alias("effective_mark"),
    )


def classify_offered(staging: DataFrame, batch: str = "delivery_no", ts: str = "created_at") -> DataFrame:
    """Every staged row with the mark of its run and whether that run appends it.

    Adds ``mark_before`` (NULL for the first run), ``appended`` and ``reason``
    (``null_created_at``, ``not_after_mark`` or NULL when appended).  The marks are one row
    per delivery and are broadcast; the staged rows are never shuffled.
    """
    marks = delivery_marks(staging, batch, ts)
    joined = staging.join(F.broadcast(marks), batch, "left")
    appended = F.col("first_run") | (F.col(ts) > F.col("effective_mark"))
    appended = F.coalesce(appended, F.lit(False))
    reason = (
        F.when(appended, F.lit(None).cast("string"))
        .when(F.col(ts).isNull(), "null_created_at")
        .otherwise("not_after_mark")
    )
    return joined.select(*staging.columns, "mark_before", appended.alias("appended"), reason.alias("reason"))


def replay_loads(staging: DataFrame, batch: str = "delivery_no", ts: str = "created_at") -> DataFrame:
    """The target table after every batch was loaded in order, computed in one pass."""
    return classify_offered(staging, batch, ts).where("appended").select(*staging.columns)
