"""Aggregate expressions with results that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import col


def mean(c) -> Column:
    """Mean of the non-NULL values as a double, NULL when there are none.

    The sum is exact (integer or decimal) and divided once, so the result is the same for
    any partitioning of the input.
    """
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)))


def median(c) -> Column:
    """Exact median as a double: the mean of the middle two for an even count.

    Spark keeps one counter per distinct value, so memory follows the number of distinct
    prices in a group, not its rows.
    """
    return F.percentile(col(c).cast("double"), F.lit(0.5))


def quantiles(c, probs) -> Column:
    """Exact linear-interpolation quantiles (position p*(n-1)) as an array of doubles."""
    return F.percentile(col(c).cast("double"), F.array(*[F.lit(float(p)) for p in probs]))


def share_pct(c) -> Column:
    """Percentage share of a numeric column in its total, over an empty window.

    Use only on already-aggregated rows: the empty window gathers all of them in one task.
    """
    from pyspark.sql import Window

    return F.col(c) * 100.0 / F.sum(c).over(Window.partitionBy())
