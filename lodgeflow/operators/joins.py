"""Configurable chains of left joins."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Tasks that rows without a join key are spread over.
NULL_BUCKETS = 1024
# Keys whose rows are spread over several tasks, at most.
MAX_HOT_KEYS = 100_000


def hot_keys(rows: DataFrame, key: str, rows_per_bucket: int) -> DataFrame:
    """Keys with more than ``rows_per_bucket`` rows, and the number of buckets to spread them over.

    Only the ``MAX_HOT_KEYS`` most frequent ones count, so the table is small enough to be broadcast.  Any other key has
    less than that share of all rows.
    """
    return hottest(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")), key, rows_per_bucket)


def hottest(counts: DataFrame, key: str, rows_per_bucket: int) -> DataFrame:
    """The `hot_keys` of rows that are counted already, as ``n`` per key."""
    return counts.where(F.col("n") > rows_per_bucket).orderBy(F.desc("n"), key).limit(MAX_HOT_KEYS).select(
        F.col(key).alias("_hot_key"), F.ceil(F.col("n") / F.lit(rows_per_bucket)).cast("int").alias("_buckets"))


@dataclass
class JoinSpec:
    """One table of a join chain.

    ``columns`` maps output names to columns of this table; ``join_on`` pairs a column of
    an earlier table (``alias.column``) with a column of this one.  The first spec is the
    base and has no ``join_on``.
    """

    df: DataFrame
    alias: str
    columns: dict[str, str]
    join_on: tuple[str, str] | None = None
    # Optional hot keys of this join (``_hot_key``, ``_buckets``) and the column of the rows
    # being joined that spreads a hot key's rows over its buckets.
    hot: DataFrame | None = None
    spread_by: str | None = None
    # A further condition of this join.
    also: Column | None = None

    def matches(self, condition: Column) -> Column:
        return condition if self.also is None else condition & self.also


def skew_split_step(acc: DataFrame, spec: JoinSpec) -> DataFrame:
    """A left join in which the rows of each hot key are split over that key's buckets.

    A left row with a hot key gets bucket ``xxhash64(spread_by) mod buckets`` (the same on
    every task retry), and the key's right rows are copied once per bucket; other rows use
    bucket 0.  Rows without a key match nothing and are spread over ``NULL_BUCKETS``.  The
    join then shuffles on (key, bucket), so no task receives a hot key's rows whole.  The hot keys
    are broadcast, since `hot_keys` bounds their number, and the rows are shuffled once.
    """
    left, right = spec.join_on
    salt, rsalt = f"_salt_{spec.alias}", f"_copy_{spec.alias}"
    hot = F.broadcast(spec.hot)
    lk = F.col(left)
    with_hot = acc.join(hot, lk == F.col("_hot_key"), "left")
    buckets = F.when(lk.isNull(), F.lit(NULL_BUCKETS)).otherwise(F.col("_buckets")).cast("long")
    bucket = F.pmod(F.xxhash64(F.col(spec.spread_by)), buckets)
    salted_left = with_hot.withColumn(salt, F.coalesce(bucket, F.lit(0).cast("long"))).drop("_hot_key", "_buckets")
    rk = F.col(right)
    copies = F.when(F.col("_buckets").isNotNull(), F.sequence(F.lit(0).cast("long"), (F.col("_buckets") - 1).cast("long")))
    salted_right = spec.df.join(hot, rk == F.col("_hot_key"), "left").select(
        *[F.col(c) for c in spec.df.columns],
        F.explode(F.coalesce(copies, F.array(F.lit(0).cast("long")))).alias(rsalt),
    )
    r = salted_right.alias(spec.alias)
    cond = (F.col(left) == F.col(f"{spec.alias}.{right}")) & (F.col(salt) == F.col(rsalt))
    return salted_left.join(r, spec.matches(cond), "left").drop(salt, rsalt)


def join_chain(specs: list[JoinSpec]) -> DataFrame:
    """Left-join every spec after the first onto the base, in order, then project once.

    No join strategy is forced: Spark broadcasts a side only when its measured size is
    under the broadcast threshold and otherwise sort-merge joins, with adaptive execution
    splitting a skewed key on the preserved side.
    """
    base, *rest = specs

    def step(acc: DataFrame, spec: JoinSpec) -> DataFrame:
        left, right = spec.join_on
        if spec.hot is None:
            return acc.join(spec.df.alias(spec.alias), spec.matches(F.col(left) == F.col(f"{spec.alias}.{right}")), "left")
        return skew_split_step(acc, spec)

    joined = reduce(step, rest, base.df.alias(base.alias))
    return joined.selectExpr(*[
        f"{spec.alias}.`{src}` as `{out}`" for spec in specs for out, src in spec.columns.items()])
