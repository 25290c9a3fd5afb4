"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: The shuffled order is cut into this many stretches, so that no source is summed up in one task.
STRETCHES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total size among sources by weight.

    Takes ``source, source_size`` and adds ``target``.  Sources in code point order, NULL last, get ``weights`` in
    turn.  A target stops at ``max_repeats`` times its source's size, and the rest is shared again among the others.
    Sources that reach this limit are those with the smallest size for their weight, so one pass in that order
    finds them all.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    ranked = (sizes.withColumn("weight", turn).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(rest))
              .withColumn("free", F.col("limit") > F.col("level") * F.col("weight"))
              .withColumn("share", F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level"))))
                          .over(everything)["level"]))
    return ranked.select("source", "source_size", F.coalesce(F.least("limit", F.col("share") * F.col("weight")), F.lit(0.0)).alias("target"))


def queued(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``mix``, a struct of ``size, source_size, target, position, copies``, to every document.

    Each source's documents stand in an order shuffled by a hash, and ``position`` is the source's words up to and
    including the document.  Its copy in pass ``p`` over the source finishes at virtual time
    ``(p * source_size + position) / target``.  As the targets add up to the total budget, the budget is used up at
    time 1: ``copies`` counts the passes in which half of the document is through until then.  So each source ends as
    near to its target as whole documents in this order allow.  A document without words is taken with them but adds
    nothing.  Repeated rows are documents of their own.
    """
    packed = docs.drop("mix").select(
        F.struct("*").alias("doc"), "source", F.struct("source").alias("queue"), word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("order"))
    sized = packed.withColumn("stretch", F.shiftright("order", 64 - STRETCHES.bit_length() + 1))
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("sum"))
    targets = source_targets(stretches.groupBy("source").agg(F.sum("sum").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.withColumn("start", F.coalesce(F.sum("sum").over(earlier), F.lit(0)))
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.struct("s.source").alias("queue"), "stretch", "start", "source_size", "target")
    within = Window.partitionBy("queue", "stretch").orderBy("order", "doc.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    position = F.col("start") + F.col("within")
    middle = position - F.col("size") / 2
    passes = F.floor(F.try_divide(F.col("target") - middle, F.col("source_size"))) + 1
    copies = F.coalesce(F.greatest(F.lit(0), F.least(F.lit(max_repeats), passes)), F.lit(0)).cast("int")
    return (sized.withColumn("within", F.sum("size").over(within)).join(plan, ["queue", "stretch"])
            .select("doc.*", F.struct("size", "source_size", "target", position.alias("position"), copies.alias("copies")).alias("mix")))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, sorted by virtual finish time, so that every
    stretch of the result holds the sources in their target shares."""
    taken = queued(docs, weights, max_repeats).where("mix.copies > 0").select(F.struct(*[c for c in docs.columns if c != "mix"]).alias("doc"), "mix")
    return (taken.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("mix.copies") - 1)))
            .orderBy((F.col("pass") * F.col("mix.source_size") + F.col("mix.position")) / F.col("mix.target"), "doc.doc_id")
            .select("doc.*"))
