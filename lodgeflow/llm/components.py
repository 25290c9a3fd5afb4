"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and self-links don't matter, links with
    a NULL end are ignored.  Returns ``node, component`` for the nodes with at least one link to another.

    Each round points the larger neighbours of a node at its smallest neighbour (large star), then does the
    same with the smaller ones (small star).  Both are a partially aggregated minimum and a join, so a node
    with very many links is never gathered in one task.  The table is stored after each round.
    """
    star = stored(_distinct_links(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
                                  .where("a is not null and b is not null")), "links")
    state = _state(star)
    while True:
        star = stored(_small_star(_large_star(star)), "links")
        previous, state = state, _state(star)
        if state == previous:
            return star.select("node", F.col("up").alias("component"))


def named_groups(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Give each class of equal rows the smallest row id of all classes it is linked with, directly or not.

    ``classes`` has ``node`` and ``first_id``, the smallest id of its rows; ``links`` has nodes ``a`` and ``b``.
    Returns ``node, component_id``.
    """
    labelled = classes.join(connected_components(links), "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("label"))
    names = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return labelled.join(names, "label").select("node", "component_id")


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("node") != F.col("up")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("up").alias("node"), F.col("node").alias("up")))
    lowest = both.groupBy("node").agg(F.min("up").alias("low"))
    return _distinct_links(
        both.join(lowest, "node").where(F.col("up") > F.col("node"))
        .select(F.col("up").alias("node"), F.least("node", "low").alias("up")))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("up").alias("low"))
    moved = links.join(lowest, "node").select(F.col("up").alias("node"), F.col("low").alias("up"))
    return _distinct_links(moved.unionByName(lowest.select("node", F.col("low").alias("up"))))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, up))")).first())
