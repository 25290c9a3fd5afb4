"""Near-duplicate embeddings by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import named_groups
from lodgeflow.llm.storage import stored

MIN_COSINE = 0.95
#: Leading principal dimensions that the grid divides.
GRID_DIMENSIONS = 3
#: Vectors of one interval of the grid order, and of the pieces that are finally compared.
INTERVAL = 4096
PIECE = 512


def comparable(embedding: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't 0."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link all vectors with a cosine of at least ``min_cosine``, in double precision.

    Takes ``vec_id, embedding`` and returns one row per input row: ``vec_id``, ``n_links`` (other rows it is linked
    with), ``component_id`` (smallest ``vec_id`` reachable by links, its own included) and ``kept`` (whether it names
    its component).  Vectors that are NULL or zero or hold NULL or non-finite components have no links, and
    only vectors of one length are linked.  Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select("vec_id", "embedding", F.when(comparable(F.col("embedding")), F.xxhash64("embedding")).alias("node"))
    classes = stored(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding")), "vectors")
    found = stored(_compared(_intervals(classes, min_cosine), min_cosine), "vector-links")
    counts = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    groups = named_groups(classes.select("node", "first_id"), found.where("other is not null").select(
        F.col("node").alias("a"), F.col("other").alias("b")))
    known = classes.select("node", "copies").join(counts, "node", "left").join(groups, "node")
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))


def _directions(embeddings: pd.Series) -> np.ndarray:
    matrix = np.stack(embeddings.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(classes: DataFrame) -> dict[int, np.ndarray]:
    """Axes by falling spread for each length of vectors, from sums over all of them; only one number per pair of
    dimensions is collected.  Lengths whose vectors fit into one interval need no axes and have none."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for length, part in batch.groupby("length"):
                unit = _directions(part["embedding"])
                totals[length] = totals.get(length, 0) + unit.T @ unit
        for length, total in totals.items():
            yield pd.DataFrame({"length": length, "place": np.arange(total.size), "value": total.ravel()})

    sized = classes.select(F.size("embedding").alias("length"), "embedding")
    many = [r["length"] for r in sized.groupBy("length").count().where(F.col("count") > INTERVAL).collect()]
    sums = (sized.where(F.col("length").isin(many)).mapInPandas(moments, "length int, place int, value double")
            .groupBy("length", "place").agg(F.sum("value").alias("value")).orderBy("length", "place").toPandas())
    return {length: np.linalg.eigh(part["value"].to_numpy().reshape(length, length))[1][:, ::-1].copy()
            for length, part in sums.groupby("length")}


def _intervals(classes: DataFrame, min_cosine: float) -> DataFrame:
    """Sort the vectors by their grid cells and cut this order into intervals, one row each with its bounding box.

    All vectors of an interval have one length.
    Cells are as wide as the largest distance of linked vectors, so linked ones lie in the same or adjacent cells.
    """
    axes, width = _principal_axes(classes), (2 - 2 * min_cosine) ** 0.5

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for length, batch in (part for whole in batches for part in whole.groupby("length")):
            points = _directions(batch["embedding"])
            points = points @ axes[length] if length in axes else points
            cells = np.floor(points[:, :GRID_DIMENSIONS] / width).astype(np.int32)
            yield pd.DataFrame({"length": length, "cell": list(cells), "node": batch["node"], "copies": batch["copies"],
                                "point": [p.tobytes() for p in points]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for length, batch in (part for whole in batches for part in whole.groupby("length")):
            for start in range(0, len(batch), INTERVAL):
                part = batch.iloc[start:start + INTERVAL]
                points = np.frombuffer(b"".join(part["point"]), np.float64).reshape(len(part), -1)
                leading = np.floor(points[:, 0] / width)
                yield pd.DataFrame([(number, length, leading.min(), leading.max(), points.min(0), points.max(0), part["node"].to_numpy(),
                                     part["copies"].to_numpy(), points.tobytes())], columns=columns)
                number += 1

    columns = ["interval", "length", "first_cell", "last_cell", "low", "high", "nodes", "copies", "points"]
    ordered = classes.select(F.size("embedding").alias("length"), "node", "copies", "embedding").mapInPandas(
        turn, "length int, cell array<int>, node long, copies long, point binary"
    ).repartitionByRange("length", "cell").sortWithinPartitions("length", "cell", "node")
    return stored(ordered.mapInPandas(pack, "interval long, length int, first_cell int, last_cell int, low array<double>, "
                                            "high array<double>, nodes array<long>, copies array<long>, points binary"), "intervals")


def _compared(intervals: DataFrame, min_cosine: float) -> DataFrame:
    """Compare each pair of intervals that may hold linked vectors.

    Pairs of one length are found by the leading cells they share or have side by side, and dropped if their boxes are
    too far apart.
    Returns rows ``node, links`` with counts per vector, and rows ``node, other`` that connect linked vectors.
    """
    reach = 2 - 2 * min_cosine + 1e-9
    boxes = intervals.select("interval", "length", "first_cell", "last_cell", "low", "high")
    here = boxes.select("interval", "length", "low", "high", F.explode(F.sequence("first_cell", "last_cell")).alias("cell"))
    near = boxes.select("length", F.col("interval").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"),
                        F.explode(F.sequence(F.col("first_cell") - 1, F.col("last_cell") + 1)).alias("cell"))
    gaps = F.zip_with(F.zip_with("low", "other_high", lambda a, b: a - b), F.zip_with("other_low", "high", lambda a, b: a - b),
                      lambda a, b: F.greatest(a, b, F.lit(0.0)))
    pairs = here.join(near, ["length", "cell"]).where(F.col("interval") <= F.col("other")).where(
        F.aggregate(gaps, F.lit(0.0), lambda a, g: a + g * g) <= reach).select("interval", "other").distinct()
    left = intervals.select("interval", "nodes", "copies", "points")
    right = intervals.select(*[F.col(c).alias(f"other_{c}") for c in left.columns]).withColumnRenamed("other_interval", "other")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (row for batch in batches for row in batch.itertuples(index=False)):
            a = np.frombuffer(pair.points, np.float64).reshape(len(pair.nodes), -1)
            b = a if pair.interval == pair.other else np.frombuffer(pair.other_points, np.float64).reshape(len(pair.other_nodes), -1)
            sums = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            for i, j, hits in _close_pieces(a, b, 0, 0, a is b, min_cosine, reach):
                sums[0][i:i + hits.shape[0]] += hits @ pair.other_copies[j:j + hits.shape[1]]
                if a is not b or i != j:
                    sums[1][j:j + hits.shape[1]] += pair.copies[i:i + hits.shape[0]] @ hits
                x, y = np.nonzero(hits)
                node, other = _spanning(pair.nodes[i + x], pair.other_nodes[j + y])
                yield pd.DataFrame({"node": node, "other": pd.array(other, "Int64"), "links": 0})
            for nodes, links in zip((pair.nodes, pair.other_nodes), sums):
                yield pd.DataFrame({"node": nodes[links > 0], "other": pd.array([None] * int((links > 0).sum()), "Int64"), "links": links[links > 0]})

    return pairs.join(left, "interval").join(right, "other").select("interval", "other", *left.columns[1:], *right.columns[1:]).mapInPandas(
        compare, "node long, other long, links long")


def _close_pieces(a: np.ndarray, b: np.ndarray, i: int, j: int, same: bool, min_cosine: float, reach: float
                  ) -> Iterator[tuple[int, int, np.ndarray]]:
    """Halve two intervals until they are provably apart or small, and yield the links of small ones.

    Yields the places of two pieces and a matrix that is true where their vectors are linked.  Of an interval with
    itself, each pair of different pieces comes once, and no vector is linked with itself.
    """
    gaps = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    if gaps @ gaps > reach:
        return
    if max(len(a), len(b)) <= PIECE:
        hits = a @ b.T >= min_cosine
        if same:
            np.fill_diagonal(hits, False)
        if hits.any():
            yield i, j, hits
        return
    m, n = (len(a) + 1) // 2, (len(b) + 1) // 2
    yield from _close_pieces(a[:m], b[:n], i, j, same, min_cosine, reach)
    for x, y, p, q in ((a[:m], b[n:], 0, n), (a[m:], b[:n], m, 0)):
        if len(x) and len(y) and not (same and p):
            yield from _close_pieces(x, y, i + p, j + q, False, min_cosine, reach)
    if len(a) > m and len(b) > n:
        yield from _close_pieces(a[m:], b[n:], i + m, j + n, same, min_cosine, reach)


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same nodes: each node with the smallest one it reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[:len(a)], places[len(a):]
    label = np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[x], label[y]), label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new
