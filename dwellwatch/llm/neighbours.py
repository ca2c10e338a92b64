"""Approximate nearest neighbours through low-dimensional stable projections.

A Gaussian projection onto ``m`` dimensions turns a distance ``d`` into one
whose square is ``d ** 2`` times a chi-square variable with ``m`` degrees of
freedom.  The projected vectors are indexed by a kd-tree: its upper levels
deal the vectors into cells, one task each, and its lower levels divide a
cell.  A query takes its projected neighbours in growing distance and verifies
them on the original vectors.  It stops once the next projected distance is so
long that, by the chi-square distribution, a closer vector beyond it is
unlikely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The 0.97 quantile of the chi-square distribution with eight degrees of
#: freedom: a neighbour is missed with a probability of at most 0.03.
DIMENSIONS, STOP_AT = 8, 17.0
LEAF_ROWS = 64
FOUND = "query_id long, vec_id long, score double"


class Cells:
    """The upper levels of the kd-tree, fitted on projected sample vectors."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axes = np.zeros(2**depth - 1, np.int64)
        self.cuts = np.zeros(2**depth - 1)
        low = np.full((2**(depth + 1) - 1, DIMENSIONS), -np.inf)
        high = -low
        parts = {0: sample}
        for node in range(2**depth - 1):
            part = parts.pop(node)
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            self.axes[node], self.cuts[node] = axis, cut
            right = part[:, axis] > cut
            for child, rows in ((2 * node + 1, part[~right]), (2 * node + 2, part[right])):
                parts[child] = rows
                low[child], high[child] = low[node], high[node]
            high[2 * node + 1, axis] = low[2 * node + 2, axis] = cut
        self.low, self.high = low[-2**depth:], high[-2**depth:]

    def of(self, projected: np.ndarray) -> np.ndarray:
        """Cell number of each projected vector."""
        node = np.zeros(len(projected), np.int64)
        for _ in range(self.depth):
            right = projected[np.arange(len(node)), self.axes[node]] > self.cuts[node]
            node = 2 * node + 1 + right
        return node - (2**self.depth - 1)


def _box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances of a point from boxes."""
    gap = np.maximum(np.maximum(low - point, point - high), 0)
    return (gap * gap).sum(axis=1)


def _leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points by kd-tree leaf, and where each leaf begins."""
    order, begins, stack = [], [0], [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= LEAF_ROWS:
            order.append(rows)
            begins.append(begins[-1] + len(rows))
            continue
        axis = int(np.argmax(np.ptp(points[rows], axis=0)))
        halves = np.argpartition(points[rows, axis], len(rows) // 2)
        stack += [rows[halves[:len(rows) // 2]], rows[halves[len(rows) // 2:]]]
    return np.concatenate(order), np.array(begins[:-1])


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().astype(np.float64).reshape(len(flat), -1)


def _search(projection: np.ndarray, k: int):
    """Search one cell for a block of queries, each with the distance it has to beat."""
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(vectors) and len(queries):
            ids, data = vectors["vec_id"].to_numpy(), _vectors(vectors["embedding"])
            order, begins = _leaves(data @ projection)
            ids, data = ids[order], data[order]
            points = data @ projection
            low, high = (f.reduceat(points, begins) for f in (np.minimum, np.maximum))
            stops = np.append(begins[1:], len(ids))
            for query, vector, best in zip(queries["query_id"].to_pylist(), _vectors(queries["embedding"]),
                                           queries["worst"].to_pylist()):
                gaps = _box_distances(vector @ projection, low, high)
                nearest, at, step = np.argsort(gaps), 0, 1
                found_ids, found = np.zeros(0, np.int64), np.zeros(0)
                while at < len(nearest) and gaps[nearest[at]] <= STOP_AT * best * best:
                    rows = np.concatenate([np.arange(begins[i], stops[i]) for i in nearest[at:at + step]])
                    distance = np.sqrt(((data[rows] - vector) ** 2).sum(axis=1))
                    found_ids, found = np.append(found_ids, ids[rows]), np.append(found, distance)
                    top = np.lexsort((found_ids, found))[:k]
                    found_ids, found = found_ids[top], found[top]
                    if len(found) == k:
                        best = min(best, found[-1])
                    at, step = at + step, min(2 * step, 16)
                out += [(query, int(i), float(d)) for i, d in zip(found_ids, found)]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})
    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without null, infinite or only zero components, of the most common length."""
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return usable.where(F.size("embedding") == (length["n"] if length else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, cell_rows: int = 4096,
                       sample_rows: int = 10_000, query_block: int = 50_000, seed: int = 1) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for every query.

    Both tables have ``vec_id`` and ``embedding``; a query does not find the
    vector with its own id.  ``score`` is the Euclidean distance of the
    original vectors, ties go to the smaller id.  Vectors that are null, empty
    or all zero, hold a null or non-finite component or have an uncommon
    length take no part.  Of equal vectors only the ``k + 1`` smallest ids can
    be among the nearest, so no more are indexed, and equal queries are
    searched once.  The tree's upper levels are fitted on ``sample_rows``
    vectors.  Empty tables give an empty result.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    first = vectors.select("embedding").orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    if not len(first):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _vectors(first["embedding"])
    projection = np.random.default_rng(seed).normal(size=(sample.shape[1], DIMENSIONS))
    depth = max(0, int(np.ceil(np.log2(max(vectors.count(), 1) / cell_rows))))
    cells = Cells(sample @ projection, depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                data = _vectors(pa.chunked_array([batch.column(1)]))
                yield batch.append_column("cell", pa.array(cells.of(data @ projection)))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    index = (vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
             .mapInArrow(place, "vec_id long, embedding array<double>, cell long").checkpoint(eager=True))
    distinct = (queries.groupBy("embedding").agg(F.min("vec_id").alias("query_id"))
                .select("query_id", "embedding")
                .mapInArrow(place, "query_id long, embedding array<double>, cell long").checkpoint(eager=True))
    blocks = max(1, -(-distinct.count() // query_block))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")

    def search(asked: DataFrame) -> DataFrame:
        return index.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInArrow(
            _search(projection, k + 1), FOUND)

    home = search(distinct.select("*", block, F.lit(float("inf")).alias("worst"))).checkpoint(eager=True)
    worst = home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) > k, F.max("score")).alias("worst"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """List the other cells that a query has to visit."""
        for batch in batches:
            if len(batch):
                data = _vectors(pa.chunked_array([batch.column(1)])) @ projection
                near = [np.flatnonzero(_box_distances(point, cells.low, cells.high) <= STOP_AT * limit * limit)
                        for point, limit in zip(data, batch.column(3).to_pylist())]
                near = [[int(c) for c in found if c != own] for found, own in zip(near, batch.column(2).to_pylist())]
                yield batch.append_column("cells", pa.array(near, pa.list_(pa.int64())))

    visits = (distinct.join(worst, "query_id", "left").select(
        "query_id", "embedding", "cell", F.coalesce("worst", F.lit(float("inf"))).alias("worst"))
        .mapInArrow(spread, "query_id long, embedding array<double>, cell long, worst double, cells array<long>")
        .select("query_id", "embedding", F.explode("cells").alias("cell"), block, "worst"))
    found = _best(home.unionByName(search(visits)), k + 1).select(
        F.col("query_id").alias("asked"), "vec_id", "score")
    same = distinct.select("embedding", F.col("query_id").alias("asked"))
    asked = queries.join(same, "embedding").select(F.col("vec_id").alias("query_id"), "asked").distinct()
    return _best(asked.join(found, "asked").where("query_id != vec_id"), k).select(
        "query_id", "rank", "vec_id", "score")
