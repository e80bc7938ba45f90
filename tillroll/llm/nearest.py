"""Exact nearest vectors by inner product, with an index of pivots and distances.

Every vector belongs to its nearest pivot and is filed by its distance from it. A
query far from that distance cannot be near the vector, by the triangle inequality,
so a search opens the annuli around its own distance outwards and stops where even
the nearest possible vector would score too low. Inner products become distances by
one more coordinate that gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.steps import sampled, stored

PIVOTS = 32
SAMPLE_VECTORS = 2048  # to choose pivots from and to start searches with, at most
ANNULUS = 512  # vectors opened at once
SHELF = 8192  # vectors, or queries, that a task holds together
FILED = "pivot int, distance double, vec_id long, vector array<long>"
SHELVED = "pivot int, near double, far double, n int, ids binary, distances binary, vectors binary"


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x); vectors that are
    null, empty or hold a null or non-finite component are left out."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return vectors.where(F.coalesce((F.size(x) > 0) & usable, F.lit(False)) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


class Space:
    """Vectors in the sphere that turns the largest inner product into the least
    distance. ``length`` is the greatest squared length of any vector."""

    def __init__(self, length: int, size: int, sample: np.ndarray, sample_ids: np.ndarray):
        self.length, self.size, self.sample, self.sample_ids = float(length), size, sample, sample_ids
        full = self.lifted(sample)
        chosen = [0] if len(full) else []
        apart = self.distances(full, full[:1])[:, 0] if len(full) else np.empty(0)
        while len(chosen) < PIVOTS and len(full) and apart.max() > 0:  # farthest first
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, self.distances(full, full[chosen[-1:]])[:, 0])
        self.pivots = full[chosen]

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length - (rows**2).sum(1), 0))
        return np.column_stack([rows, rest])

    def as_query(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.zeros(len(rows))])

    @staticmethod
    def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        square = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
        return np.sqrt(np.maximum(square, 0))

    def rows(self, column: pa.Array) -> np.ndarray:
        """A matrix of a column of vectors; shorter ones end in zeros."""
        out = np.zeros((len(column), self.size))
        for k, value in enumerate(column):
            own = value.values.to_numpy(zero_copy_only=False)
            out[k, : len(own)] = own
        return out


def file_vectors(vectors: DataFrame, space: Space) -> DataFrame:
    """Each vector with its nearest pivot and the distance to it."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = space.distances(space.lifted(space.rows(batch["vector"])), space.pivots)
            nearest = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest, pa.int32()), pa.array(apart[np.arange(len(nearest)), nearest]), batch["vec_id"], batch["vector"]],
                names=["pivot", "distance", "vec_id", "vector"],
            )

    return vectors.mapInArrow(file, FILED)


def query_blocks(queries: DataFrame, space: Space) -> DataFrame:
    """(q_ids, q_vectors) with up to ``SHELF`` queries to a row."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, SHELF):
                part = batch.slice(k, SHELF)
                row = part["vec_id"].to_numpy().tobytes(), space.rows(part["vector"]).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], names=["q_ids", "q_vectors"])

    blocks = -(-queries.count() // SHELF)
    return queries.repartition(max(1, blocks)).mapInArrow(gather, "q_ids binary, q_vectors binary")


def shelve(filed: DataFrame, space: Space) -> DataFrame:
    """Vectors of one pivot in order of distance, up to ``SHELF`` to a row. Ranges
    are cut by pivot, distance and id, so a crowded spot fills several rows."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def shelves(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting)
            pivots = table["pivot"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(pivots)) + 1), len(pivots)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                for k in range(start, end, SHELF):
                    if not last and k + SHELF >= len(pivots):
                        waiting[:] = table.slice(k).combine_chunks().to_batches()
                        return
                    part = table.slice(k, min(SHELF, end - k)).combine_chunks()
                    apart = part["distance"].to_numpy()
                    rows = space.rows(part["vector"].combine_chunks())
                    row = (int(pivots[k]), apart[0], apart[-1], len(apart), part["vec_id"].to_numpy().tobytes(), apart.tobytes(), rows.tobytes())
                    kinds = (pa.int32(), pa.float64(), pa.float64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names=SHELF_COLUMNS)
            waiting.clear()

        for batch in batches:
            waiting.append(batch)
            if sum(x.num_rows for x in waiting) >= 2 * SHELF:
                yield from shelves(False)
        if waiting:
            yield from shelves(True)

    keys = ("pivot", "distance", "vec_id")
    return filed.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(gather, SHELVED)


SHELF_COLUMNS = ["pivot", "near", "far", "n", "ids", "distances", "vectors"]


class Best:
    """The highest scores so far of a block of queries, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores[self.ids[rows][:, None] == ids] = -np.inf
        hopeful = (scores >= self.scores[rows, -1:]).any(1) & (scores > -np.inf).any(1)
        rows, scores = rows[hopeful], scores[hopeful]
        if not len(rows):
            return
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.found[rows] = np.take_along_axis(ids, order, 1)


def search(queries: DataFrame, index: DataFrame, space: Space, k: int) -> DataFrame:
    """The ``k`` best vectors of the shelves ``index`` for every query.

    Each block of queries meets each shelf; a task keeps the best of a block over
    all shelves it sees and returns them at the end, to be merged by query. Queries
    start with the k-th score among the sample, which no result can be under.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[bytes, tuple] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["q_ids"] not in blocks:
                    ids = np.frombuffer(row["q_ids"], np.int64)
                    plain = np.frombuffer(row["q_vectors"]).reshape(len(ids), -1)
                    lifted = space.as_query(plain)
                    floor = np.full(len(ids), -np.inf)
                    if len(space.sample) > k:
                        scores = plain @ space.sample.T
                        scores[ids[:, None] == space.sample_ids] = -np.inf
                        floor = np.partition(scores, -k, axis=1)[:, -k]
                    blocks[row["q_ids"]] = (plain, (plain**2).sum(1), space.distances(lifted, space.pivots), floor, Best(ids, k))
                plain, square, to_pivots, floor, found = blocks[row["q_ids"]]
                apart = np.frombuffer(row["distances"], float)
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                own = to_pivots[:, row["pivot"]]
                starts = np.arange(0, len(ids), ANNULUS)
                middle = np.median(own)
                for start in sorted(starts, key=lambda x: abs(apart[x : x + ANNULUS].mean() - middle)):
                    near, far = apart[start], apart[min(start + ANNULUS, len(ids)) - 1]
                    closest = np.maximum(np.maximum(near - own, own - far), 0)
                    highest = (square + space.length - closest**2) / 2  # of any vector in the annulus
                    needed = np.flatnonzero(highest * (1 + 1e-9) + 1e-3 >= np.maximum(floor, found.scores[:, -1]))
                    if len(needed):
                        part = slice(start, start + ANNULUS)
                        found.add(needed, plain[needed] @ vectors[part].T, ids[part])
        for *_, found in blocks.values():
            rows, places = np.nonzero(found.scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ids[rows]), pa.array(found.found[rows, places]), pa.array(found.scores[rows, places].astype(np.int64))],
                names=["query_id", "vec_id", "score"],
            )

    # a row holds thousands of vectors: blocks of queries against blocks of vectors
    met = index.select("pivot", "ids", "distances", "vectors").crossJoin(queries)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.mapInArrow(best, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has vec_id and embedding; queries are the rows whose id ``every``
    divides. Returns query_id, rank from 1, vec_id and score, fewer ranks if there
    are fewer rows. Vectors of different sizes compare as if the shorter ended in
    zeros; a repeated vec_id counts as one row that is never its own answer, with
    the smallest of its vectors if they differ.
    """
    whole = stored(whole_vectors(vectors).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    length, size = whole.agg(F.max(square), F.max(F.size("vector"))).first()
    few = sampled(whole.withColumnRenamed("vec_id", "doc_id"), SAMPLE_VECTORS).toPandas()
    few = few.sort_values("doc_id")
    sample = np.zeros((len(few), size or 0))
    for row, own in zip(sample, few["vector"]):
        row[: len(own)] = own
    space = Space(length or 0, size or 0, sample, few["doc_id"].to_numpy(np.int64))
    index = stored(shelve(file_vectors(whole, space), space), "shelves")
    queries = stored(query_blocks(whole.where(F.col("vec_id") % every == 0), space), "queries")
    return search(queries, index, space, k)
