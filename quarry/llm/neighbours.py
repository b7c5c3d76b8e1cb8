"""Approximate nearest neighbours by Gaussian projections and a chi-square stopping test.

Vectors are projected to a few dimensions by a 2-stable (Gaussian) matrix. For two vectors at distance d,
the squared distance of their projections divided by d**2 follows a chi-square distribution. A kd-tree cuts
the projected space into cells, which are dealt to tasks. A query looks at projected neighbours from near to
far and measures their true distance. It stops where any vector closer than its k-th best would already have
appeared with high probability; cells beyond that radius never see the query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch
from quarry.sources.tables import read_table

DIMENSIONS = 8
CONFIDENCE = 0.98
CELL_ROWS, MOST_CELLS, SAMPLE_ROWS = 256, 4096, 50_000
_STEP = 32


def chi_square_limit(dimensions: int, confidence: float) -> float:
    """The value that a chi-square variable with an even number of dimensions stays below with ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if below < confidence else (low, x)
    return high


class CellTree:
    """A kd-tree over a sample of projected vectors; its leaves are the cells."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.splits: list[tuple[int, float, int, int]] = []
        self.low, self.high = [], []
        width = sample.shape[1]
        self.root = self._grow(sample, cells, np.full(width, -np.inf), np.full(width, np.inf))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, rows: np.ndarray, cells: int, low: np.ndarray, high: np.ndarray) -> int:
        """Index of the new split, or -1 - cell."""
        spread = rows.max(axis=0) - rows.min(axis=0) if len(rows) else np.zeros(len(low))
        if cells < 2 or not spread.any():
            self.low.append(low)
            self.high.append(high)
            return -len(self.low)
        axis = int(spread.argmax())
        at = float(np.median(rows[:, axis]))
        left = rows[:, axis] < at
        if not left.any():
            at = float(rows[rows[:, axis] > at, axis].min())
            left = rows[:, axis] < at
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = at
        here = len(self.splits)
        self.splits.append((axis, at, 0, 0))
        self.splits[here] = (axis, at, self._grow(rows[left], cells // 2, low, below), self._grow(rows[~left], cells - cells // 2, above, high))
        return here

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        out, todo = np.zeros(len(points), dtype=np.int32), [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                axis, at, left, right = self.splits[node]
                lower = points[rows, axis] < at
                todo += [(left, rows[lower]), (right, rows[~lower])]
        return out

    def within(self, point: np.ndarray, reach: float) -> np.ndarray:
        """Cells that hold points with a squared distance of at most ``reach``."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((gap ** 2).sum(axis=1) <= reach).astype(np.int32)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors of every query: query_id, rank (from 1), vec_id and score (Euclidean distance).

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries among its rows, which are
    candidates for each other too. Ties go to the smaller vec_id. Vectors that are null, zero or hold null
    or non-finite components take no part; neither do rows without a vec_id, nor vectors whose length isn't
    the most common one. A vec_id that repeats counts once, with the least of its vectors. With fewer than ``k`` candidates all are returned.

    Of equal vectors only the k + 1 smallest ids can be among anyone's nearest, so no others are compared.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "neighbours")
    clean = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    common = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = common["n"]
    clean = clean.where(F.size("embedding") == width).groupBy("vec_id").agg(F.min(F.struct("embedding", "asks")).alias("v")).select("vec_id", "v.*")
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = scratch.keep(clean.select("vec_id", "embedding").withColumn("copy", rank).where(F.col("copy") <= k + 1).drop("copy"))
    n = points.count()

    projection = np.random.default_rng(seed).normal(size=(width, DIMENSIONS))
    every = max(1, round(n / SAMPLE_ROWS))
    sample = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("embedding").toArrow().column("embedding").combine_chunks()
    tree = CellTree(_matrix(sample, width) @ projection, min(MOST_CELLS, -(-n // CELL_ROWS)))
    limit = chi_square_limit(DIMENSIONS, CONFIDENCE)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.cells(_matrix(batch.column("embedding"), width) @ projection)
            yield pa.RecordBatch.from_arrays([pa.array(cells), batch.column("vec_id"), batch.column("embedding")], names=["cell", "vec_id", "embedding"])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = _matrix(batch.column("embedding"), width) @ projection
            homes = tree.cells(seen)
            bounds = batch.column("bound").to_numpy(zero_copy_only=False)
            for i, (point, home, bound) in enumerate(zip(seen, homes, bounds)):
                cells = tree.within(point, limit * bound ** 2 if np.isfinite(bound) else np.inf)
                cells = cells[cells != home]
                one = batch.slice(i, 1).take(pa.array(np.zeros(len(cells), dtype=np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(cells), *one.columns], names=["cell", *one.schema.names])

    def search(queries: pa.Table, held: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(queries) and len(held):
            there = _matrix(held.column("embedding").combine_chunks(), width)
            seen, ids = there @ projection, held.column("vec_id").to_numpy()
            asked = _matrix(queries.column("embedding").combine_chunks(), width)
            for query, name, bound in zip(asked, queries.column("vec_id").to_pylist(), queries.column("bound").to_numpy()):
                gaps = ((seen - query @ projection) ** 2).sum(axis=1)
                near = np.argsort(gaps)
                near = near[ids[near] != name]
                best, distances = near[:0], np.zeros(0)
                for at in range(0, len(near), _STEP):
                    if gaps[near[at]] > limit * bound ** 2:
                        break
                    more = near[at:at + _STEP]
                    best = np.concatenate([best, more])
                    distances = np.concatenate([distances, np.sqrt(((there[more] - query) ** 2).sum(axis=1))])
                    order = np.lexsort((ids[best], distances))[:k]
                    best, distances = best[order], distances[order]
                    if len(best) == k:
                        bound = min(bound, distances[-1])
                best, distances = best[distances <= bound], distances[distances <= bound]
                for column, values in zip(out, (np.full(len(best), name), ids[best], distances)):
                    column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.Table.from_arrays([pa.array(np.concatenate([np.zeros(0, dtype=t), *c])) for c, t in zip(out, kinds)], names=["query_id", "vec_id", "score"])

    def ask(queries: DataFrame) -> DataFrame:
        return scratch.keep(queries.groupBy("cell").cogroup(located.groupBy("cell")).applyInArrow(search, "query_id long, vec_id long, score double"))

    placed = "cell int, vec_id long, embedding array<double>"
    located = scratch.keep(points.mapInArrow(locate, placed))
    queries = scratch.keep(clean.where("asks").select("vec_id", "embedding"))
    home = ask(queries.mapInArrow(locate, placed).withColumn("bound", F.lit(float("inf"))))
    bounds = home.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("score")).alias("bound"))
    known = queries.join(bounds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    others = ask(known.mapInArrow(reach, placed + ", bound double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return home.unionByName(others).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
