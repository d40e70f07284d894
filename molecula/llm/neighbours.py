"""Approximate nearest neighbours in a projection of few dimensions.

Vectors are projected onto random directions with normally distributed parts.
Such projections are stable: the squared length of a projected difference is its
true squared length times a chi-square variable. Projected vectors are held in
kd-trees. A query verifies its neighbours by their full vectors in the order of
their projected distance, leaf by leaf, until a chi-square test says that a
vector nearer than the worst one found would most likely have come up by then.

One tree over a sample lays out the table, so that a file holds one region of
the projection; each task builds the tree of its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molecula.llm.leaders import Leaders, blocks, matrix, ranked, usable
from molecula.operators.reuse import materialize

DIMENSIONS = 8
LEAF = 256
# Rows sampled to lay out the table and to give queries a first bound.
SAMPLE = 8192
# How sure the test is that no nearer vector is left.
CONFIDENCE = 0.97
ROWS = 1 << 16


def chi_square(probability: float, freedom: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below."""
    low, high = 0.0, 1.0
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
    while below(high) < probability:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


class Projection:
    """Turns the search for the largest inner product into one for the nearest point, and projects the points.

    Every vector gets one more component that brings its length to `reach`,
    the largest one; queries get zero there. The nearest point then has the
    largest inner product.
    """

    def __init__(self, width: int, reach: float, seed: int = 1):
        draws = np.random.default_rng(seed).standard_normal((width + 1, DIMENSIONS))
        self.width, self.reach, self.directions, self.last = width, reach, draws[:-1], draws[-1]

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(0, self.reach ** 2 - np.einsum("ij,ij->i", vectors, vectors)))
        return vectors @ self.directions + missing[:, None] * self.last

    def distances(self, lengths: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Squared distances that belong to inner products with queries of the given squared lengths."""
        return np.maximum(0, self.reach ** 2 + lengths - 2 * scores)


def halves(points: np.ndarray, least: int) -> dict[int, tuple[int, float] | np.ndarray]:
    """A kd-tree in heap order: inner nodes cut their widest dimension at its median, leaves list their points."""
    tree: dict[int, tuple[int, float] | np.ndarray] = {}
    todo = [(0, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        low, high = (f(points[own], axis=0) for f in (np.min, np.max)) if len(own) else (np.zeros(1), np.zeros(1))
        if len(own) <= least or (low == high).all():
            tree[node] = own
            continue
        wide = int(np.argmax(high - low))
        values = points[own, wide]
        cut = float(np.median(values))
        right = values >= cut if cut > low[wide] else values > cut
        tree[node] = (wide, cut if cut > low[wide] else float(np.nextafter(cut, np.inf)))
        todo += [(2 * node + 1, own[~right]), (2 * node + 2, own[right])]
    return tree


def cells(tree: dict, points: np.ndarray) -> np.ndarray:
    """The leaf of every point, numbered from left to right."""
    order, todo = {}, [0]
    while todo:
        node = todo.pop()
        if isinstance(tree[node], tuple):
            todo += [2 * node + 2, 2 * node + 1]
        else:
            order[node] = len(order)
    out, todo = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        if isinstance(tree[node], tuple):
            wide, cut = tree[node]
            right = points[own, wide] >= cut
            todo += [(2 * node + 1, own[~right]), (2 * node + 2, own[right])]
        else:
            out[own] = order[node]
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, always summed in the same order, so that equal vectors score the same."""
    return np.add.reduce(a * b, axis=1)


class Search:
    """The queries of a block, and the nearest rows found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection, size: int, bound: np.ndarray):
        self.ids, self.vectors, self.projection, self.bound = ids, vectors, projection, bound
        self.lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.projected = vectors @ projection.directions
        self.best = Leaders(len(ids), size, np.float64)
        self.limit = chi_square(CONFIDENCE, DIMENSIONS)
        self.slack = 1e-12 * projection.reach * np.sqrt(self.lengths)

    def reaches(self) -> np.ndarray:
        """Squared projected distances up to which each query has to look."""
        worst = np.maximum(self.bound, self.best.scores[:, -1])
        return self.limit * (self.projection.distances(self.lengths, worst) + 1e-9 * self.projection.reach ** 2)

    def verify(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Scores rows for some queries by their full vectors."""
        rough = vectors @ self.vectors[queries].T
        worst = np.maximum(self.bound, self.best.scores[:, -1])[queries] - self.slack[queries]
        row, column = np.nonzero((rough >= worst) & (ids[:, None] != self.ids[queries]))
        for at in range(0, len(row), ROWS):
            r, q = row[at:at + ROWS], queries[column[at:at + ROWS]]
            score = inner_products(vectors[r], self.vectors[q])
            last = self.best.scores[q, -1]
            new = (score > last) | ((score == last) & (ids[r] < self.best.ids[q, -1]))
            self.best.add(q[new], score[new], ids[r][new])

    def look(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Searches the kd-tree of these rows from near to far: one leaf per query, then 1, 2, 4 … more."""
        points = self.projection.rows(vectors)
        # Equal points can't be cut apart by the tree, so large leaves are split.
        leaves = [leaf[k:k + LEAF] for leaf in halves(points, LEAF).values() if not isinstance(leaf, tuple) for k in range(0, len(leaf), LEAF)]
        low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
        away = np.zeros((len(self.ids), len(leaves)))
        for d in range(DIMENSIONS):
            own = self.projected[:, d, None]
            away += np.maximum(0, np.maximum(low[:, d] - own, own - high[:, d])) ** 2
        order = np.argsort(away, axis=1)
        start, end = 0, 1
        while start < len(leaves):
            turn = order[:, start:end]
            open_ = np.take_along_axis(away, turn, axis=1) <= self.reaches()[:, None]
            if not open_.any():
                return
            query, leaf = np.nonzero(open_)[0], turn[open_]
            sort = np.argsort(leaf, kind="stable")
            query, leaf = query[sort], leaf[sort]
            cuts = np.flatnonzero(np.diff(leaf, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(leaf)]):
                own = leaves[leaf[a]]
                self.verify(query[a:b], ids[own], vectors[own])
            start, end = end, 2 * end


def _index(rows: DataFrame, projection: Projection, sample: np.ndarray) -> DataFrame:
    """All rows, written in the order of the sample's kd-tree, a region of the projection side by side."""
    tree = halves(projection.rows(sample), max(1, SAMPLE // 256)) if len(sample) else {0: np.arange(0)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells(tree, projection.rows(matrix(batch["embedding"], projection.width)))
            yield pa.record_batch([pa.array(found), *batch.columns], ["cell", *batch.schema.names])

    placed = rows.mapInArrow(place, "cell long, vec_id long, query boolean, embedding array<double>")
    return materialize(placed.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id"))


def nearest(vectors: DataFrame, queries: Column, size: int = 20) -> DataFrame:
    """For each query, about the `size` rows with the largest inner product.

    vectors: vec_id (integer), embedding (array of numbers). Vectors that are
    null, empty or zero, or that hold null or non-finite components, take no
    part. A short vector counts as ending in zeros; of rows that share a vec_id
    the smallest vector counts. queries: a condition on `vectors` that selects
    the queries; a query does not find itself.

    Of the true neighbours, a share of `CONFIDENCE` or more is found on
    average. Every row is indexed; only the layout of the table and a first
    bound for the queries come from a sample of `SAMPLE` rows.

    Returns query_id, rank (from 1), vec_id, score (in double precision, ties
    to the smaller vec_id); all other rows where there are fewer than `size`.
    """
    spark = vectors.sparkSession
    result = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    values = F.transform("embedding", lambda x: x.cast("double"))
    rows = materialize(vectors.where(F.col("vec_id").isNotNull() & usable("embedding") & F.exists("embedding", lambda x: x != 0))
                       .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                       .agg(F.min(F.struct(values.alias("embedding"), F.coalesce(queries, F.lit(False)).alias("query"))).alias("row"))
                       .select("vec_id", "row.query", "row.embedding"))
    n, width, reach = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max(
        F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)))).first()
    if not n:
        return result
    projection = Projection(width, reach)
    sampled = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vec_id", "embedding").toArrow()
    sample_ids, sample = np.asarray(sampled["vec_id"]), matrix(sampled["embedding"], width)
    index = _index(rows, projection, sample).select("vec_id", "embedding")

    def search(shared):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state, held = Search(*shared.value), []
            for batch in batches:
                held.append((np.asarray(batch["vec_id"]), matrix(batch["embedding"], width)))
                if sum(len(ids) for ids, _ in held) >= ROWS:
                    state.look(*map(np.concatenate, zip(*held)))
                    held = []
            if held:
                state.look(*map(np.concatenate, zip(*held)))
            query, found, score = state.best.found()
            yield pa.record_batch([pa.array(x) for x in (state.ids[query], found, score)], ["query_id", "vec_id", "score"])
        return find

    for block in blocks(rows.where("query").select("vec_id", "embedding")):
        ids, own = np.asarray(block["vec_id"]), matrix(block["embedding"], width)
        first = own @ sample.T
        first[ids[:, None] == sample_ids] = -np.inf
        bound = np.partition(first, -size, axis=1)[:, -size] if len(sample_ids) > size else np.full(len(ids), -np.inf)
        shared = spark.sparkContext.broadcast((ids, own, projection, size, bound))
        found = ranked(index.mapInArrow(search(shared), "query_id long, vec_id long, score double"), ["query_id"], size)
        result = result.unionByName(materialize(found.select("query_id", "rank", "vec_id", "score")))
    return result
