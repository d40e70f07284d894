"""Searching all rows for the best partners of a set of queries, in blocks.

The queries are cut into blocks of bounded size. Each block is broadcast, and
every task keeps the best partners it has seen per query while it reads its
rows, so no pairs are written and rows are never shuffled to the queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
_LAST = np.iinfo(np.int64).max


class Leaders:
    """The `size` best ids of each query: higher scores first, ties by smaller id."""

    def __init__(self, queries: int, size: int, kind: type):
        self.lowest = -np.inf if kind is np.float64 else -(1 << 62)
        self.scores = np.full((queries, size), self.lowest, kind)
        self.ids = np.full((queries, size), _LAST)

    def better(self, scores: np.ndarray, ids: np.ndarray, at: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Which of `scores` (a row per id, a column per query) would enter."""
        last, last_id = self.scores[at, -1], self.ids[at, -1]
        return (scores > last) | ((scores == last) & (ids[:, None] < last_id))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in triples of query, score and id."""
        if not len(queries):
            return
        size, touched = self.scores.shape[1], np.unique(queries)
        queries = np.concatenate([np.repeat(touched, size), queries])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, queries))
        starts = np.searchsorted(queries[order], touched)
        best = order[starts[:, None] + np.arange(size)]
        self.scores[touched], self.ids[touched] = scores[best], ids[best]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of all that are held."""
        queries, place = np.nonzero(self.ids != _LAST)
        return queries, self.ids[queries, place], self.scores[queries, place]


def blocks(queries: DataFrame, size: int = BLOCK, vec_id: str = "vec_id") -> Iterator[pa.Table]:
    """`queries` as tables of about `size` rows, sorted by id."""
    n = -(-queries.count() // size)
    for k in range(n):
        yield queries.where(F.pmod(F.xxhash64(vec_id), F.lit(n)) == k).toArrow().sort_by(vec_id)


def ranked(found: DataFrame, keys: list[str], size: int, score: str | Column = "score", vec_id: str = "vec_id") -> DataFrame:
    """The `size` best rows of each key over all tasks, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.float64) -> np.ndarray:
    """A column of lists as a matrix; short lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths().fill_null(0))
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
    return out


def usable(vector: str) -> Column:
    """Whether a vector has a value, and only finite ones."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
