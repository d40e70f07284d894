"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

All scores are exact inner products of fixed-point vectors, computed by table
lookups. A candidate's components are stored as bit planes: one byte holds one
bit of eight components. For each group of eight dimensions an anchor has a
table of the sums of all 256 subsets of its components, so a byte looks up eight
products at once, and the planes' sums are added up by shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molecula.llm.leaders import BLOCK, Leaders, blocks, matrix, ranked, usable
from molecula.operators.reuse import materialize

# Rows and anchors scored at once, so that tables and sums stay in the processor's cache.
ROWS, ANCHORS = 512, 512
# Most bytes of tables that a task holds; wide vectors so take smaller blocks of anchors.
TABLE_BYTES = 64 << 20


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Integers (rows x dimensions) as bytes (rows x bits x groups of eight dimensions), in two's complement."""
    planes = (values[:, None, :] >> np.arange(bits)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers that `bit_planes` packed."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("nbd,b->nd", bits, weights)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For every group of eight dimensions and every byte: each anchor's sum over the byte's dimensions."""
    grouped = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(grouped), 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + grouped[:, bit, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all rows (planes) with all anchors (sums)."""
    total = None
    for plane in range(planes.shape[1] - 1, -1, -1):
        part = sums[0][planes[:, plane, 0]]
        for group in range(1, len(sums)):
            part += sums[group][planes[:, plane, group]]
        if total is None:
            total = -part
        else:
            total <<= 1
            total += part
    return total


def _packed(vectors: DataFrame, anchors: Column, scale: int) -> tuple[DataFrame, int, int] | None:
    """vec_id, label, anchor and planes of all rows that take part, the number of planes, and of groups."""
    rows = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(anchors, F.lit(False)).alias("anchor"), "embedding")
    width, largest = rows.agg(F.max(F.size("embedding")), F.max(
        F.aggregate("embedding", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x.cast("double")))))).first()
    if width is None:
        return None
    groups, reach = max(1, -(-width // 8)), int(largest * scale) + 1
    if 8 * groups * reach * reach >= 1 << 55:
        raise ValueError(f"Scores of components up to {largest} at a scale of {scale} are too large for exact integers; choose a smaller scale.")
    bits = reach.bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                values = np.floor(scale * matrix(part["embedding"], 8 * groups)).astype(np.int64)
                planes = bit_planes(values, bits).reshape(len(values), -1)
                yield pa.record_batch([part["vec_id"], part["label"], part["anchor"], pa.array(map(bytes, planes), pa.binary())],
                                      ["vec_id", "label", "anchor", "planes"])

    packed = rows.mapInArrow(pack, "vec_id long, label long, anchor boolean, planes binary")
    one = packed.groupBy("vec_id").agg(F.min(F.struct("label", "planes", "anchor")).alias("row")).select("vec_id", "row.*")
    return materialize(one), bits, groups


def _planes(column: pa.Array | pa.ChunkedArray, bits: int, groups: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, bits, groups)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring negatives within a window below the positive.

    vectors: vec_id (integer), embedding (array of numbers), label (integer).
    Rows take part if all three have values and all components are finite. A
    short vector counts as ending in zeros; of rows that share a vec_id one
    counts, that with the smallest label, then the smallest vector by its bits.
    anchors: a condition on `vectors` that selects the anchors. Components
    become floor(scale * x), and scores are exact integers.

    An anchor's positives are the `positives` other rows of its label with the
    highest scores. Negatives have another label and a score of `least` to
    `most` percent of the positive's. Ties go to the smaller vec_id; with fewer
    rows than asked for, all are returned. Every block of anchors takes two
    passes over the rows, one for positives and one for negatives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    packed = _packed(vectors, anchors, scale)
    if packed is None:
        return result
    rows, bits, groups = packed
    kind = np.int32 if 8 * groups << 2 * bits < 1 << 31 else np.int64

    def tiles(block: pa.Table) -> list[tuple[slice, np.ndarray, np.ndarray]]:
        """Anchors `ANCHORS` at a time: their place, labels and tables."""
        values, labels = from_planes(_planes(block["planes"], bits, groups)), np.asarray(block["label"])
        places = [slice(k, k + ANCHORS) for k in range(0, len(labels), ANCHORS)]
        return [(place, labels[place], subset_sums(values[place], kind)) for place in places]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield np.asarray(part["vec_id"]), np.asarray(part["label"]), _planes(part["planes"], bits, groups)

    def find_positives(shared):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            own, labels = np.asarray(block["vec_id"]), np.asarray(block["label"])
            values = from_planes(_planes(block["planes"], bits, groups))
            of_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
            tables = {label: [(at[k:k + ANCHORS], subset_sums(values[at[k:k + ANCHORS]], kind)) for k in range(0, len(at), ANCHORS)]
                      for label, at in of_label.items()}
            best = Leaders(len(own), positives, np.int64)
            for ids, part_labels, planes in parts(batches):
                for label in np.unique(part_labels):
                    same = np.flatnonzero(part_labels == label)
                    for at, sums in tables.get(label, []):
                        score = scores(planes[same], sums)
                        row, column = np.nonzero(best.better(score, ids[same], at) & (ids[same][:, None] != own[at]))
                        best.add(at[column], score[row, column].astype(np.int64), ids[same][row])
            anchor, found, score = best.found()
            yield pa.record_batch([pa.array(own[anchor]), pa.array(found), pa.array(score)], ["anchor_id", "vec_id", "score"])
        return find

    def find_negatives(shared):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, positive_ids, positive_scores = shared.value
            own = np.asarray(block["vec_id"])
            # Rounded inwards, so that integer scores are compared exactly.
            low, high = -(-least * positive_scores // 100), most * positive_scores // 100
            best = [Leaders(len(own), negatives, np.int64) for _ in range(positives)]
            prepared = tiles(block)
            for ids, part_labels, planes in parts(batches):
                for place, labels, sums in prepared:
                    score = scores(planes, sums)
                    other = part_labels[:, None] != labels
                    for k in range(positives):
                        fits = other & (score <= high[place, k]) & (score >= low[place, k])
                        row, column = np.nonzero(fits & best[k].better(score, ids, place))
                        best[k].add(column + place.start, score[row, column].astype(np.int64), ids[row])
            for k in range(positives):
                anchor, found, score = best[k].found()
                yield pa.record_batch([pa.array(x) for x in (own[anchor], positive_ids[anchor, k], positive_scores[anchor, k], found, score)],
                                      ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
        return find

    size = max(64, min(BLOCK, TABLE_BYTES // (groups * 256 * np.dtype(kind).itemsize)))
    for block in blocks(rows.where("anchor").select("vec_id", "label", "planes"), size):
        own = np.asarray(block["vec_id"])
        near = ranked(rows.select("vec_id", "label", "planes").mapInArrow(
            find_positives(spark.sparkContext.broadcast(block)), "anchor_id long, vec_id long, score long"), ["anchor_id"], positives).toArrow()
        # Where an anchor has fewer positives, the empty window above all scores finds nothing.
        positive_ids, positive_scores = np.zeros((len(own), positives), np.int64), np.full((len(own), positives), -1)
        place = np.searchsorted(own, np.asarray(near["anchor_id"])), np.asarray(near["rank"]) - 1
        positive_ids[place], positive_scores[place] = near["vec_id"], near["score"]
        found = rows.select("vec_id", "label", "planes").mapInArrow(
            find_negatives(spark.sparkContext.broadcast((block, positive_ids, positive_scores))),
            "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
        result = result.unionByName(materialize(ranked(found, ["anchor_id", "positive_id"], negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))))
    return result
