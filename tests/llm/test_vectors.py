"""Vector searches against scoring all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from molecula.llm import hard_negatives, leaders, neighbours, queries
from tests.conftest import data_dir

VECTORS = "vec_id long, embedding array<double>, label int, row string, score double"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", 0.0)
                                  for i, v, label in rows], VECTORS)


def plain_negatives(rows, every, positives=5, negatives=3, scale=256):
    usable = {i: ([int(np.floor(scale * x)) for x in v], label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = max((len(v) for v, _ in usable.values()), default=0)
    ids = np.array(sorted(usable))
    values = np.array([usable[i][0] + [0] * (width - len(usable[i][0])) for i in ids], object).reshape(len(ids), width)
    labels, out = np.array([usable[i][1] for i in ids]), []
    for a in ids[ids % every == 0]:
        at = int(np.searchsorted(ids, a))
        score = [int(s) for s in (values @ values[at] if width else np.zeros(len(ids)))]
        order = sorted(range(len(ids)), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[at] and i != at][:positives]:
            fits = [i for i in order if labels[i] != labels[at] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fits[:negatives])]
    return sorted(tuple(map(int, row)) for row in out)


def mined(spark, rows, every):
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(table(spark, rows), F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("width,size", [(64, 4096), (13, 7), (3, 4096)])
def test_hard_negatives_equal_scoring_all_pairs(spark, monkeypatch, width, size):
    monkeypatch.setattr(hard_negatives, "BLOCK", size)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    draw = np.random.default_rng(width)
    vectors = draw.normal(size=(500, width)) + draw.normal(size=(8, width))[draw.integers(0, 8, 500)]
    vectors[100:250] = vectors[7]
    rows = [(i, v, int(draw.integers(0, 3))) for i, v in enumerate(vectors)]
    assert mined(spark, rows, 10) == plain_negatives(rows, 10)


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, [1, 1], 1), (2, [1, 1], 1), (4, [.8, .8, .1], 2), (3, [1e3, -7.3], 2), (5, None, 1), (6, [1, 1], None), (7, [1, None], 2),
            (8, [float("nan"), 1], 2), (9, [float("inf")], 2), (10, [], 2), (11, [.7, .8], 3), (-20, [.9, .9], 2), (12, [-1, -1], 1)]
    assert mined(spark, rows, 2) == plain_negatives(rows, 2)
    assert mined(spark, [*rows, rows[0], rows[2], (None, [1, 1], 2)], 2) == plain_negatives(rows, 2)
    assert mined(spark, [], 2) == mined(spark, rows[:1], 2) == []
    with pytest.raises(ValueError, match="smaller scale"):
        mined(spark, [(0, [1e30], 1)], 2)


def test_planes_hold_negative_values():
    values = np.array([[-256, 255, 0, 1, -1, 7, 100, -100]])
    planes = hard_negatives.bit_planes(values, 10)
    assert (hard_negatives.from_planes(planes) == values).all()
    assert hard_negatives.scores(planes, hard_negatives.subset_sums(values, np.int64)) == [[(values ** 2).sum()]]


def plain_nearest(rows, every, size=20):
    usable = {i: v for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    width = max(map(len, usable.values()), default=0)
    ids = np.array(sorted(usable))
    values = np.array([[*usable[i], *[0.0] * (width - len(usable[i]))] for i in ids])
    out = {}
    for a in ids[ids % every == 0]:
        score = np.add.reduce(values * values[np.searchsorted(ids, a)], axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != a][:size]
        out[int(a)] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def searched(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(got, want):
    hits = sum(len({i for i, _ in got.get(q, [])} & {i for i, _ in near}) for q, near in want.items())
    return hits / sum(map(len, want.values()))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_finds_nearest_vectors(spark, monkeypatch, folder):
    monkeypatch.setattr(neighbours, "SAMPLE", 256)
    monkeypatch.setattr(neighbours, "LEAF", 32)
    rows = spark.read.parquet(data_dir(folder) + "/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    got, want = searched(queries.nearest_vectors(spark, data_dir(folder))), plain_nearest(rows, 20)
    assert recall(got, want) >= 0.95
    assert {q: len(near) for q, near in got.items()} == {q: len(near) for q, near in want.items()}


def test_finds_nearest_vectors_of_any_length_and_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE", 100)
    monkeypatch.setattr(neighbours, "LEAF", 16)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 12)) * draw.uniform(.2, 2, (900, 1))
    vectors[300:600] = vectors[40]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    got, want = searched(neighbours.nearest(table(spark, rows), F.col("vec_id") % 20 == 0)), plain_nearest(rows, 20)
    assert recall(got, want) >= 0.95
    assert got[320] == want[320] and [i for i, _ in got[320]][0] < 900


def test_nearest_of_odd_rows(spark):
    rows = [(0, [1, 1], 1), (20, [1, 1, .5], 1), (4, [.8], None), (5, None, 1), (7, [1, None], 2), (8, [float("nan"), 1], 2),
            (9, [float("inf")], 2), (10, [], 2), (11, [0, 0], 3), (-20, [-9, .9], 2)]
    near = lambda rows: searched(neighbours.nearest(table(spark, rows), F.col("vec_id") % 20 == 0))
    assert near(rows) == near([*rows, rows[0], rows[1], (None, [1, 1], 1)]) == plain_nearest(rows, 20)
    assert near([]) == near(rows[:1]) == {}


def test_chi_square_of_tables():
    assert abs(neighbours.chi_square(0.95, 8) - 15.507) < 1e-3 and abs(neighbours.chi_square(0.5, 2) - 1.386) < 1e-3


def test_leaders_keep_smaller_ids_among_equal_scores():
    best = leaders.Leaders(1, 2, np.int64)
    for ids in ([5, 9], [7], [3]):
        best.add(np.zeros(len(ids), int), np.ones(len(ids), np.int64), np.array(ids))
    assert best.ids.tolist() == [[3, 5]]
