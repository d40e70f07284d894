"""Marker genes of given clusters against a dense computation over all cells."""

import math
from collections import defaultdict

import numpy as np
import pytest

from molecula.functions.stats import t_two_sided_p
from molecula.operators.labelled import label_unassigned_cells, markers_of_given_clusters
from molecula.operators.matrix import count_matrix
from molecula.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir

COUNTS = "run_id long, sample string, barcode string, gene_id string, umi_count long"
LABELS = "run_id long, sample string, barcode string, cluster long"


def _tested(inside: np.ndarray, outside: np.ndarray) -> tuple:
    """Welch's t and its p-value, or nulls where there is nothing to test."""
    if min(len(inside), len(outside)) < 2:
        return None, None
    v1, v2 = inside.var(ddof=1), outside.var(ddof=1)
    if max(v1, v2) < 1e-12:
        return None, None
    e1, e2 = v1 / len(inside), v2 / len(outside)
    t = (inside.mean() - outside.mean()) / math.sqrt(e1 + e2)
    t = 0.0 if abs(t) <= 1e-9 else t
    freedom = (e1 + e2) ** 2 / (e1 ** 2 / (len(inside) - 1) + e2 ** 2 / (len(outside) - 1))
    return t, float(t_two_sided_p(np.array([t]), np.array([freedom]))[0])


def _dense_markers(counts, labels) -> list[tuple]:
    given = {tuple(r[:3]): r[3] for r in labels if r[3] is not None}
    cells = defaultdict(lambda: defaultdict(dict))
    for run, sample, barcode, gene, n in counts:
        if (run, sample, barcode) in given:
            cells[run, sample][barcode][gene] = n
    rows = []
    for (run, sample), matrix in cells.items():
        genes = sorted({g for c in matrix.values() for g in c})
        values = np.array([[math.log1p(1e4 * c.get(g, 0) / sum(c.values())) for g in genes] for c in matrix.values()])
        cluster = np.array([given[run, sample, b] for b in matrix])
        for k in sorted(set(cluster.tolist())):
            inside, outside = values[cluster == k], values[cluster != k]
            tests = [_tested(inside[:, g], outside[:, g]) for g in range(len(genes))]
            p = sorted(p for _, p in tests if p is not None)
            adjusted = [None if own is None else min(1.0, *(len(p) * q / (i + 1) for i, q in enumerate(p) if q >= own), 1.0)
                        for _, own in tests]
            share = lambda side, g: float((side[:, g] > 0).mean()) if len(side) else None
            mean = lambda side, g: float(side[:, g].mean()) if len(side) else None
            rows += [(run, sample, k, gene, share(inside, g), share(outside, g), mean(inside, g), mean(outside, g), *tests[g], adjusted[g])
                     for g, gene in enumerate(genes)]
    return rows


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_markers_equal_dense_computation(spark, dataset):
    t = Tables(spark, data_dir(dataset))
    counts = count_matrix(t.seq_reads, t.sheet_rows)
    expected = _dense_markers(counts.collect(), t.cell_labels.select("run_id", "sample", "barcode", "cluster").collect())
    assert any(row[-1] is not None for row in expected)
    assert_same_rows(markers_of_given_clusters(counts, t.cell_labels).collect(), expected)


def test_markers_of_small_and_lonely_clusters(spark):
    counts = [(1, "a", "c1", "g", 2), (1, "a", "c2", "g", 2), (1, "a", "c2", "h", 1), (1, "a", "c3", "h", 5), (1, "a", "c4", "h", 5),
              (2, "b", "c1", "g", 1), (2, "b", "c9", "h", 1)]
    labels = [(1, "a", "c1", 1), (1, "a", "c1", 1), (1, "a", "c2", 1), (1, "a", "c3", 4), (1, "a", "c4", 4), (1, "a", "gone", 7),
              (2, "b", "c1", 3), (2, "b", "c9", None)]
    found = markers_of_given_clusters(spark.createDataFrame(counts, COUNTS), spark.createDataFrame(labels, LABELS)).collect()
    assert_same_rows(found, _dense_markers(counts, labels))
    lonely = [r for r in found if r["run_id"] == 2]
    assert [(r["gene_id"], r["share_in"], r["share_out"], r["mean_out"], r["t"]) for r in lonely] == [("g", 1.0, None, None, None)]


def test_open_cells_take_the_most_similar_cluster(spark):
    counts = [(1, "a", "in1", "g", 50), (1, "a", "in2", "h", 50), (1, "a", "in3", "h", 50),
              (1, "a", "like_g", "g", 40), (1, "a", "neither", "x", 40), (1, "a", "tiny", "g", 1), (2, "b", "alone", "g", 9)]
    labels = [(1, "a", "in1", 5), (1, "a", "in2", 3), (1, "a", "in3", 3)]
    found = label_unassigned_cells(spark.createDataFrame(counts, COUNTS), spark.createDataFrame(labels, LABELS))
    assert_same_rows(found.collect(), [(1, "a", "like_g", 5, 1.0, 0.0), (1, "a", "neither", 3, 0.0, 0.0), (2, "b", "alone", None, None, None)])
