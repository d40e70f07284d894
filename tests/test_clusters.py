"""Clusters from stated centers against dense k-means."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from molecula import catalog
from molecula.operators.clusters import cluster_from_top_cells
from tests.conftest import data_dir

MATRIX = "run_id long, sample string, barcode string, gene_id string, umi_count long"


def plain_clusters(rows, k=4):
    samples, out = defaultdict(lambda: defaultdict(dict)), set()
    for run, sample, barcode, gene, n in rows:
        samples[run, sample][barcode][gene] = n
    for key, counts in samples.items():
        cells = sorted(counts, key=lambda b: (-sum(counts[b].values()), b))
        genes = sorted({g for c in counts.values() for g in c})
        x = np.array([[counts[c].get(g, 0) / sum(counts[c].values()) for g in genes] for c in cells])
        x = np.log1p(1e4 * x)
        centers, labels = x[:k].copy(), np.full(len(cells), -1)
        while True:
            away = ((x[:, None] - centers) ** 2).sum(axis=2)
            near = away <= away.min(axis=1, keepdims=True) + 1e-6
            new = np.array([old if old >= 0 and row[old] else int(np.argmax(row)) for old, row in zip(labels, near)])
            if (new == labels).all():
                break
            labels = new
            for i in set(labels.tolist()):
                centers[i] = x[labels == i].mean(axis=0)
        out |= {(*key, c, int(i) + 1) for c, i in zip(cells, labels)}
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
def test_clusters_of_tables(spark, dataset):
    rows = [tuple(r) for r in catalog.filtered_matrix(spark, data_dir(dataset)).select("run_id", "sample", "barcode", "gene_id", "umi_count").collect()]
    got = catalog.cluster_from_top_cells(spark, data_dir(dataset)).collect()
    assert {tuple(r) for r in got} == plain_clusters(rows) and len(got) == len({r[:3] for r in rows})


def test_ties_and_copies_keep_the_lowest_center(spark):
    rows = [(1, "S", f"c{i}", f"g{i // 5}", 7) for i in range(20)] + [(1, "T", "x", "g", 1), (2, "S", "y", "g", 1), (2, "S", "z", "h", 1)]
    got = cluster_from_top_cells(spark.createDataFrame(rows, MATRIX)).collect()
    assert {tuple(r) for r in got} == plain_clusters(rows)
    assert cluster_from_top_cells(spark.createDataFrame([], MATRIX)).collect() == []


def test_large_samples_get_the_same_clusters(spark):
    matrix = catalog.filtered_matrix(spark, data_dir("sf0.001"))
    whole, mixed = (cluster_from_top_cells(matrix, task_entries=n).collect() for n in (10**9, 200))
    assert sorted(whole) == sorted(mixed) != []
