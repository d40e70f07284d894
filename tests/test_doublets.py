"""Doublets planted among cells of known kinds."""

from __future__ import annotations

import numpy as np
import pytest

from molecula import catalog
from molecula.operators.doublets import artificial_doublets, detect_doublets
from tests.conftest import data_dir

MATRIX = "run_id long, sample string, barcode string, gene_id string, umi_count long"


def _cells(kinds: int, each: int, doublets: int, seed: int):
    """Made-up cells: a program of 15 genes per kind over a common background, and sums of two kinds."""
    draw = np.random.default_rng(seed)
    single = lambda kind: draw.poisson([14 if g // 15 == kind else 1 for g in range(15 * kinds)])
    cells = {f"K{kind}C{c}": single(kind) for kind in range(kinds) for c in range(each)}
    for d in range(doublets):
        a, b = draw.choice(kinds, 2, replace=False)
        cells[f"D{d}"] = single(a) + single(b)
    return cells


def test_finds_planted_doublets_and_leaves_single_cells(spark):
    # Half to three quarters of all doublets join two kinds, so these shares are what the given rate expects.
    samples = {"A": _cells(4, 250, 50, 1), "B": _cells(2, 600, 60, 2), "C": _cells(3, 60, 0, 3)}
    rows = [(1, s, cell, f"G{g:02d}", int(n)) for s, cells in samples.items() for cell, counts in cells.items() for g, n in enumerate(counts) if n]
    rows += [(1, "lone", "X", "G00", 5), (1, "two", "X", "G00", 5), (1, "two", "Y", "G01", 5)]
    found = detect_doublets(spark.createDataFrame(rows, MATRIX), rate_per_thousand=0.08).collect()
    assert len(found) == sum(map(len, samples.values())) + 3
    for sample in "ABC":
        planted = [r.is_doublet for r in found if r["sample"] == sample and r.barcode[0] == "D"]
        single = [r.is_doublet for r in found if r["sample"] == sample and r.barcode[0] == "K"]
        assert np.mean(single) < 0.01, (sample, np.mean(single))
        assert not planted or np.mean(planted) > 0.7, (sample, np.mean(planted))
    assert not any(r.is_doublet for r in found if r["sample"] in ("lone", "two"))


def test_pairs_join_each_cell_with_the_next(spark):
    rows = [(1, "A", b, g, n) for b, g, n in [("x", "g1", 1), ("y", "g1", 2), ("y", "g2", 4), ("z", "g3", 8)]] + [(2, "A", "x", "g1", 9)]
    pairs = artificial_doublets(spark.createDataFrame(rows, MATRIX)).collect()
    totals = {b: sum(r.umi_count for r in pairs if r.barcode == b) for b in "xyz"}
    assert {r.run_id for r in pairs} == {1} and sorted(totals.values()) == [7, 9, 14]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_doublets_of_tables(spark, dataset):
    found = catalog.detect_doublets(spark, data_dir(dataset)).collect()
    called = catalog.filtered_matrix(spark, data_dir(dataset)).select("run_id", "sample", "barcode").distinct().collect()
    assert {tuple(r)[:3] for r in found} == {tuple(r) for r in called} and len(found) == len(called)
    assert all(0 <= r.probability <= 1 for r in found)
