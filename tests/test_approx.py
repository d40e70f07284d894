"""Approximate statistics stay within their error bounds of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from molecula import catalog
from tests.conftest import data_dir


def test_sketches_within_bounds(spark):
    root = data_dir("sf0.01")
    exact_cells = {(r.run_id, r.sample, r.barcode): r.umis
                   for r in catalog.cell_qc_metrics(spark, root).collect() if r.umis > 0}
    approx_cells = {(r.run_id, r.sample, r.barcode): r.umis
                    for r in catalog.approx_umis_per_cell(spark, root).collect()}
    assert set(approx_cells) == set(exact_cells)
    errors = [abs(approx_cells[k] - v) / v for k, v in exact_cells.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    demuxed = catalog.demultiplex(spark, root).where("status = 'assigned'")
    exact = {(r.run_id, r.sample): (r.b, r.g) for r in demuxed.groupBy("run_id", "sample")
             .agg(F.count_distinct("barcode").alias("b"), F.count_distinct("gene_id").alias("g"))
             .collect()}
    for r in catalog.approx_cells_per_sample(spark, root).collect():
        b, g = exact[(r.run_id, r.sample)]
        assert abs(r.barcodes - b) <= 0.05 * b and abs(r.genes - g) <= 0.05 * g


def test_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    per_sample = {}
    for r in catalog.barcode_ranks(spark, root).collect():
        per_sample.setdefault((r.run_id, r.sample), []).append(r.umis)
    for r in catalog.approx_umi_quantiles(spark, root).collect():
        values = sorted(per_sample[(r.run_id, r.sample)])
        n = len(values)
        assert r.barcodes == n
        for q, got in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (q, got)
