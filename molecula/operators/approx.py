"""Approximate per-cell and per-sample statistics for very large read sets.

These trade a bounded error for a single shuffle with bounded partial
aggregates merged map-side: DataSketches HLL sketches for distinct counts
and Greenwald–Khanna summaries for quantiles. An HLL sketch keeps a small
set as a list of 26-bit coupons, so small counts (most barcodes) are
practically exact, and switches to 2^lg_k registers as the set grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molecula.operators.cells import BARCODE_KEYS, SAMPLE_KEYS, barcode_umis
from molecula.operators.demux import assigned_reads

# log2 of the register count of the HLL sketches: 12 gives about 1.6%
# relative standard error and at most 4 KB per group.
CELL_LG_K = 12
SAMPLE_LG_K = 14
QUANTILES = (0.25, 0.5, 0.75, 0.99)
QUANTILE_ACCURACY = 10000


def _estimate(col, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_umis_per_cell(reads: DataFrame, sheet: DataFrame, lg_k: int = CELL_LG_K) -> DataFrame:
    """Estimated distinct (UMI, gene) pairs per barcode of each sample."""
    a = assigned_reads(reads, sheet, mapped_only=True)
    pair = F.concat_ws("\u0001", "umi", "gene_id")
    return a.groupBy(*BARCODE_KEYS).agg(_estimate(pair, lg_k).alias("umis"))


def approx_cells_per_sample(reads: DataFrame, sheet: DataFrame, lg_k: int = SAMPLE_LG_K) -> DataFrame:
    """Estimated distinct barcodes and distinct genes per sample."""
    a = assigned_reads(reads, sheet)
    return a.groupBy(*SAMPLE_KEYS).agg(
        _estimate("barcode", lg_k).alias("barcodes"),
        F.coalesce(_estimate("gene_id", lg_k), F.lit(0)).alias("genes"))


def approx_umi_quantiles(reads: DataFrame, sheet: DataFrame, quantiles=QUANTILES,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 99th percentile of molecules per barcode.

    Molecules per barcode are exact; only the quantiles are approximate,
    each within 1/accuracy of the sample's barcode count in rank.
    """
    b = barcode_umis(reads, sheet).where(F.col("umis") > 0)
    q = F.percentile_approx("umis", list(quantiles), accuracy)
    g = b.groupBy(*SAMPLE_KEYS).agg(F.count(F.lit(1)).alias("barcodes"), q.alias("_q"))
    names = ["q25", "q50", "q75", "q99"]
    return g.select(*SAMPLE_KEYS, "barcodes",
                    *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
