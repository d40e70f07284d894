"""k-means over all genes from stated starting centers.

Cells stay sparse: a squared distance is the lengths of cell and center less
twice their inner product, and inner products are sums over the genes that a
cell has. A sample of up to TASK_ENTRIES matrix entries goes through all its
rounds in one task, so its entries are shuffled once. Larger samples stay
distributed: each round joins the expression table with the centers by gene and
passes over it once more to move them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molecula.operators.analysis import SAMPLE_GROUP, SCALE, normalize
from molecula.operators.reuse import discard, materialize

TASK_ENTRIES = 5_000_000  # most matrix entries of a sample that one task clusters, about 600 MB
# Centers this close to the smallest squared distance are equally near.
EQUALLY_NEAR = 1e-6
CELL = [*SAMPLE_GROUP, "barcode"]


def _nearest(distances: Column, current: Column) -> Column:
    """The number of the nearest center, from 1: the current one if it is among them, else the lowest."""
    least = F.array_min(distances)
    near = F.array_compact(F.transform(distances, lambda d, i: F.when(d <= least + EQUALLY_NEAR, i + 1)))
    return F.when(F.array_contains(near, current), current).otherwise(F.array_min(near))


def _assigned(cells: DataFrame, expr: DataFrame, centers: DataFrame, k: int) -> DataFrame:
    """Cells with their new cluster and whether it changed."""
    numbers = range(1, k + 1)
    of = lambda i: F.when(F.col("center") == i, F.col("value"))
    by_gene = centers.groupBy(*SAMPLE_GROUP, "gene_id").agg(*(F.coalesce(F.sum(of(i)), F.lit(0.0)).alias(f"w{i}") for i in numbers))
    lengths = centers.groupBy(*SAMPLE_GROUP).agg(F.array(*(F.sum(of(i) * of(i)) for i in numbers)).alias("lengths"))
    products = (expr.join(by_gene, [*SAMPLE_GROUP, "gene_id"]).groupBy(*CELL)
                .agg(F.array(*(F.sum(F.col("expr") * F.col(f"w{i}")) for i in numbers)).alias("products")))
    distance = F.transform("lengths", lambda length, i: F.col("length") + length - 2 * F.coalesce(F.get("products", i), F.lit(0.0)))
    return (cells.join(lengths, SAMPLE_GROUP).join(products, CELL, "left").withColumn("new", _nearest(distance, F.col("cluster")))
            .select(*CELL, "length", F.col("new").alias("cluster"), (~F.col("new").eqNullSafe(F.col("cluster"))).alias("changed")))


def _cluster_sample(k: int):
    """All rounds for the matrix entries of one sample."""
    def run(entries: pa.Table) -> pa.Table:
        barcodes, genes = (entries[c].combine_chunks().dictionary_encode() for c in ("barcode", "gene_id"))
        cell, gene = barcodes.indices.to_numpy(), genes.indices.to_numpy()
        n_genes, umis = len(genes.dictionary), entries["umi_count"].to_numpy().astype(float)
        total = np.bincount(cell, umis)
        expr = np.log1p(umis * SCALE / total[cell])
        length = np.bincount(cell, expr * expr)
        largest = pc.sort_indices(pa.table({"umis": total, "barcode": barcodes.dictionary}),
                                  sort_keys=[("umis", "descending"), ("barcode", "ascending")]).to_numpy()[:k]
        centers = np.stack([np.bincount(gene[cell == c], expr[cell == c], n_genes) for c in largest])
        own, settled = np.full(len(total), -1), False
        while not settled:
            products = np.stack([np.bincount(cell, expr * center[gene]) for center in centers])
            distance = length + (centers * centers).sum(axis=1)[:, None] - 2 * products
            near = distance <= distance.min(axis=0) + EQUALLY_NEAR
            stays = (own >= 0) & near[own, np.arange(len(own))]
            before, own = own, np.where(stays, own, near.argmax(axis=0))
            settled = (before == own).all()
            n = np.bincount(own, minlength=len(centers))
            sums = np.bincount(own[cell] * n_genes + gene, expr, centers.size).reshape(centers.shape)
            centers = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centers)
        keys = {c: pa.repeat(entries[c][0], len(own)) for c in SAMPLE_GROUP}
        return pa.table({**keys, "barcode": barcodes.dictionary, "cluster": own + 1})
    return run


def cluster_from_top_cells(filtered: DataFrame, k: int = 4, task_entries: int = TASK_ENTRIES) -> DataFrame:
    """Clusters of each sample's cells, starting at the `k` cells with the most molecules.

    filtered: the matrix of called cells. A cell's components are ln(1 + its
    molecules of a gene per 10,000). Every round gives each cell its nearest
    center and then moves each center to the mean of its cells; one without
    cells stays. A sample is done when none of its cells changes; there is no
    other limit. Samples of fewer than `k` cells have a center per cell. Those
    of at most `task_entries` matrix entries are clustered by one task each.

    Returns run_id, sample, barcode, cluster (from 1; numbers may be missing).
    """
    matrix = materialize(filtered.select(*CELL, "gene_id", "umi_count"))
    large = materialize(matrix.groupBy(*SAMPLE_GROUP).count().where(F.col("count") > task_entries).select(*SAMPLE_GROUP))
    small = (matrix.join(large, SAMPLE_GROUP, "left_anti").groupBy(*SAMPLE_GROUP)
             .applyInArrow(_cluster_sample(k), matrix.select(*CELL, F.lit(0).cast("long").alias("cluster")).schema))
    if large.isEmpty():
        return small
    return small.unionByName(_rounds(materialize(matrix.join(large, SAMPLE_GROUP, "left_semi")), k))


def _rounds(matrix: DataFrame, k: int) -> DataFrame:
    """Cells with their cluster, each round being a pass over the matrix entries of all samples."""
    expr = materialize(normalize(matrix, SAMPLE_GROUP, "barcode").select(*CELL, "gene_id", "expr"))
    rank = Window.partitionBy(*SAMPLE_GROUP).orderBy(F.desc("umis"), "barcode")
    first = (matrix.groupBy(*CELL).agg(F.sum("umi_count").alias("umis")).withColumn("center", F.row_number().over(rank))
             .where(F.col("center") <= k).select(*CELL, "center"))
    centers = materialize(expr.join(first, CELL).select(*SAMPLE_GROUP, "center", "gene_id", F.col("expr").alias("value")))
    cells = materialize(expr.groupBy(*CELL).agg(F.sum(F.col("expr") * F.col("expr")).alias("length"))
                        .withColumn("cluster", F.lit(None).cast("int")))
    done = cells.limit(0).select(*CELL, "cluster")
    while True:
        assigned = materialize(_assigned(cells, expr, centers, k))
        moving = assigned.where("changed").select(*SAMPLE_GROUP).distinct()
        done = done.unionByName(assigned.join(moving, SAMPLE_GROUP, "left_anti").select(*CELL, "cluster"))
        discard(cells)
        cells = materialize(assigned.join(moving, SAMPLE_GROUP, "left_semi").drop("changed"))
        if cells.isEmpty():
            return done.select(*CELL, F.col("cluster").cast("long"))
        sizes = cells.groupBy(*SAMPLE_GROUP, F.col("cluster").alias("center")).agg(F.count("*").alias("n"))
        means = (expr.join(cells.select(*CELL, F.col("cluster").alias("center")), CELL)
                 .groupBy(*SAMPLE_GROUP, "center", "gene_id").agg(F.sum("expr").alias("total"))
                 .join(sizes, [*SAMPLE_GROUP, "center"]).select(*SAMPLE_GROUP, "center", "gene_id", (F.col("total") / F.col("n")).alias("value")))
        before = centers
        centers = materialize(means.unionByName(before.join(moving, SAMPLE_GROUP, "left_semi").join(sizes, [*SAMPLE_GROUP, "center"], "left_anti")))
        discard(before)
