"""Secondary analysis of count matrices: normalization, variable genes,
principal components, k-means clusters, a 2-D embedding and marker genes.

Every step runs for all groups at once — a group is a sample (keys
run_id, sample; cells are barcodes) or a run's combined matrix (key run_id;
cells are cell ids) — so there is no driver loop over samples, and no task
ever holds a group of unbounded size. The components of a group of up to
TASK_ENTRIES matrix entries are computed in one task, so that its entries are
shuffled once; larger groups take the same steps as distributed passes:

- Normalization scales each cell to counts per 10,000 molecules and takes
  log1p; a window over one cell's genes is bounded by the annotation.
- Variable genes come from per-(group, gene) sums of x and x², never from
  gene pairs.
- Principal components: each scaled variable gene gets a fixed signed-hash
  vector of `dims` entries (a random projection, which preserves distances
  between cells up to a small distortion), so each non-zero emits `dims`
  values and each cell sums them. Each group's dims × dims covariance is a
  sum over parts of bounded size of its cells; its eigenvectors
  are computed from that small matrix alone (one row per group), and cells
  are projected onto them with array expressions.
- k-means (Lloyd's algorithm) starts from k-means++ seeds, drawn with hashed
  exponential keys. Groups of up to TASK_POINTS cells, a few numbers each, are
  clustered by one task per group. Larger ones are seeded together (one pass
  per seed) and iterate on a table of centers (k rows per group): each iteration
  is one pass over the cells' components, joined 1:1 to their group's
  centers, and a group leaves the iterations once its centers settle. The
  centers are written as a table each round: Spark then knows how small they
  are when it joins them, and a lost executor does not replay earlier rounds.
- Marker genes: Welch's t-test of log-normalized expression in a cluster
  against the rest of its group, from per-(group, cluster, gene) sums;
  p-values from Student's t distribution, Benjamini–Hochberg adjusted per
  cluster.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molecula.functions.stats import t_two_sided_p
from molecula.operators.reuse import materialize

SCALE = 1e4            # counts per 10,000 molecules
DIMS = 32              # width of the random projection
N_COMPONENTS = 10      # principal components kept
K = 6                  # clusters per group
TOL = 1e-6
MIN_VARIANCE = 1e-12   # genes of no more do not vary
TASK_ENTRIES = 5_000_000  # most matrix entries of a group that one task projects, about 800 MB
PART_CELLS = 20_000    # cells whose products are summed at a time
TASK_POINTS = 100_000  # most cells of a group that one task clusters, about 30 MB
SEED = 42


def _array_sum(arr):
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def _dot(a, b):
    return _array_sum(F.zip_with(a, b, lambda x, y: x * y))


def _sq_dist(a, b):
    return _array_sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def normalize(matrix: DataFrame, group_keys: list[str], cell_col: str) -> DataFrame:
    """(group…, cell, gene_id, cp10k, expr): counts per 10,000 molecules of
    the cell, and expr = log1p(cp10k)."""
    cell = [*group_keys, cell_col]
    total = F.sum("umi_count").over(Window.partitionBy(*cell))
    cp10k = F.col("umi_count") * SCALE / total
    return (matrix.select(*cell, "gene_id", "umi_count")
                  .select(*cell, "gene_id", cp10k.alias("cp10k"))
                  .withColumn("expr", F.log1p("cp10k")))


def cell_table(expr: DataFrame, group_keys: list[str], cell_col: str) -> DataFrame:
    """(group…, cell): every cell of the normalized matrix."""
    return expr.select(*group_keys, cell_col).distinct()


def group_sizes(cells: DataFrame, group_keys: list[str]) -> DataFrame:
    return cells.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("n_cells"))


def variable_genes(expr: DataFrame, sizes: DataFrame, group_keys: list[str],
                   n_genes: int | None = None, genes: DataFrame | None = None) -> DataFrame:
    """(group…, gene_id, mean, sd): the genes whose log-normalized expression
    varies in a group (zeros included), or the `n_genes` of highest variance
    (ties by gene_id). With `genes` (a gene_id table), only those genes compete."""
    if genes is not None:
        expr = expr.join(genes.select("gene_id").distinct(), "gene_id", "left_semi")
    g = (expr.groupBy(*group_keys, "gene_id")
             .agg(F.sum("expr").alias("_s1"), F.sum(F.col("expr") * F.col("expr")).alias("_s2"))
             .join(sizes, group_keys))
    n = F.col("n_cells")
    mean = F.col("_s1") / n
    var = (F.col("_s2") - n * mean * mean) / (n - 1)
    rank = Window.partitionBy(*group_keys).orderBy(F.desc("_var"), "gene_id")
    g = g.where(n > 1).withColumn("_var", var).where(F.col("_var") > MIN_VARIANCE)
    if n_genes is not None:
        g = g.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= n_genes)
    return (g.select(*group_keys, "gene_id", mean.alias("mean"), F.sqrt("_var").alias("sd")))


def _sign(dim: int, seed: int) -> Column:
    """0 if a gene's value is added to entry `dim` of a cell's projection, 1 if it is subtracted."""
    return F.xxhash64("gene_id", F.lit(seed), F.lit(dim)).bitwiseAND(1)


def sketch(expr: DataFrame, hvg: DataFrame, cells: DataFrame, group_keys: list[str],
           cell_col: str, dims: int = DIMS, seed: int = SEED) -> DataFrame:
    """(group…, cell, y): each cell's scaled variable-gene expression
    projected onto `dims` signed-hash directions (entries ±1/sqrt(dims)).
    Cells without variable-gene expression get a zero vector."""
    cell = [*group_keys, cell_col]
    scale = 1.0 / math.sqrt(dims)
    # A cell's genes are brought together as they are, not as `dims` values each.
    v = (expr.join(hvg, [*group_keys, "gene_id"])
             .select(*cell, "gene_id", (F.col("expr") / F.col("sd") * scale).alias("_v")).repartition(*cell))
    summed = v.groupBy(*cell).agg(F.array(*(F.sum(F.when(_sign(j, seed) == 0, F.col("_v")).otherwise(-F.col("_v"))) for j in range(dims))).alias("y"))
    zeros = F.array_repeat(F.lit(0.0), dims)
    return (cells.join(summed, cell, "left")
                 .select(*cell, F.coalesce("y", zeros).alias("y")))


def _directions(cov: np.ndarray, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """The top principal components of a covariance, one a row, and their variances."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:n_components]
    comps = vecs[:, order].T
    # Deterministic sign: the largest entry of each component is positive.
    flip = np.sign(comps[np.arange(len(comps)), np.abs(comps).argmax(axis=1)])
    return comps * np.where(flip == 0, 1.0, flip)[:, None], np.clip(vals[order], 0.0, None)


def _eigen_schema(keys: T.StructType) -> T.StructType:
    return T.StructType([*keys.fields,
                         T.StructField("center", T.ArrayType(T.DoubleType())),
                         T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType()))),
                         T.StructField("variance", T.ArrayType(T.DoubleType()))])


def _eigen(group_keys: list[str], n_components: int):
    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                n = rec.n
                mean = np.asarray(rec.mean, dtype=float)
                second = np.asarray(rec.outer, dtype=float).reshape(len(mean), len(mean))
                cov = (second / n - np.outer(mean, mean)) * (n / (n - 1))
                comps, variance = _directions(cov, n_components)
                rows.append({**{k: getattr(rec, k) for k in group_keys},
                             "center": mean.tolist(),
                             "components": [c.tolist() for c in comps],
                             "variance": variance.tolist()})
            yield pd.DataFrame(rows, columns=[*group_keys, "center", "components", "variance"])
    return run


def _moments_schema(keys: T.StructType) -> T.StructType:
    return T.StructType([*keys.fields, T.StructField("n", T.LongType()),
                         T.StructField("total", T.ArrayType(T.DoubleType())),
                         T.StructField("outer", T.ArrayType(T.DoubleType()))])


def _moments(group_keys: list[str]):
    """Number, sum and summed outer products of the `y` of some of a group's cells."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        y = np.stack(part["y"])
        return part[group_keys].head(1).assign(n=len(y), total=[y.sum(axis=0)], outer=[(y.T @ y).ravel()])
    return run


def principal_components(points: DataFrame, group_keys: list[str], cell_col: str,
                         n_components: int = N_COMPONENTS) -> DataFrame:
    """(group…, cell, pcs): each cell's coordinates on its group's top
    principal components of `y`. Cells of groups of fewer than 3, which have
    none, lie at 0."""
    cell = [*group_keys, cell_col]
    points = materialize(points)
    keys = T.StructType([points.schema[k] for k in group_keys])
    parts = group_sizes(points, group_keys).select(*group_keys, F.ceil(F.col("n_cells") / PART_CELLS).alias("_parts"))
    dealt = points.join(parts, group_keys).select(*group_keys, F.pmod(F.xxhash64(cell_col), "_parts").alias("_part"), "y")
    moments = dealt.groupBy(*group_keys, "_part").applyInPandas(_moments(group_keys), _moments_schema(keys))
    total = lambda c: vector_to_array(Summarizer.sum(array_to_vector(c)))
    stats = (moments.groupBy(*group_keys).agg(F.sum("n").alias("n"), total("total").alias("total"), total("outer").alias("outer"))
                    .where(F.col("n") >= 3)
                    .select(*group_keys, "n", F.transform("total", lambda x: x / F.col("n")).alias("mean"), "outer"))
    eig = stats.mapInPandas(_eigen(group_keys, n_components), _eigen_schema(keys))
    centered = F.zip_with("y", "center", lambda a, b: a - b)
    origin = F.array_repeat(F.lit(0.0), n_components)
    return (points.join(eig, group_keys, "left")
                  .select(*cell, F.coalesce(F.transform("components", lambda c: _dot(centered, c)), origin).alias("pcs")))


def _assign(points: DataFrame, centers: DataFrame, group_keys: list[str],
            keep_center: bool = False) -> DataFrame:
    """Points with the cluster of their nearest center (ties: lower index)
    and, with `keep_center`, that center as `_prev`. Each group's centers
    are one row, so the join is 1:1 per point."""
    packed = (centers.groupBy(*group_keys)
                     .agg(F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("_c")))
    start = F.struct(F.lit(-1).alias("cluster"), F.lit(float("inf")).alias("d"),
                     F.lit(None).cast("array<double>").alias("center"))
    best = F.aggregate(
        "_c", start,
        lambda acc, c: F.when(_sq_dist("pcs", c["center"]) < acc["d"],
                              F.struct(c["cluster"].alias("cluster"),
                                       _sq_dist("pcs", c["center"]).alias("d"),
                                       c["center"].alias("center")))
                        .otherwise(acc))
    cols = [*points.columns, best["cluster"].alias("cluster")]
    if keep_center:
        cols.append(best["center"].alias("_prev"))
    return points.join(packed, group_keys).select(*cols)


def _step(points: DataFrame, centers: DataFrame, group_keys: list[str]) -> DataFrame:
    """One Lloyd round: new centers, each with `moved`, its squared distance
    from the center it replaces."""
    return (_assign(points, centers, group_keys, keep_center=True)
            .groupBy(*group_keys, "cluster")
            .agg(vector_to_array(Summarizer.mean(array_to_vector("pcs"))).alias("center"),
                 F.any_value("_prev").alias("_prev"))
            .select(*group_keys, "cluster", "center", _sq_dist("center", "_prev").alias("moved")))


def _seed_centers(pts: DataFrame, group_keys: list[str], k: int, seed: int) -> DataFrame:
    """(group…, cluster, center): k-means++ seeding for every group at once.

    The first center is a uniformly drawn point; each further center is a
    point drawn with probability proportional to its squared distance to
    the nearest chosen center. A draw is the point of smallest
    -ln(u) / weight, u being a uniform number hashed from the cell and the
    draw number (an exact weighted draw, and the same on any partitioning),
    so each draw is one pass over the points and a min-by per group. Points
    that coincide with chosen centers are never drawn, so a group with fewer
    distinct points than k gets fewer centers.
    """
    cell = [c for c in pts.columns if c not in group_keys and c != "pcs"]

    def drawn(weighted: DataFrame, draw: int, weight) -> DataFrame:
        key = -F.log(_uniform(cell, seed, draw)) / weight
        return (weighted.where(weight > 0).groupBy(*group_keys)
                        .agg(F.min_by("pcs", key).alias("center"))
                        .select(*group_keys, F.lit(draw).alias("cluster"), "center"))

    centers = materialize(drawn(pts, 0, F.lit(1.0)))
    for draw in range(1, k):
        packed = centers.groupBy(*group_keys).agg(F.collect_list("center").alias("_c"))
        nearest = F.aggregate("_c", F.lit(float("inf")),
                              lambda acc, c: F.least(acc, _sq_dist("pcs", c)))
        weighted = pts.join(packed, group_keys).withColumn("_d2", nearest)
        centers = materialize(centers.unionByName(drawn(weighted, draw, F.col("_d2"))))
    return centers


def _uniform(cell: list[str], seed: int, draw: int):
    """A number between 0 and 1 hashed from the cell, the same on any partitioning."""
    bits = F.xxhash64(*cell, F.lit(seed), F.lit(draw)).bitwiseAND(F.lit((1 << 53) - 1))
    return (bits.cast("double") + 0.5) / float(1 << 53)


def _nearest(at: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin([((at - c) ** 2).sum(axis=1) for c in centers], axis=0)


def _rows(lists: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _cluster_group(k: int, tol: float):
    """The seeding of `_seed_centers`, the rounds of `_rounds` and the numbers of `_by_size` for the points of one group."""
    def run(points: pa.Table) -> pa.Table:
        at, drawn = _rows(points["pcs"]), _rows(points["_draws"])
        chosen, weight = [], np.ones(len(at))
        while len(chosen) < k and (weight > 0).any():
            key = np.full(len(at), np.inf)
            np.divide(-np.log(drawn[:, len(chosen)]), weight, out=key, where=weight > 0)
            distance = ((at - at[np.argmin(key)]) ** 2).sum(axis=1)
            weight = np.minimum(weight, distance) if chosen else distance
            chosen.append(at[np.argmin(key)])
        centers, settled = np.array(chosen), False
        while not settled:
            own = _nearest(at, centers)
            n = np.bincount(own, minlength=len(centers))
            held = n > 0
            means = np.stack([np.bincount(own, column, len(centers)) for column in at.T], axis=1)[held] / n[held, None]
            settled = held.all() and ((means - centers[held]) ** 2).sum() <= tol
            centers = means
        own = _nearest(at, centers)
        largest = np.argsort(-np.bincount(own, minlength=len(centers)), kind="stable")
        return points.drop_columns("_draws").append_column("cluster", pa.array(np.argsort(largest)[own] + 1, pa.int32()))
    return run


def _rounds(pts: DataFrame, group_keys: list[str], k: int, tol: float, seed: int) -> DataFrame:
    """Points with their cluster, each round being a pass over the points of all groups."""
    # Each group converges on its own: once its centers move no more than
    # `tol` in total and none is dropped, it is marked done and its points
    # leave the rounds, so a group's clusters never depend on which other
    # groups were clustered with it.
    centers = _seed_centers(pts, group_keys, k, seed).withColumn("done", F.lit(False))
    in_group = Window.partitionBy(*group_keys)
    while not centers.where(~F.col("done")).isEmpty():
        active = centers.where(~F.col("done")).drop("done")
        before = active.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("_before"))
        settled = ((F.count(F.lit(1)).over(in_group) == F.col("_before"))
                   & (F.coalesce(F.sum("moved").over(in_group), F.lit(0.0)) <= tol))
        stepped = (_step(pts, active, group_keys).join(before, group_keys)
                   .select(*group_keys, "cluster", "center", settled.alias("done")))
        centers = materialize(centers.where("done").unionByName(stepped))
    return _assign(pts, centers.drop("done"), group_keys)


def _by_size(assigned: DataFrame, group_keys: list[str]) -> DataFrame:
    """Points with their clusters numbered from 1, largest first, ties by seeding order."""
    assigned = materialize(assigned)
    sizes = assigned.groupBy(*group_keys, "cluster").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*group_keys).orderBy(F.desc("_n"), "cluster")
    labels = sizes.select(*group_keys, "cluster", F.row_number().over(order).alias("_label"))
    return (assigned.join(labels, [*group_keys, "cluster"])
                    .drop("cluster").withColumnRenamed("_label", "cluster"))


def kmeans(points: DataFrame, group_keys: list[str], k: int = K,
           tol: float = TOL, seed: int = SEED, task_points: int = TASK_POINTS) -> DataFrame:
    """Points (group…, cell…, pcs) with `cluster`, numbered from 1 by
    cluster size (largest first, ties by seeding order).

    Centers are seeded by k-means++ (`_seed_centers`); a cluster that
    loses all its points is dropped. Rounds end when all groups have settled.
    A group of at most `task_points` goes through all its rounds in one task;
    larger ones stay distributed, and each of their rounds is a job.
    """
    pts = materialize(points.where(F.size("pcs") > 0))
    cell = [c for c in pts.columns if c not in group_keys and c != "pcs"]
    large = materialize(group_sizes(pts, group_keys).where(F.col("n_cells") > task_points).select(*group_keys))
    draws = F.array(*(_uniform(cell, seed, draw) for draw in range(k)))
    schema = T.StructType([*pts.schema.fields, T.StructField("cluster", T.IntegerType())])
    clustered = (pts.join(large, group_keys, "left_anti").withColumn("_draws", draws)
                 .groupBy(*group_keys).applyInArrow(_cluster_group(k, tol), schema))
    if large.isEmpty():
        return clustered
    spread = _rounds(materialize(pts.join(large, group_keys, "left_semi")), group_keys, k, tol, seed)
    return clustered.unionByName(_by_size(spread, group_keys))


def _group_components(group_keys: list[str], cell_col: str, n_genes: int | None, dims: int, n_components: int):
    """The steps from `normalize` to `principal_components` for the matrix entries of one group."""
    def run(entries: pa.Table) -> pa.Table:
        cells, genes = (entries[c].combine_chunks().dictionary_encode("encode") for c in (cell_col, "gene_id"))
        cell, gene, umis = cells.indices.to_numpy(), genes.indices.to_numpy(), entries["umi_count"].to_numpy().astype(float)
        n, size = len(cells.dictionary), len(genes.dictionary)
        pcs = np.zeros((n, n_components))
        if n >= 3:
            expr = np.log1p(umis * SCALE / np.bincount(cell, umis)[cell])
            mean = np.bincount(gene, expr, size) / n
            variance = (np.bincount(gene, expr * expr, size) - n * mean * mean) / (n - 1)
            entry = np.empty(size, int)
            entry[gene] = np.arange(len(gene))  # one of each gene's entries
            ranked = pc.sort_indices(pa.table({"variance": variance, "gene": genes.dictionary}),
                                     sort_keys=[("variance", "descending"), ("gene", "ascending")]).to_numpy()
            varies = (variance > MIN_VARIANCE) & entries["_eligible"].to_numpy()[entry]
            chosen = ranked[varies[ranked]][:n_genes]
            scale = np.zeros(size)
            scale[chosen] = 1 / np.sqrt(variance[chosen] * dims)
            signs = _rows(entries["_signs"].take(pa.array(entry)))
            value = expr * scale[gene]
            y = np.stack([np.bincount(cell, value * (1 - 2 * (signs[:, j // 64] >> j % 64 & 1))[gene], n) for j in range(dims)], axis=1)
            y -= y.mean(axis=0)
            pcs = y @ _directions(y.T @ y / (n - 1), n_components)[0].T
        offsets = np.arange(n + 1, dtype=np.int32) * pcs.shape[1]
        return pa.table({**{c: pa.repeat(entries[c][0], n) for c in group_keys}, cell_col: cells.dictionary,
                         "pcs": pa.ListArray.from_arrays(offsets, pcs.ravel())})
    return run


def analyze(matrix: DataFrame, group_keys: list[str], cell_col: str,
            genes: DataFrame | None = None, n_genes: int | None = None, dims: int = DIMS,
            n_components: int = N_COMPONENTS, seed: int = SEED,
            task_entries: int = TASK_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """Normalized expression and each cell's principal components.

    Returns (expr, pcs). The matrix is computed once and stored. Groups of at
    most `task_entries` matrix entries get their components in one task each;
    larger ones stay distributed.
    """
    matrix = materialize(matrix.select(*group_keys, cell_col, "gene_id", "umi_count"))
    large = materialize(matrix.groupBy(*group_keys).count().where(F.col("count") > task_entries).select(*group_keys))
    small = matrix.join(large, group_keys, "left_anti").withColumn("_eligible", F.col("gene_id").isNotNull())
    if genes is not None:
        listed = genes.select("gene_id", F.lit(True).alias("_listed")).distinct()
        small = small.join(listed, "gene_id", "left").withColumn("_eligible", F.col("_listed").isNotNull()).drop("_listed")
    bits = [F.shiftleft(_sign(j, seed), j % 64) for j in range(dims)]
    signs = F.array(*(reduce(Column.bitwiseOR, bits[j:j + 64]) for j in range(0, dims, 64)))
    schema = T.StructType([*(matrix.schema[c] for c in [*group_keys, cell_col]), T.StructField("pcs", T.ArrayType(T.DoubleType()))])
    pcs = (small.withColumn("_signs", signs).groupBy(*group_keys)
           .applyInArrow(_group_components(group_keys, cell_col, n_genes, dims, n_components), schema))
    if not large.isEmpty():
        expr = materialize(normalize(matrix.join(large, group_keys, "left_semi"), group_keys, cell_col))
        pcs = pcs.unionByName(_spread_components(expr, group_keys, cell_col, genes, n_genes, dims, n_components, seed))
    return normalize(matrix, group_keys, cell_col), pcs


def _spread_components(expr: DataFrame, group_keys: list[str], cell_col: str, genes: DataFrame | None,
                       n_genes: int | None, dims: int, n_components: int, seed: int) -> DataFrame:
    """Principal components of cells, each step being a pass over the expression of all groups."""
    cells = cell_table(expr, group_keys, cell_col)
    hvg = variable_genes(expr, group_sizes(cells, group_keys), group_keys, n_genes, genes)
    y = sketch(expr, hvg, cells, group_keys, cell_col, dims, seed)
    return principal_components(y, group_keys, cell_col, n_components)


def embedding(pcs: DataFrame, group_keys: list[str], cell_col: str) -> DataFrame:
    """(group…, cell, x, y): the first two principal components."""
    return pcs.select(*group_keys, cell_col,
                      F.get("pcs", 0).alias("x"), F.get("pcs", 1).alias("y"))


@F.pandas_udf(T.DoubleType())
def t_pvalue(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan),
                                   df.to_numpy(dtype=float, na_value=np.nan)))


def with_adjusted_p(tested: DataFrame, family: list[str], name: str) -> DataFrame:
    """Add `name`: `p_value` after Benjamini–Hochberg adjustment over the genes
    of each `family`, the least of p × m / rank over its rank and all higher ones."""
    whole = Window.partitionBy(*family)
    # From the highest rank down, the minimum is a running one; a frame up to the end starts anew for every row.
    down = whole.orderBy(F.desc_nulls_first("p_value"), F.desc("gene_id"))
    least = F.min("_scaled").over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rank = F.count(F.lit(1)).over(whole) - F.row_number().over(down) + 1
    scaled = F.col("p_value") * F.count("p_value").over(whole) / rank
    return (tested.withColumn("_scaled", scaled)
                  .withColumn(name, F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), least)))
                  .drop("_scaled"))


def marker_table(expr: DataFrame, clusters: DataFrame, group_keys: list[str], cell_col: str,
                 max_p_adj: float | None = 0.05, up_only: bool = True) -> DataFrame:
    """Per (group, cluster, gene): expression in the cluster against the rest
    of the group, Welch's t-test and Benjamini–Hochberg adjusted p-value.

    All genes expressed in the group are tested against every cluster (a
    bounded fan-out of k per gene). `max_p_adj` and `up_only` filter the
    result after adjustment; pass None and False for every tested row.
    """
    cell = [*group_keys, cell_col]
    labelled = expr.join(clusters.select(*cell, "cluster"), cell)
    per_cluster = (labelled.groupBy(*group_keys, "cluster", "gene_id")
                           .agg(F.sum("expr").alias("_s1"),
                                F.sum(F.col("expr") * F.col("expr")).alias("_s2"),
                                F.sum("cp10k").alias("_c1"),
                                F.count(F.lit(1)).alias("_nz")))
    per_group = (per_cluster.groupBy(*group_keys, "gene_id")
                            .agg(F.sum("_s1").alias("_g1"), F.sum("_s2").alias("_g2"),
                                 F.sum("_c1").alias("_gc"), F.sum("_nz").alias("_gz")))
    sizes = clusters.groupBy(*group_keys, "cluster").agg(F.count(F.lit(1)).alias("cells_in"))
    totals = sizes.groupBy(*group_keys).agg(F.sum("cells_in").alias("_n"), F.count(F.lit(1)).alias("_k"))
    grid = (per_group.join(sizes, group_keys).join(totals, group_keys)
                     .where(F.col("_k") > 1)
                     .join(per_cluster, [*group_keys, "cluster", "gene_id"], "left")
                     .fillna(0, ["_s1", "_s2", "_c1", "_nz"]))
    n1 = F.col("cells_in").cast("double")
    n2 = (F.col("_n") - F.col("cells_in")).cast("double")
    m1, m2 = F.col("_s1") / n1, (F.col("_g1") - F.col("_s1")) / n2
    v1 = F.greatest((F.col("_s2") - n1 * m1 * m1) / (n1 - 1), F.lit(0.0))
    v2 = F.greatest(((F.col("_g2") - F.col("_s2")) - n2 * m2 * m2) / (n2 - 1), F.lit(0.0))
    se2 = v1 / n1 + v2 / n2
    ok = (n1 > 1) & (n2 > 1) & (se2 > 0)
    t = F.when(ok, (m1 - m2) / F.sqrt(se2))
    dof = F.when(ok, se2 * se2 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1)))
    mean_in, mean_out = F.col("_c1") / n1, (F.col("_gc") - F.col("_c1")) / n2
    tested = grid.select(
        *group_keys, "cluster", "gene_id",
        F.col("cells_in"), (F.col("_n") - F.col("cells_in")).alias("cells_out"),
        (F.col("_nz") / n1).alias("pct_in"), ((F.col("_gz") - F.col("_nz")) / n2).alias("pct_out"),
        mean_in.alias("mean_in"), mean_out.alias("mean_out"),
        F.log2((mean_in + 1) / (mean_out + 1)).alias("log2_fold_change"),
        t.alias("t_stat"), dof.alias("_df"))
    tested = tested.withColumn("p_value", t_pvalue("t_stat", "_df")).drop("_df")
    adjusted = with_adjusted_p(tested, [*group_keys, "cluster"], "p_adj")
    if up_only:
        adjusted = adjusted.where(F.col("log2_fold_change") > 0)
    if max_p_adj is not None:
        adjusted = adjusted.where(F.col("p_adj") <= max_p_adj)
    return adjusted


# Jobs over per-sample matrices (group = run and sample, cell = barcode)
# and over combined matrices (group = run, cell = cell id).

SAMPLE_GROUP = ["run_id", "sample"]
RUN_GROUP = ["run_id"]


def cluster_cells(filtered: DataFrame, k: int = K, **params) -> DataFrame:
    """(run_id, sample, barcode, cluster): k-means clusters of each sample's
    called cells on their principal components; cluster 1 is the largest."""
    _, pcs = analyze(filtered, SAMPLE_GROUP, "barcode", **params)
    seed = params.get("seed", SEED)
    return kmeans(pcs, SAMPLE_GROUP, k, seed=seed).select(*SAMPLE_GROUP, "barcode", "cluster")


def embed_cells(filtered: DataFrame, **params) -> DataFrame:
    """(run_id, sample, barcode, x, y): each called cell on its sample's
    first two principal components."""
    _, pcs = analyze(filtered, SAMPLE_GROUP, "barcode", **params)
    return embedding(pcs, SAMPLE_GROUP, "barcode")


def marker_genes(filtered: DataFrame, genes: DataFrame, k: int = K,
                 max_p_adj: float | None = 0.05, up_only: bool = True, **params) -> DataFrame:
    """Genes up in each cluster of each sample against the sample's other
    cells, with fold change, detection shares, t statistic and adjusted
    p-value, labelled with the gene's name."""
    expr, pcs = analyze(filtered, SAMPLE_GROUP, "barcode", **params)
    clusters = materialize(kmeans(pcs, SAMPLE_GROUP, k, seed=params.get("seed", SEED)))
    table = marker_table(materialize(expr), clusters, SAMPLE_GROUP, "barcode", max_p_adj, up_only)
    names = genes.select("gene_id", "gene_name")
    return (table.join(names, "gene_id", "left")
                 .select(*SAMPLE_GROUP, "cluster", "gene_id", "gene_name", "cells_in", "cells_out",
                         "pct_in", "pct_out", "mean_in", "mean_out", "log2_fold_change",
                         "t_stat", "p_value", "p_adj"))


def reanalyze_combined(combined: DataFrame, cells: DataFrame | None = None,
                       genes: DataFrame | None = None, k: int = K, n_genes: int | None = None,
                       n_components: int = N_COMPONENTS, dims: int = DIMS,
                       seed: int = SEED) -> DataFrame:
    """(run_id, cell_id, sample, cluster, x, y): clusters and embedding of each
    run's combined matrix, redone on chosen cells and genes.

    `cells` (run_id, cell_id) restricts the cells and `genes` (gene_id) the
    genes that may be selected as variable; either may be None for all.
    """
    m = combined
    if cells is not None:
        m = m.join(cells.select("run_id", "cell_id"), ["run_id", "cell_id"], "left_semi")
    m = materialize(m)
    library = m.select("run_id", "cell_id", "sample").distinct()
    _, pcs = analyze(m, RUN_GROUP, "cell_id", genes, n_genes, dims, n_components, seed)
    pcs = materialize(pcs)
    clusters = kmeans(pcs, RUN_GROUP, k, seed=seed)
    emb = embedding(pcs, RUN_GROUP, "cell_id")
    return (clusters.select("run_id", "cell_id", "cluster")
                    .join(emb, ["run_id", "cell_id"])
                    .join(library, ["run_id", "cell_id"])
                    .select("run_id", "cell_id", "sample", "cluster", "x", "y"))
