"""Jobs on cells that users put into clusters: marker genes of the given
clusters, and clusters for the cells that were left out.

Cells stay sparse. Means, variances and inner products are sums over the genes
that cells have; genes that a cell lacks enter through the number of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molecula.operators.analysis import SAMPLE_GROUP, normalize, t_pvalue, with_adjusted_p
from molecula.operators.cells import CELL_CTES, barcode_molecules, call_cells
from molecula.operators.reuse import materialize

CELL = [*SAMPLE_GROUP, "barcode"]
# Variances below this come from rounding, and t statistics this near to 0 are 0.
NO_VARIANCE, NO_DIFFERENCE = 1e-12, 1e-9
# Clusters this close to the most similar one are equally similar.
EQUALLY_SIMILAR = 1e-9


def given_clusters(labels: DataFrame) -> DataFrame:
    """(run_id, sample, barcode, cluster) of each cell in a cluster, repeated rows removed."""
    return labels.where(F.col("cluster").isNotNull()).groupBy(*CELL).agg(F.min("cluster").alias("cluster"))


def _expression(counts: DataFrame) -> DataFrame:
    return normalize(counts, SAMPLE_GROUP, "barcode").select(*CELL, "gene_id", "expr")


def markers_of_given_clusters(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Every gene of a sample tested in each of its clusters against its other labelled cells.

    counts: the count matrix. labels: run_id, sample, barcode, cluster; cells
    without a cluster or without counts take no part. Values are ln(1 + a
    gene's molecules per 10,000 of the cell).

    Returns, per run_id, sample, cluster and gene_id, the shares of cells with
    the gene and the mean values inside and outside of the cluster, Welch's t,
    its two-sided p-value and that value adjusted over the cluster's genes. A
    sample's only cluster has nothing outside; the test needs two cells on
    either side and some variance.
    """
    given = given_clusters(labels)
    expr = materialize(_expression(counts.join(given, CELL, "left_semi")).join(given, CELL))
    inside = (expr.groupBy(*SAMPLE_GROUP, "cluster", "gene_id")
              .agg(F.count("*").alias("has"), F.sum("expr").alias("s1"), F.sum(F.col("expr") * F.col("expr")).alias("s2")))
    inside = materialize(inside)
    whole = inside.groupBy(*SAMPLE_GROUP, "gene_id").agg(
        F.sum("has").alias("all_has"), F.sum("s1").alias("all_s1"), F.sum("s2").alias("all_s2"))
    sizes = expr.select(*CELL, "cluster").distinct().groupBy(*SAMPLE_GROUP, "cluster").agg(F.count("*").cast("double").alias("n1"))
    cells = sizes.groupBy(*SAMPLE_GROUP).agg(F.sum("n1").alias("n"))
    # At most one row per gene and cluster of a sample.
    tested = (whole.join(sizes.join(cells, SAMPLE_GROUP), SAMPLE_GROUP)
              .join(inside, [*SAMPLE_GROUP, "cluster", "gene_id"], "left").fillna(0, ["has", "s1", "s2"]))
    n1, n2 = F.col("n1"), F.nullif(F.col("n") - F.col("n1"), F.lit(0.0))
    has_out = F.col("all_has") - F.col("has")
    # Without the gene outside, what is left of the subtraction is rounding.
    out = lambda of: F.when(has_out == 0, F.lit(0.0)).otherwise(F.col(f"all_{of}") - F.col(of))
    tested = tested.select(
        *SAMPLE_GROUP, "cluster", "gene_id", n1.alias("n1"), n2.alias("n2"),
        (F.col("has") / n1).alias("share_in"), (has_out / n2).alias("share_out"),
        (F.col("s1") / n1).alias("mean_in"), (out("s1") / n2).alias("mean_out"), "s2", out("s2").alias("out_s2"))
    variance = lambda squares, n, mean: F.greatest(F.lit(0.0), (F.col(squares) - F.col(n) * F.col(mean) ** 2) / (F.col(n) - 1))
    enough = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    tested = (tested.withColumn("v1", F.when(enough, variance("s2", "n1", "mean_in")))
              .withColumn("v2", F.when(enough, variance("out_s2", "n2", "mean_out"))))
    e1, e2 = F.col("v1") / F.col("n1"), F.col("v2") / F.col("n2")
    varied = (F.col("v1") >= NO_VARIANCE) | (F.col("v2") >= NO_VARIANCE)
    t = (F.col("mean_in") - F.col("mean_out")) / F.sqrt(e1 + e2)
    freedom = (e1 + e2) ** 2 / (e1 ** 2 / (F.col("n1") - 1) + e2 ** 2 / (F.col("n2") - 1))
    tested = (tested.withColumn("t", F.when(varied, F.when(F.abs(t) <= NO_DIFFERENCE, 0.0).otherwise(t)))
              .withColumn("p_value", t_pvalue("t", F.when(varied, freedom))))
    return with_adjusted_p(tested, [*SAMPLE_GROUP, "cluster"], "p_adjusted").select(
        *SAMPLE_GROUP, "cluster", "gene_id", "share_in", "share_out", "mean_in", "mean_out", "t", "p_value", "p_adjusted")


def label_unassigned_cells(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """The most similar cluster of its sample for each called cell that has none.

    counts: the count matrix. labels: run_id, sample, barcode, cluster. A
    cluster is represented by the mean values of its cells, called or not;
    similarity is the cosine over all genes, with values as in
    `markers_of_given_clusters`. Of equally similar clusters the smallest
    number wins.

    Returns run_id, sample, barcode, cluster, similarity, next_similarity (of
    the second most similar cluster); nulls where the sample has no clusters.
    """
    counts = materialize(counts)
    given = given_clusters(labels)
    expr = materialize(_expression(counts).join(given, CELL, "left"))
    called = call_cells(barcode_molecules(counts)).where("is_cell").select(*CELL)
    open_ = (expr.where("cluster is null").join(called, CELL, "left_semi").select(*CELL, "gene_id", "expr"))
    sizes = expr.where("cluster is not null").select(*CELL, "cluster").distinct().groupBy(*SAMPLE_GROUP, "cluster").agg(F.count("*").alias("n"))
    profiles = materialize(expr.where("cluster is not null").groupBy(*SAMPLE_GROUP, "cluster", "gene_id").agg(F.sum("expr").alias("total"))
                           .join(sizes, [*SAMPLE_GROUP, "cluster"])
                           .select(*SAMPLE_GROUP, "cluster", "gene_id", (F.col("total") / F.col("n")).alias("value")))
    # One entry per cluster of a sample.
    lengths = (profiles.groupBy(*SAMPLE_GROUP, "cluster").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
               .groupBy(*SAMPLE_GROUP).agg(F.collect_list(F.struct("cluster", "length")).alias("clusters")))
    products = (open_.join(profiles, [*SAMPLE_GROUP, "gene_id"])
                .groupBy(*CELL, "cluster").agg(F.sum(F.col("expr") * F.col("value")).alias("product"))
                .groupBy(*CELL).agg(F.map_from_entries(F.collect_list(F.struct("cluster", "product"))).alias("products")))
    cells = open_.groupBy(*CELL).agg(F.sqrt(F.sum(F.col("expr") ** 2)).alias("own"))
    cosine = lambda c: F.coalesce(F.try_element_at("products", c["cluster"]), F.lit(0.0)) / (F.col("own") * c["length"])
    ranked = (cells.join(lengths, SAMPLE_GROUP, "left").join(products, CELL, "left")
              .withColumn("found", F.transform("clusters", lambda c: F.struct(cosine(c).alias("similarity"), c["cluster"].alias("cluster"))))
              .withColumn("found", F.sort_array("found", asc=False)))
    best = F.get("found", F.lit(0))["similarity"]
    nearest = F.filter("found", lambda c: c["similarity"] >= best - EQUALLY_SIMILAR)
    return ranked.select(*CELL, F.array_min(F.transform(nearest, lambda c: c["cluster"])).alias("cluster"),
                         best.alias("similarity"), F.get("found", F.lit(1))["similarity"].alias("next_similarity"))


# Reference SQL (DuckDB dialect, over views named after the input tables).
LABEL_UNASSIGNED_CELLS_SQL = "WITH " + CELL_CTES + """,
given AS (SELECT DISTINCT run_id, sample, barcode, cluster FROM cell_labels WHERE cluster IS NOT NULL),
vals AS (
  SELECT run_id, sample, barcode, gene_id,
         ln(1 + 10000 * umi_count / sum(umi_count) OVER (PARTITION BY run_id, sample, barcode)) AS v
  FROM counts),
labelled AS (SELECT v.*, g.cluster FROM vals v JOIN given g USING (run_id, sample, barcode)),
size AS (SELECT run_id, sample, cluster, count(DISTINCT barcode) AS n FROM labelled GROUP BY ALL),
profile AS (
  SELECT l.run_id, l.sample, l.cluster, l.gene_id, sum(l.v) / any_value(s.n) AS p
  FROM labelled l JOIN size s USING (run_id, sample, cluster) GROUP BY ALL),
plen AS (SELECT run_id, sample, cluster, sqrt(sum(p * p)) AS len FROM profile GROUP BY ALL),
unlabelled AS (
  SELECT v.* FROM vals v JOIN calls c USING (run_id, sample, barcode)
  WHERE c.is_cell AND NOT EXISTS (
    SELECT 1 FROM given g WHERE g.run_id = v.run_id AND g.sample = v.sample AND g.barcode = v.barcode)),
olen AS (SELECT run_id, sample, barcode, sqrt(sum(v * v)) AS len FROM unlabelled GROUP BY ALL),
dot AS (
  SELECT u.run_id, u.sample, u.barcode, p.cluster, sum(u.v * p.p) AS d
  FROM unlabelled u JOIN profile p USING (run_id, sample, gene_id) GROUP BY ALL),
cosines AS (
  SELECT o.run_id, o.sample, o.barcode, p.cluster, coalesce(d.d, 0) / (o.len * p.len) AS c,
         row_number() OVER (PARTITION BY o.run_id, o.sample, o.barcode ORDER BY coalesce(d.d, 0) / (o.len * p.len) DESC) AS rn,
         max(coalesce(d.d, 0) / (o.len * p.len)) OVER (PARTITION BY o.run_id, o.sample, o.barcode) AS top
  FROM olen o LEFT JOIN plen p USING (run_id, sample)
  LEFT JOIN dot d ON d.run_id = o.run_id AND d.sample = o.sample AND d.barcode = o.barcode AND d.cluster = p.cluster)
SELECT run_id, sample, barcode, min(cluster) FILTER (WHERE c >= top - 1e-9) AS cluster,
       max(c) AS similarity, max(c) FILTER (WHERE rn = 2) AS next_similarity
FROM cosines GROUP BY run_id, sample, barcode
"""
