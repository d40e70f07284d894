"""Per-cell tables: QC metrics, barcode ranks, cell calling and the tables
built on called cells.

The barcode-level table is keyed by (run_id, sample, barcode). Per-sample
statistics over it (ranks, thresholds, medians) are computed without a
window over a whole sample: ranks come from a range-partitioned sort,
thresholds from a partial top-k, and medians and running sums from value
histograms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molecula.operators.demux import DEMUX_CTES, assigned_reads
from molecula.operators.matrix import count_umis
from molecula.operators.ranking import exact_median, positions_within
from molecula.operators.reuse import materialize
from molecula.operators.runs import RUN_KEYS_CTE, run_study_keys

BARCODE_KEYS = ["run_id", "sample", "barcode"]
SAMPLE_KEYS = ["run_id", "sample"]
EXPECTED_CELLS = 3000
TASK_READS = 200_000  # reads whose molecules one task counts, about 100 MB
MITO_CHROM = "MT"
# A barcode of exactly 16 bases.
VALID_BARCODE = r"^[ACGT]{16}\z"


def _mito_genes(genes: DataFrame) -> DataFrame:
    """Mitochondrial gene ids, a subset of the annotation.

    Joined without a hint: Spark broadcasts it while its size estimate (and,
    with adaptive execution, its measured size) is under the broadcast
    threshold, and falls back to a sort-merge join beyond it.
    """
    return (genes.where(F.col("chrom") == MITO_CHROM)
                 .select("gene_id", F.lit(True).alias("_mito")))


def barcode_molecules(counts: DataFrame, genes: DataFrame | None = None) -> DataFrame:
    """(run_id, sample, barcode, umis, genes[, mito_umis]) from a count matrix."""
    aggs = [F.sum("umi_count").alias("umis"), F.count(F.lit(1)).alias("genes")]
    if genes is not None:
        counts = counts.join(_mito_genes(genes), "gene_id", "left")
        aggs.append(F.sum(F.when(F.col("_mito"), F.col("umi_count")).otherwise(0)).alias("mito_umis"))
    return counts.groupBy(*BARCODE_KEYS).agg(*aggs)


def cell_qc_metrics(reads: DataFrame, sheet: DataFrame, genes: DataFrame) -> DataFrame:
    """Per barcode of each sample: distinct reads, gene-tagged reads,
    molecules, genes detected and the mitochondrial share of molecules.

    Both halves are aggregated on the barcode key, so their join needs no
    further shuffle.
    """
    a = assigned_reads(reads, sheet)
    per_reads = (a.select(*BARCODE_KEYS, "read_id", F.col("gene_id").isNotNull().alias("_m"))
                  .distinct()
                  .groupBy(*BARCODE_KEYS)
                  .agg(F.count(F.lit(1)).alias("reads"), F.count_if("_m").alias("mapped_reads")))
    counts = count_umis(a.where(F.col("gene_id").isNotNull()))
    mol = barcode_molecules(counts, genes)
    umis = F.coalesce("umis", F.lit(0))
    return (per_reads.join(mol, BARCODE_KEYS, "left")
            .select(*BARCODE_KEYS, "reads", "mapped_reads", umis.alias("umis"),
                    F.coalesce("genes", F.lit(0)).alias("genes"),
                    F.when(umis > 0, F.col("mito_umis") / umis).alias("mito_share")))


def barcode_umis(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """(run_id, sample, barcode, umis, genes) for barcodes with molecules."""
    return barcode_molecules(count_matrix_of(reads, sheet))


def count_matrix_of(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    return count_umis(assigned_reads(reads, sheet, mapped_only=True))


def rank_barcodes(per_barcode: DataFrame) -> DataFrame:
    """Rank barcodes by molecules (descending, ties by barcode) with the
    running share of the sample's molecules.

    The rank is exact and computed without a per-sample window. The running
    sum at rank k is the sum over barcodes with more molecules plus
    umis × (k − number of such barcodes), both read from a per-sample
    histogram of molecule counts.
    """
    b = per_barcode.where(F.col("umis") > 0).select(*BARCODE_KEYS, "umis")
    ranked = positions_within(b, SAMPLE_KEYS, [F.desc("umis"), F.asc("barcode")], "rank")
    hist = (ranked.groupBy(*SAMPLE_KEYS, "umis")
             .agg(F.count(F.lit(1)).alias("_c"), F.sum("umis").alias("_s")))
    above = Window.partitionBy(*SAMPLE_KEYS).orderBy(F.desc("umis")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*SAMPLE_KEYS)
    hist = (hist.withColumn("_c_above", F.coalesce(F.sum("_c").over(above), F.lit(0)))
                .withColumn("_s_above", F.coalesce(F.sum("_s").over(above), F.lit(0)))
                .withColumn("_total", F.sum("_s").over(whole))
                .select(*SAMPLE_KEYS, "umis", "_c_above", "_s_above", "_total"))
    running = F.col("_s_above") + F.col("umis") * (F.col("rank") - F.col("_c_above"))
    return (ranked.join(hist, [*SAMPLE_KEYS, "umis"])
                  .select(*BARCODE_KEYS, "umis", "rank",
                          (running / F.col("_total")).alias("cum_share")))


def barcode_ranks(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Each sample's barcodes ranked by molecule count: the knee curve."""
    return rank_barcodes(barcode_umis(reads, sheet))


def call_cells(per_barcode: DataFrame, expected_cells: int = EXPECTED_CELLS) -> DataFrame:
    """Mark barcodes whose molecules reach a tenth of the robust maximum.

    The robust maximum m is the molecule count at rank
    ceil(min(expected_cells, n) / 100), n being the sample's barcodes with
    molecules. Only the top ceil(expected_cells / 100) barcodes per sample
    are ever ranked, and the rank filter is applied map-side before the
    shuffle, so this is cheap whatever the sample size.
    """
    b = materialize(per_barcode.where(F.col("umis") > 0).select(*BARCODE_KEYS, "umis"))
    top = -(-expected_cells // 100)
    w = Window.partitionBy(*SAMPLE_KEYS).orderBy(F.desc("umis"), F.asc("barcode"))
    leaders = (b.withColumn("_rank", F.row_number().over(w))
                .where(F.col("_rank") <= top)
                .select(*SAMPLE_KEYS, "_rank", F.col("umis").alias("_m")))
    sizes = b.groupBy(*SAMPLE_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    target = F.floor((F.least(F.col("_n"), F.lit(expected_cells)) + 99) / 100)
    thresholds = (sizes.join(leaders, SAMPLE_KEYS)
                       .where(F.col("_rank") == target)
                       .select(*SAMPLE_KEYS, "_m"))
    return (b.join(thresholds, SAMPLE_KEYS)
             .select(*BARCODE_KEYS, "umis", (F.col("umis") * 10 >= F.col("_m")).alias("is_cell")))


def cell_calling(reads: DataFrame, sheet: DataFrame,
                 expected_cells: int = EXPECTED_CELLS) -> DataFrame:
    return call_cells(barcode_umis(reads, sheet), expected_cells)


def filter_to_cells(counts: DataFrame, calls: DataFrame) -> DataFrame:
    """Matrix rows of called cells only.

    Cells are far fewer than matrix rows, so each task looks its rows up in a
    table of its cells and sorts neither.
    """
    cells = calls.where("is_cell").select(*BARCODE_KEYS).hint("shuffle_hash")
    return counts.join(cells, BARCODE_KEYS, "left_semi")


def filtered_matrix(reads: DataFrame, sheet: DataFrame,
                    expected_cells: int = EXPECTED_CELLS) -> DataFrame:
    """The count matrix restricted to called cells.

    A barcode's reads are gathered once, in tasks small enough that the
    molecules of each are looked up quickly.
    """
    mapped = assigned_reads(reads, sheet, mapped_only=True).select(*BARCODE_KEYS, "gene_id", "umi")
    counts = materialize(count_umis(mapped.repartition(reads.count() // TASK_READS + 1, *BARCODE_KEYS)))
    calls = call_cells(barcode_molecules(counts), expected_cells)
    return filter_to_cells(counts, calls)


def _gene_names(genes: DataFrame) -> DataFrame:
    return genes.select("gene_id", "gene_name", "genome")


def summarize_genes(filtered: DataFrame, genes: DataFrame) -> DataFrame:
    """Per sample and gene over called cells: molecules, cells expressing
    the gene and their share of the sample's cells, with the gene's name."""
    per_gene = (filtered.groupBy(*SAMPLE_KEYS, "gene_id")
                .agg(F.sum("umi_count").alias("umis"), F.count(F.lit(1)).alias("cells")))
    n_cells = (filtered.select(*BARCODE_KEYS).distinct()
               .groupBy(*SAMPLE_KEYS).agg(F.count(F.lit(1)).alias("_cells")))
    return (per_gene.join(n_cells, SAMPLE_KEYS)
                    .join(_gene_names(genes).drop("genome"), "gene_id", "left")
                    .select(*SAMPLE_KEYS, "gene_id", "gene_name", "umis", "cells",
                            (F.col("cells") / F.col("_cells")).alias("cell_share")))


def gene_summary(reads: DataFrame, sheet: DataFrame, genes: DataFrame) -> DataFrame:
    return summarize_genes(filtered_matrix(reads, sheet), genes)


def top_genes(reads: DataFrame, sheet: DataFrame, genes: DataFrame, top: int = 20) -> DataFrame:
    """The `top` genes with most molecules in each sample's cells (ties by gene_id)."""
    gs = gene_summary(reads, sheet, genes)
    totals = gs.groupBy(*SAMPLE_KEYS).agg(F.sum("umis").alias("_total"))
    w = Window.partitionBy(*SAMPLE_KEYS).orderBy(F.desc("umis"), F.asc("gene_id"))
    return (gs.withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= top)
              .join(totals, SAMPLE_KEYS)
              .select(*SAMPLE_KEYS, F.col("rank").cast("bigint"), "gene_id", "gene_name", "umis",
                      (F.col("umis") / F.col("_total")).alias("share")))


def named_matrix(reads: DataFrame, sheet: DataFrame, genes: DataFrame) -> DataFrame:
    """Called-cell matrix labelled with gene name and genome (null when unknown)."""
    return (filtered_matrix(reads, sheet)
            .join(_gene_names(genes), "gene_id", "left")
            .select("run_id", "sample", "barcode", "gene_id", "gene_name", "genome", "umi_count"))


def biotype_share(reads: DataFrame, sheet: DataFrame, genes: DataFrame) -> DataFrame:
    """Share of each sample's molecules by gene class ('unknown' when unannotated)."""
    counts = count_matrix_of(reads, sheet)
    classes = genes.select("gene_id", "biotype")
    per = (counts.join(classes, "gene_id", "left")
                 .groupBy(*SAMPLE_KEYS, F.coalesce("biotype", F.lit("unknown")).alias("biotype"))
                 .agg(F.sum("umi_count").alias("umis")))
    return per.withColumn("share", F.col("umis") / F.sum("umis").over(Window.partitionBy(*SAMPLE_KEYS)))


def pseudobulk_counts(reads: DataFrame, sheet: DataFrame, runs: DataFrame) -> DataFrame:
    """Molecules of called cells summed per sample and gene ('sample') and
    per study key and gene over all its runs and samples ('study')."""
    per_sample = (filtered_matrix(reads, sheet)
                  .groupBy(*SAMPLE_KEYS, "gene_id").agg(F.sum("umi_count").alias("umis")))
    sample_level = per_sample.select(
        F.lit("sample").alias("level"),
        F.concat(F.col("run_id").cast("string"), F.lit("/"), F.col("sample")).alias("group_key"),
        "run_id", "sample", "gene_id", "umis")
    study_level = (per_sample.join(run_study_keys(runs), "run_id")
                   .groupBy(F.col("study_key").alias("group_key"), "gene_id")
                   .agg(F.sum("umis").alias("umis"))
                   .select(F.lit("study").alias("level"), "group_key",
                           F.lit(None).cast("bigint").alias("run_id"),
                           F.lit(None).cast("string").alias("sample"), "gene_id", "umis"))
    return sample_level.unionByName(study_level)


def duplicate_molecules(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Histogram of reads per molecule: how many molecules have each copy count."""
    a = assigned_reads(reads, sheet, mapped_only=True)
    per_molecule = (a.select("run_id", "read_id", "sample", "barcode", "umi", "gene_id")
                     .dropDuplicates(["run_id", "read_id"])
                     .groupBy("run_id", "sample", "barcode", "umi", "gene_id")
                     .agg(F.count(F.lit(1)).alias("copies")))
    return per_molecule.groupBy(*SAMPLE_KEYS, "copies").agg(F.count(F.lit(1)).alias("molecules"))


def barcode_collisions(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Barcodes with molecules in two or more samples of one run.

    `top_sample` has most molecules (ties: smaller name); `top_share` is its
    share of the barcode's molecules in the run.
    """
    b = barcode_umis(reads, sheet).where(F.col("umis") > 0)
    best = F.min(F.struct((-F.col("umis")).alias("_neg"), F.col("sample").alias("_s")))
    g = (b.groupBy("run_id", "barcode")
          .agg(F.count(F.lit(1)).alias("samples"), F.sum("umis").alias("_total"), best.alias("_best"))
          .where(F.col("samples") >= 2))
    return g.select("run_id", "barcode", "samples", F.col("_best._s").alias("top_sample"),
                    (-F.col("_best._neg") / F.col("_total")).alias("top_share"))


def read_totals(assigned: DataFrame) -> DataFrame:
    """(run_id, sample, reads, _mapped, _valid): distinct reads, those with a gene and those with a whole barcode."""
    return (assigned.select(*SAMPLE_KEYS, "read_id",
                            F.col("gene_id").isNotNull().alias("_m"),
                            F.col("barcode").rlike(VALID_BARCODE).alias("_v"))
            .dropDuplicates(["run_id", "read_id"])
            .groupBy(*SAMPLE_KEYS)
            .agg(F.count(F.lit(1)).alias("reads"), F.count_if("_m").alias("_mapped"),
                 F.count_if("_v").alias("_valid")))


def sample_metrics(reads: DataFrame, sheet: DataFrame, expected_cells: int = EXPECTED_CELLS) -> DataFrame:
    """Per sample: reads, mapping share, valid-barcode share, cells, reads per
    cell, median genes and molecules per cell, genes seen in cells and
    sequencing saturation (1 − molecules / gene-tagged reads)."""
    a = assigned_reads(reads, sheet)
    per_read = read_totals(a)
    counts = materialize(count_umis(a.where(F.col("gene_id").isNotNull())))
    per_barcode = materialize(barcode_molecules(counts))
    calls = call_cells(per_barcode, expected_cells)
    cells = per_barcode.join(calls.where("is_cell").select(*BARCODE_KEYS), BARCODE_KEYS, "left_semi")
    n_cells = cells.groupBy(*SAMPLE_KEYS).agg(F.count(F.lit(1)).alias("_cells"))
    med_genes = exact_median(cells, SAMPLE_KEYS, "genes", "median_genes")
    med_umis = exact_median(cells, SAMPLE_KEYS, "umis", "median_umis")
    total_genes = (filter_to_cells(counts, calls).select(*SAMPLE_KEYS, "gene_id").distinct()
                   .groupBy(*SAMPLE_KEYS).agg(F.count(F.lit(1)).alias("_genes")))
    molecules = counts.groupBy(*SAMPLE_KEYS).agg(F.sum("umi_count").alias("_molecules"))
    n = F.coalesce("_cells", F.lit(0))
    return (per_read.join(n_cells, SAMPLE_KEYS, "left")
            .join(med_genes, SAMPLE_KEYS, "left")
            .join(med_umis, SAMPLE_KEYS, "left")
            .join(total_genes, SAMPLE_KEYS, "left")
            .join(molecules, SAMPLE_KEYS, "left")
            .select(*SAMPLE_KEYS, "reads",
                    (F.col("_mapped") / F.col("reads")).alias("mapped_share"),
                    (F.col("_valid") / F.col("reads")).alias("valid_barcode_share"),
                    n.alias("cells"),
                    F.when(n > 0, F.col("reads") / n).alias("reads_per_cell"),
                    "median_genes", "median_umis",
                    F.coalesce("_genes", F.lit(0)).alias("total_genes"),
                    F.when(F.col("_mapped") > 0,
                           1 - F.coalesce("_molecules", F.lit(0)) / F.col("_mapped")).alias("saturation")))


# Sequencing depths, as fractions of the reads, at which saturation is estimated.
SATURATION_FRACTIONS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def saturation_curve(reads: DataFrame, sheet: DataFrame, seed: int = 42,
                     fractions=SATURATION_FRACTIONS, expected_cells: int = EXPECTED_CELLS) -> DataFrame:
    """Molecules and saturation each sample would show at lower depths.

    A read kept at fraction f is kept at every larger fraction, so each read
    gets the index k of the first fraction that keeps it. The reads are
    scanned once, into a molecule table of (molecule, k, reads) that holds
    at most one row per molecule and fraction; the per-fraction counts are
    running sums over k, and cells come from the same table.
    """
    from molecula.functions.sampling import HASH_SPACE, read_hash
    h = read_hash("read_id", seed)
    first = F.lit(None).cast("int")
    for i, f in reversed(list(enumerate(fractions, start=1))):
        first = F.when(h < F.lit(f) * F.lit(HASH_SPACE), F.lit(i)).otherwise(first)
    molecule = ["run_id", "sample", "barcode", "umi", "gene_id"]
    a = assigned_reads(reads, sheet, mapped_only=True).select(*molecule, "read_id", first.alias("_k"))
    per_k = materialize(a.distinct().groupBy(*molecule, "_k").agg(F.count(F.lit(1)).alias("_r")))
    calls = call_cells(barcode_molecules(count_umis(per_k)), expected_cells)
    cells = calls.where("is_cell").select(*BARCODE_KEYS)
    n_cells = cells.groupBy(*SAMPLE_KEYS).agg(F.count(F.lit(1)).alias("_cells"))
    read_k = per_k.groupBy(*SAMPLE_KEYS, "_k").agg(F.sum("_r").alias("_r"))
    mol_k = (per_k.join(cells, BARCODE_KEYS, "left_semi")
                  .groupBy(*molecule).agg(F.min("_k").alias("_k"))
                  .groupBy(*SAMPLE_KEYS, "_k").agg(F.count(F.lit(1)).alias("_mol")))
    samples = per_k.select(*SAMPLE_KEYS).distinct()
    grid = samples.select(*SAMPLE_KEYS, F.explode(F.sequence(F.lit(1), F.lit(len(fractions)))).alias("_i"))
    frac = F.element_at(F.array(*[F.lit(float(f)) for f in fractions]), F.col("_i"))
    steps = (grid.join(read_k.withColumnRenamed("_k", "_i"), [*SAMPLE_KEYS, "_i"], "left")
                 .join(mol_k.withColumnRenamed("_k", "_i"), [*SAMPLE_KEYS, "_i"], "left"))
    upto = Window.partitionBy(*SAMPLE_KEYS).orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    out = (steps.withColumn("reads", F.sum(F.coalesce("_r", F.lit(0))).over(upto))
                .withColumn("molecules", F.sum(F.coalesce("_mol", F.lit(0))).over(upto))
                .join(n_cells, SAMPLE_KEYS, "left"))
    return out.select(*SAMPLE_KEYS, frac.alias("fraction"), F.col("reads").cast("bigint"), "molecules",
                      F.when(F.col("_cells") > 0, F.col("molecules") / F.col("_cells")).alias("mean_umis_per_cell"),
                      F.when(F.col("reads") > 0, 1 - F.col("molecules") / F.col("reads")).alias("saturation"))


# Reference SQL (DuckDB dialect, over views named after the input tables).
CELL_CTES = DEMUX_CTES + """,
bc AS (
  SELECT run_id, sample, barcode, sum(umi_count) AS umis, count(*) AS genes
  FROM counts GROUP BY run_id, sample, barcode),
ranked AS (
  SELECT run_id, sample, barcode, umis,
         row_number() OVER w AS rank,
         sum(umis) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(umis) OVER (PARTITION BY run_id, sample) AS total,
         count(*) OVER (PARTITION BY run_id, sample) AS n
  FROM bc WHERE umis > 0
  WINDOW w AS (PARTITION BY run_id, sample ORDER BY umis DESC, barcode)),
robust_max AS (
  SELECT run_id, sample, umis AS m FROM ranked WHERE rank = ceil(0.01 * least(3000, n))),
calls AS (
  SELECT r.run_id, r.sample, r.barcode, r.umis, r.umis >= m.m / 10.0 AS is_cell
  FROM ranked r JOIN robust_max m ON m.run_id = r.run_id AND m.sample = r.sample),
filtered AS (
  SELECT c.* FROM counts c JOIN calls k
    ON k.run_id = c.run_id AND k.sample = c.sample AND k.barcode = c.barcode
  WHERE k.is_cell),
gene_sum AS (
  SELECT f.run_id, f.sample, f.gene_id, g.gene_name, sum(f.umi_count) AS umis, count(*) AS cells,
         count(*) / max(nc.n) AS cell_share
  FROM filtered f
  JOIN (SELECT run_id, sample, count(DISTINCT barcode) AS n FROM filtered GROUP BY run_id, sample) nc
    ON nc.run_id = f.run_id AND nc.sample = f.sample
  LEFT JOIN genes g ON g.gene_id = f.gene_id
  GROUP BY f.run_id, f.sample, f.gene_id, g.gene_name)
"""

CELL_QC_METRICS_SQL = "WITH " + DEMUX_CTES + """,
r AS (
  SELECT run_id, sample, barcode, count(DISTINCT read_id) AS reads,
         count(DISTINCT read_id) FILTER (WHERE gene_id IS NOT NULL) AS mapped_reads
  FROM assigned GROUP BY run_id, sample, barcode),
m AS (
  SELECT c.run_id, c.sample, c.barcode, sum(c.umi_count) AS umis, count(*) AS genes,
         sum(CASE WHEN g.chrom = 'MT' THEN c.umi_count ELSE 0 END) AS mito
  FROM counts c LEFT JOIN genes g ON g.gene_id = c.gene_id
  GROUP BY c.run_id, c.sample, c.barcode)
SELECT r.run_id, r.sample, r.barcode, r.reads, r.mapped_reads, coalesce(m.umis, 0) AS umis,
       coalesce(m.genes, 0) AS genes,
       CASE WHEN coalesce(m.umis, 0) > 0 THEN m.mito / m.umis END AS mito_share
FROM r LEFT JOIN m ON m.run_id = r.run_id AND m.sample = r.sample AND m.barcode = r.barcode
"""

BARCODE_RANKS_SQL = "WITH " + CELL_CTES + """
SELECT run_id, sample, barcode, umis, rank, running / total AS cum_share FROM ranked
"""

CELL_CALLING_SQL = "WITH " + CELL_CTES + "SELECT * FROM calls"

FILTERED_MATRIX_SQL = "WITH " + CELL_CTES + "SELECT * FROM filtered"

GENE_SUMMARY_SQL = "WITH " + CELL_CTES + "SELECT * FROM gene_sum"

TOP_GENES_SQL = "WITH " + CELL_CTES + """
SELECT run_id, sample, rank, gene_id, gene_name, umis, share FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, sample ORDER BY umis DESC, gene_id) AS rank,
         umis / sum(umis) OVER (PARTITION BY run_id, sample) AS share
  FROM gene_sum)
WHERE rank <= 20
"""

NAMED_MATRIX_SQL = "WITH " + CELL_CTES + """
SELECT f.run_id, f.sample, f.barcode, f.gene_id, g.gene_name, g.genome, f.umi_count
FROM filtered f LEFT JOIN genes g ON g.gene_id = f.gene_id
"""

BIOTYPE_SHARE_SQL = "WITH " + DEMUX_CTES + """,
b AS (
  SELECT c.run_id, c.sample, coalesce(g.biotype, 'unknown') AS biotype, sum(c.umi_count) AS umis
  FROM counts c LEFT JOIN genes g ON g.gene_id = c.gene_id
  GROUP BY c.run_id, c.sample, coalesce(g.biotype, 'unknown'))
SELECT *, umis / sum(umis) OVER (PARTITION BY run_id, sample) AS share FROM b
"""

PSEUDOBULK_COUNTS_SQL = "WITH " + CELL_CTES + "," + RUN_KEYS_CTE + """,
ps AS (SELECT run_id, sample, gene_id, sum(umi_count) AS umis FROM filtered
       GROUP BY run_id, sample, gene_id)
SELECT 'sample' AS level, CAST(run_id AS VARCHAR) || '/' || sample AS group_key,
       run_id, sample, gene_id, umis FROM ps
UNION ALL
SELECT 'study', array_to_string(string_split(k.project, '_')[3:6], '_'),
       NULL, NULL, ps.gene_id, sum(ps.umis)
FROM ps JOIN run_keys k ON k.run_id = ps.run_id
GROUP BY array_to_string(string_split(k.project, '_')[3:6], '_'), ps.gene_id
"""

DUPLICATE_MOLECULES_SQL = "WITH " + DEMUX_CTES + """
SELECT run_id, sample, copies, count(*) AS molecules FROM (
  SELECT run_id, sample, barcode, umi, gene_id, count(DISTINCT read_id) AS copies
  FROM assigned WHERE gene_id IS NOT NULL GROUP BY run_id, sample, barcode, umi, gene_id)
GROUP BY run_id, sample, copies
"""

BARCODE_COLLISIONS_SQL = "WITH " + CELL_CTES + """,
o AS (
  SELECT run_id, barcode, sample, umis,
         row_number() OVER (PARTITION BY run_id, barcode ORDER BY umis DESC, sample) AS rn,
         count(*) OVER (PARTITION BY run_id, barcode) AS samples,
         sum(umis) OVER (PARTITION BY run_id, barcode) AS total
  FROM bc WHERE umis > 0)
SELECT run_id, barcode, samples, sample AS top_sample, umis / total AS top_share
FROM o WHERE rn = 1 AND samples >= 2
"""

SAMPLE_METRICS_SQL = "WITH " + CELL_CTES + """,
pr AS (
  SELECT run_id, sample, count(DISTINCT read_id) AS reads,
         count(DISTINCT read_id) FILTER (WHERE gene_id IS NOT NULL) AS mapped,
         count(DISTINCT read_id) FILTER (WHERE regexp_full_match(barcode, '[ACGT]{16}')) AS valid
  FROM assigned GROUP BY run_id, sample),
cm AS (
  SELECT b.run_id, b.sample, count(*) AS cells, median(b.genes) AS median_genes,
         median(b.umis) AS median_umis
  FROM bc b JOIN calls k ON k.run_id = b.run_id AND k.sample = b.sample AND k.barcode = b.barcode
  WHERE k.is_cell GROUP BY b.run_id, b.sample),
tg AS (SELECT run_id, sample, count(DISTINCT gene_id) AS total_genes FROM filtered
       GROUP BY run_id, sample),
mol AS (SELECT run_id, sample, sum(umi_count) AS molecules FROM counts GROUP BY run_id, sample)
SELECT pr.run_id, pr.sample, pr.reads, pr.mapped / pr.reads AS mapped_share,
       pr.valid / pr.reads AS valid_barcode_share, coalesce(cm.cells, 0) AS cells,
       CASE WHEN cm.cells > 0 THEN pr.reads / cm.cells END AS reads_per_cell,
       cm.median_genes, cm.median_umis, coalesce(tg.total_genes, 0) AS total_genes,
       CASE WHEN pr.mapped > 0 THEN 1 - coalesce(mol.molecules, 0) / pr.mapped END AS saturation
FROM pr
LEFT JOIN cm ON cm.run_id = pr.run_id AND cm.sample = pr.sample
LEFT JOIN tg ON tg.run_id = pr.run_id AND tg.sample = pr.sample
LEFT JOIN mol ON mol.run_id = pr.run_id AND mol.sample = pr.sample
"""

SATURATION_CURVE_SQL = "WITH " + CELL_CTES + """,
fr AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS f),
ar AS (
  SELECT DISTINCT run_id, read_id, sample, barcode, umi, gene_id,
         CAST('0x' || substr(md5('42:' || read_id), 1, 8) AS BIGINT) AS h
  FROM assigned WHERE gene_id IS NOT NULL),
kept AS (SELECT ar.*, fr.f FROM ar JOIN fr ON ar.h < fr.f * 4294967296),
rk AS (SELECT run_id, sample, f, count(*) AS reads FROM kept GROUP BY run_id, sample, f),
mk AS (
  SELECT k.run_id, k.sample, k.f,
         count(DISTINCT k.barcode || chr(1) || k.umi || chr(1) || k.gene_id) AS molecules
  FROM kept k JOIN calls c ON c.run_id = k.run_id AND c.sample = k.sample AND c.barcode = k.barcode
  WHERE c.is_cell GROUP BY k.run_id, k.sample, k.f),
nc AS (SELECT run_id, sample, count(*) AS n FROM calls WHERE is_cell GROUP BY run_id, sample),
s AS (SELECT DISTINCT run_id, sample FROM ar)
SELECT s.run_id, s.sample, CAST(fr.f AS DOUBLE) AS fraction, coalesce(rk.reads, 0) AS reads,
       coalesce(mk.molecules, 0) AS molecules,
       CASE WHEN nc.n > 0 THEN coalesce(mk.molecules, 0) / nc.n END AS mean_umis_per_cell,
       CASE WHEN coalesce(rk.reads, 0) > 0 THEN 1 - coalesce(mk.molecules, 0) / rk.reads END AS saturation
FROM s CROSS JOIN fr
LEFT JOIN rk ON rk.run_id = s.run_id AND rk.sample = s.sample AND rk.f = fr.f
LEFT JOIN mk ON mk.run_id = s.run_id AND mk.sample = s.sample AND mk.f = fr.f
LEFT JOIN nc ON nc.run_id = s.run_id AND nc.sample = s.sample
"""
