"""Gene-by-cell molecule counting, depth normalization and library combining.

Matrices are long tables, one row per non-zero (cell, gene), and are never
pivoted. A molecule is a distinct UMI of a (barcode, gene); counting distinct
UMIs is planned by Spark as two aggregations: (key, umi) first, with
map-side combining that collapses PCR copies before the shuffle, then
(key) on partial counts. A hot gene or barcode is therefore spread over
tasks by UMI rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molecula.functions.sampling import DEFAULT_SEED, keep_read
from molecula.functions.text import trimmed
from molecula.operators.demux import DEMUX_CTES, assigned_reads
from molecula.operators.sheets import libraries, runs_needing_aggregation

MATRIX_KEYS = ["run_id", "sample", "barcode", "gene_id"]

# Depth normalization modes of a run; null means "mapped".
MODE_MAPPED, MODE_RAW, MODE_NONE = "mapped", "raw", "None"


def count_umis(reads: DataFrame, keys=MATRIX_KEYS) -> DataFrame:
    """Distinct UMIs per key over gene-tagged reads: one row per key present."""
    return (reads.select(*keys, "umi").distinct()
                 .groupBy(*keys).agg(F.count(F.lit(1)).alias("umi_count")))


def count_matrix(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Distinct UMIs per (run, sample, barcode, gene) over all listed lanes.

    Barcodes and UMIs are used as written; repeated reads do not change a count.
    """
    return count_umis(assigned_reads(reads, sheet, mapped_only=True))


def sample_matrices(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per-sample matrices as the counting stage builds them: only reads on
    each sample's first lane (the lane of its lowest sheet row) are counted;
    its reads on other lanes are ignored."""
    return count_umis(assigned_reads(reads, sheet, first_lane_only=True, mapped_only=True))


def combine_libraries(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """One matrix per run over its libraries, without thinning.

    Libraries are the run's distinct samples numbered by first appearance;
    the cell id `<barcode>-<library_no>` keeps equal barcodes of different
    libraries apart. Only runs needing aggregation take part.
    """
    libs = libraries(sheet)
    scoped = sheet.join(libs.select("run_id").distinct(), "run_id", "left_semi")
    m = sample_matrices(reads, scoped)
    return (m.join(libs, ["run_id", "sample"])
             .select("run_id",
                     F.concat_ws("-", "barcode", F.col("library_no").cast("string")).alias("cell_id"),
                     "sample", "library_no", "gene_id", "umi_count"))


def run_modes(runs: DataFrame) -> DataFrame:
    """(run_id, mode): the run's depth normalization, trimmed, null meaning 'mapped'."""
    return runs.select("run_id", F.coalesce(trimmed("aggr_norm"), F.lit(MODE_MAPPED)).alias("mode"))


def library_rates(lib_reads: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, sample, rate) thinning each library to its run's lowest depth.

    A cell is a barcode with a gene-tagged read in the library. Depth is
    gene-tagged reads per cell ('mapped') or all reads per cell ('raw');
    'None' keeps everything. Libraries without cells get no rate and do not
    set the minimum. Only per-barcode and per-library aggregates are
    computed here; the read table is not collected anywhere.
    """
    per_barcode = (lib_reads.select("run_id", "sample", "barcode", "read_id",
                                    F.col("gene_id").isNotNull().alias("_mapped"))
                   .distinct()
                   .groupBy("run_id", "sample", "barcode")
                   .agg(F.count(F.lit(1)).alias("_reads"), F.count_if("_mapped").alias("_mapped")))
    per_lib = (per_barcode.groupBy("run_id", "sample")
               .agg(F.sum("_reads").alias("_reads"), F.sum("_mapped").alias("_mapped"),
                    F.count_if(F.col("_mapped") > 0).alias("_cells"))
               .where(F.col("_cells") > 0))
    modes = run_modes(runs)
    depth = (F.when(F.col("mode") == MODE_RAW, F.col("_reads"))
              .otherwise(F.col("_mapped")) / F.col("_cells"))
    lowest = F.min("_depth").over(Window.partitionBy("run_id"))
    return (per_lib.join(modes, "run_id")
                   .withColumn("_depth", depth)
                   .withColumn("rate", F.when(F.col("mode") == MODE_NONE, F.lit(1.0))
                               .otherwise(lowest / F.col("_depth")))
                   .select("run_id", "sample", "rate"))


def thinned_reads(reads: DataFrame, sheet: DataFrame, runs: DataFrame,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Reads kept by depth normalization, repeated rows not yet removed."""
    lib = assigned_reads(reads, sheet, first_lane_only=True).select(
        "run_id", "read_id", "sample", "barcode", "umi", "gene_id")
    rates = library_rates(lib, runs)
    return (lib.join(rates, ["run_id", "sample"])
               .where(keep_read("read_id", "rate", seed)))


def normalize_depth(reads: DataFrame, sheet: DataFrame, runs: DataFrame,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Thin each run's libraries to the run's lowest sequencing depth.

    Reads are those the counting stage reads (each sample's first lane),
    with or without a gene. A read is kept by a hash of its name, so the
    result does not depend on partitioning and is the same on rerun.
    Thinning happens before counting, because distinct counts do not scale
    linearly with depth.
    """
    return (thinned_reads(reads, sheet, runs, seed)
            .select("run_id", "read_id", "sample", "barcode", "umi", "gene_id", "rate")
            .dropDuplicates(["run_id", "read_id"]))


def aggregated_matrix(reads: DataFrame, sheet: DataFrame, runs: DataFrame,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """The combined, depth-normalized matrix of each run needing aggregation.

    Sheets are first restricted to those runs, so reads of other runs drop
    out at the demultiplexing join.
    """
    libs = libraries(sheet)
    scoped = sheet.join(runs_needing_aggregation(sheet), "run_id", "left_semi")
    kept = thinned_reads(reads, scoped, runs, seed).where(F.col("gene_id").isNotNull())
    counts = count_umis(kept)
    return (counts.join(libs, ["run_id", "sample"])
                  .select("run_id",
                          F.concat_ws("-", "barcode", F.col("library_no").cast("string")).alias("cell_id"),
                          "sample", "gene_id", "umi_count"))


# Reference SQL (DuckDB dialect, over views named after the input tables).
MATRIX_CTES = DEMUX_CTES + """,
first_lane_reads AS (
  SELECT a.* FROM assigned a
  JOIN first_lane f ON f.run_id = a.run_id AND f.sample = a.sample AND f.first_lane = trim(a.lane)),
sample_counts AS (
  SELECT run_id, sample, barcode, gene_id, count(DISTINCT umi) AS umi_count
  FROM first_lane_reads WHERE gene_id IS NOT NULL GROUP BY run_id, sample, barcode, gene_id),
needing AS (SELECT run_id FROM sheet_rows GROUP BY run_id HAVING count(sample) <> 1),
libs AS (
  SELECT run_id, sample, row_number() OVER (PARTITION BY run_id ORDER BY min(row_no)) AS library_no
  FROM sheet_rows WHERE sample IS NOT NULL AND run_id IN (SELECT run_id FROM needing)
  GROUP BY run_id, sample),
per_barcode AS (
  SELECT run_id, sample, barcode, count(DISTINCT read_id) AS reads,
         count(DISTINCT read_id) FILTER (WHERE gene_id IS NOT NULL) AS mapped
  FROM first_lane_reads GROUP BY run_id, sample, barcode),
per_lib AS (
  SELECT run_id, sample, sum(reads) AS reads, sum(mapped) AS mapped,
         count(*) FILTER (WHERE mapped > 0) AS cells
  FROM per_barcode GROUP BY run_id, sample HAVING count(*) FILTER (WHERE mapped > 0) > 0),
depths AS (
  SELECT p.run_id, p.sample, coalesce(trim(r.aggr_norm), 'mapped') AS mode,
         CAST(CASE WHEN coalesce(trim(r.aggr_norm), 'mapped') = 'raw' THEN p.reads ELSE p.mapped END AS DOUBLE)
           / p.cells AS depth
  FROM per_lib p JOIN seq_runs r ON r.run_id = p.run_id),
rates AS (
  SELECT run_id, sample,
         CASE WHEN mode = 'None' THEN 1.0 ELSE min(depth) OVER (PARTITION BY run_id) / depth END AS rate
  FROM depths),
thinned AS (
  SELECT DISTINCT l.run_id, l.read_id, l.sample, l.barcode, l.umi, l.gene_id, r.rate
  FROM first_lane_reads l JOIN rates r ON r.run_id = l.run_id AND r.sample = l.sample
  WHERE CAST('0x' || substr(md5('42:' || l.read_id), 1, 8) AS BIGINT) < r.rate * 4294967296),
combined AS (
  SELECT t.run_id, t.barcode || '-' || CAST(l.library_no AS VARCHAR) AS cell_id, t.sample, t.gene_id,
         count(DISTINCT t.umi) AS umi_count
  FROM thinned t JOIN libs l ON l.run_id = t.run_id AND l.sample = t.sample
  WHERE t.gene_id IS NOT NULL
  GROUP BY t.run_id, t.barcode, l.library_no, t.sample, t.gene_id)
"""

COUNT_MATRIX_SQL = "WITH " + DEMUX_CTES + "SELECT * FROM counts"

SAMPLE_MATRICES_SQL = "WITH " + MATRIX_CTES + "SELECT * FROM sample_counts"

COMBINE_LIBRARIES_SQL = "WITH " + MATRIX_CTES + """
SELECT c.run_id, c.barcode || '-' || CAST(l.library_no AS VARCHAR) AS cell_id, c.sample,
       l.library_no, c.gene_id, c.umi_count
FROM sample_counts c JOIN libs l ON l.run_id = c.run_id AND l.sample = c.sample
"""

NORMALIZE_DEPTH_SQL = "WITH " + MATRIX_CTES + "SELECT * FROM thinned"

AGGREGATED_MATRIX_SQL = "WITH " + MATRIX_CTES + """
SELECT run_id, cell_id, gene_id, umi_count FROM combined
"""
