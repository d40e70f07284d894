"""One matrix per study, over all of its runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molecula.functions.sampling import DEFAULT_SEED, keep_read
from molecula.operators.demux import DEMUX_CTES, assigned_reads
from molecula.operators.matrix import count_umis
from molecula.operators.reuse import materialize
from molecula.operators.runs import RUN_GENOMES_SQL, RUN_KEYS_CTE, latest_run_per_project, run_genomes, run_study_keys

STUDY = ["study", "genome"]
LIBRARY = [*STUDY, "sample"]


def study_runs(runs: DataFrame, genome_refs: DataFrame) -> DataFrame:
    """(run_id, study, genome) of the latest run of each project that belongs to a study and has a known organism."""
    return (latest_run_per_project(runs).select("run_id")
            .join(run_study_keys(runs).where("study_key != ''"), "run_id")
            .join(run_genomes(runs, genome_refs).where("valid"), "run_id")
            .select("run_id", F.col("study_key").alias("study"), "genome"))


def study_libraries(sheet: DataFrame, members: DataFrame) -> DataFrame:
    """(study, genome, sample, library_no): each group's sample names, numbered by their first sheet row.

    Groups with a single sheet row that names a sample have nothing to combine and are left out.
    """
    names = (sheet.where("sample is not null").join(members, "run_id").groupBy(*LIBRARY)
             .agg(F.min(F.struct("run_id", "row_no")).alias("first"), F.count("*").alias("rows")))
    group = Window.partitionBy(*STUDY)
    return (names.withColumn("all_rows", F.sum("rows").over(group))
            .withColumn("library_no", F.row_number().over(group.orderBy("first", "sample")).cast("long"))
            .where("all_rows > 1").select(*LIBRARY, "library_no"))


def aggregate_studies(reads: DataFrame, sheet: DataFrame, runs: DataFrame, genome_refs: DataFrame,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """The combined, depth-normalized matrix of each study and genome.

    A sample sequenced in several runs of a study is one library: its reads
    are pooled before libraries are thinned to the group's lowest number of
    gene-tagged reads per cell, and a molecule seen in two runs counts once.
    Resubmitted runs take the place of earlier ones.

    Returns study, genome, cell_id (barcode and library number), sample,
    library_no, gene_id, umi_count.
    """
    members = materialize(study_runs(runs, genome_refs))
    libraries = materialize(study_libraries(sheet, members))
    # Reads of other runs drop out at the demultiplexing join.
    pooled = (assigned_reads(reads, sheet.join(members, "run_id", "left_semi"), mapped_only=True)
              .join(members, "run_id").select("run_id", "read_id", *LIBRARY, "barcode", "umi", "gene_id"))
    pooled = materialize(pooled.join(libraries, LIBRARY))
    depth = (pooled.select("run_id", "read_id", *LIBRARY, "barcode").distinct()
             .groupBy(*LIBRARY, "barcode").agg(F.count("*").alias("reads"))
             .groupBy(*LIBRARY).agg((F.sum("reads") / F.count("*")).alias("depth")))
    rates = depth.select(*LIBRARY, (F.min("depth").over(Window.partitionBy(*STUDY)) / F.col("depth")).alias("rate"))
    kept = pooled.join(rates, LIBRARY).where(keep_read("read_id", "rate", seed))
    return (count_umis(kept, [*LIBRARY, "library_no", "barcode", "gene_id"])
            .select(*STUDY, F.concat_ws("-", "barcode", "library_no").alias("cell_id"), "sample", "library_no", "gene_id", "umi_count"))


# Reference SQL (DuckDB dialect, over views named after the input tables).
AGGREGATE_STUDIES_SQL = "WITH " + DEMUX_CTES + "," + RUN_KEYS_CTE + ", genomes AS (" + RUN_GENOMES_SQL + """),
latest AS (
  SELECT k.run_id, k.project FROM run_keys k JOIN seq_runs r ON r.run_id = k.run_id
  QUALIFY row_number() OVER (PARTITION BY k.project ORDER BY r.submitted_at DESC, r.run_id DESC) = 1),
members AS (
  SELECT l.run_id, array_to_string(string_split(l.project, '_')[3:6], '_') AS study, g.genome
  FROM latest l JOIN genomes g ON g.run_id = l.run_id
  WHERE g.valid AND array_to_string(string_split(l.project, '_')[3:6], '_') <> ''),
named AS (SELECT m.study, m.genome, s.* FROM sheet_rows s JOIN members m ON m.run_id = s.run_id WHERE s.sample IS NOT NULL),
firsts AS (
  SELECT study, genome, sample, min(struct_pack(run_id := run_id, row_no := row_no)) AS first_row, count(*) AS n
  FROM named GROUP BY study, genome, sample),
libraries AS (
  SELECT study, genome, sample, row_number() OVER (PARTITION BY study, genome ORDER BY first_row) AS library_no
  FROM firsts QUALIFY sum(n) OVER (PARTITION BY study, genome) > 1),
pooled AS (
  SELECT m.study, m.genome, l.library_no, a.* FROM assigned a JOIN members m ON m.run_id = a.run_id
  JOIN libraries l ON l.study = m.study AND l.genome = m.genome AND l.sample = a.sample
  WHERE a.gene_id IS NOT NULL),
depth AS (
  SELECT study, genome, sample, count(DISTINCT (run_id, read_id)) / count(DISTINCT barcode) AS d
  FROM pooled GROUP BY study, genome, sample),
rates AS (SELECT study, genome, sample, min(d) OVER (PARTITION BY study, genome) / d AS rate FROM depth)
SELECT p.study, p.genome, p.barcode || '-' || CAST(p.library_no AS VARCHAR) AS cell_id, p.sample, p.library_no, p.gene_id,
       count(DISTINCT p.umi) AS umi_count
FROM pooled p JOIN rates r ON r.study = p.study AND r.genome = p.genome AND r.sample = p.sample
WHERE CAST('0x' || substr(md5('42:' || p.read_id), 1, 8) AS BIGINT) < r.rate * 4294967296
GROUP BY ALL
"""
