"""Per-project matrices kept current as runs are resubmitted.

Several runs can write into the same project folder (a run submitted again
under a new run id). The project's matrix must then be the latest run's
counts, not the sum of both. `latest_project_matrices` computes the matrix
of each project's winning run; `merge_project_matrices` upserts such rows
into a table partitioned by project, replacing a project's rows whole and
only when the incoming run is at least as late as the one already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molecula.operators.demux import DEMUX_CTES, assigned_reads
from molecula.operators.matrix import count_umis
from molecula.operators.reuse import materialize
from molecula.operators.runs import RUN_KEYS_CTE, run_keys
from molecula.operators.spread import gathered
from molecula.sources.sinks import read_partitions, read_table, write_table

OUTPUT_COLUMNS = ["project", "run_id", "sample", "barcode", "gene_id", "umi_count"]
TABLE_COLUMNS = ["project", "run_id", "submitted_at", "sample", "barcode", "gene_id", "umi_count"]


def project_winners(runs: DataFrame) -> DataFrame:
    """(project, run_id, submitted_at) of the run whose output each project
    keeps: the latest submission, ties going to the larger run_id. One row
    per project, so this side stays small next to the reads."""
    keyed = run_keys(runs).join(runs.select("run_id", "submitted_at"), "run_id")
    win = F.max_by(F.struct("run_id", "submitted_at"), F.struct("submitted_at", "run_id"))
    return (keyed.groupBy("project").agg(win.alias("_w"))
                 .select("project", "_w.run_id", "_w.submitted_at"))


def latest_project_matrices(runs: DataFrame, sheet: DataFrame, reads: DataFrame) -> DataFrame:
    """Count matrix of each project's winning run, with its submission time.

    Reads and sheet rows of losing runs are dropped by a semi-join on run_id
    before demultiplexing, so superseded runs cost one scan and no shuffle. The
    winners are stored first: Spark then knows how few they are, and does not
    gather each run's reads in one task to join them.
    """
    winners = materialize(project_winners(runs))
    won = winners.select("run_id")
    mapped = assigned_reads(reads.join(won, "run_id", "left_semi"), sheet.join(won, "run_id", "left_semi"), mapped_only=True)
    m = count_umis(gathered(mapped, reads.count(), "run_id", "barcode", "gene_id"))
    return m.join(winners, "run_id").select(*TABLE_COLUMNS)


def merge_project_matrices(spark: SparkSession, incoming: DataFrame, table: str,
                           winners: DataFrame | None = None) -> DataFrame:
    """Upsert `incoming` matrix rows (TABLE_COLUMNS) into the table at `table`.

    Per project, the incoming run replaces the stored rows whole when it is
    at least as late (submitted_at, then run_id) as the stored run;
    otherwise the stored rows stay. `winners` (project, run_id, submitted_at)
    names the incoming runs, also those without counts, which leave their
    project without rows; by default they are taken from the rows. Only
    replaced projects' partitions are rewritten (dynamic partition overwrite),
    so a rerun of the same input leaves the same rows. Returns the table as it
    is after the merge.
    """
    latest = F.max_by(F.struct("run_id", "submitted_at"), F.struct("submitted_at", "run_id"))
    offered = (incoming if winners is None else winners).groupBy("project").agg(latest.alias("_w"))
    stored = read_table(spark, table)
    if stored is not None:
        # One row per project; written to the checkpoint folder so the write
        # below no longer reads the table it overwrites.
        current = materialize(stored.groupBy("project").agg(latest.alias("_c")))
        offered = (offered.join(current, "project", "left")
                          .where(F.col("_c").isNull() | (
                              F.struct("_w.submitted_at", "_w.run_id") >= F.struct("_c.submitted_at", "_c.run_id")))
                          .drop("_c"))
    # A row of its own keeps the run's time where it has no counts; reading leaves it out.
    keep = materialize(offered.select("project", "_w.run_id", "_w.submitted_at"))
    rows = (incoming.join(keep, ["project", "run_id"], "left_semi").select(*TABLE_COLUMNS)
            .unionByName(keep, allowMissingColumns=True))
    write_table(rows, table, ["project"])
    return read_partitions(spark, table, "umi_count").select(*TABLE_COLUMNS)


def run_latest_matrices_job(spark: SparkSession, runs: DataFrame, sheet: DataFrame,
                            reads: DataFrame, table: str) -> DataFrame:
    """Compute each project's latest matrix and merge it into `table`."""
    merged = merge_project_matrices(spark, latest_project_matrices(runs, sheet, reads), table, project_winners(runs))
    return merged.select(*OUTPUT_COLUMNS)


# Reference SQL (DuckDB dialect, over views named after the input tables).
LATEST_PROJECT_MATRICES_SQL = "WITH " + RUN_KEYS_CTE + "," + DEMUX_CTES + """,
ranked AS (
  SELECT k.project, k.run_id,
         row_number() OVER (PARTITION BY k.project ORDER BY r.submitted_at DESC, k.run_id DESC) AS rn
  FROM run_keys k JOIN seq_runs r ON r.run_id = k.run_id)
SELECT w.project, c.run_id, c.sample, c.barcode, c.gene_id, c.umi_count
FROM counts c JOIN ranked w ON w.run_id = c.run_id AND w.rn = 1
"""
