"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding `<table>.parquet`
files and returns the job's result as a DataFrame. Jobs that write tables
or run streams put them under the session's `spark.checkpoint.dir`, in a
folder keyed by the input folder, so rerunning on the same input replaces
its earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molecula.operators import analysis, approx, cells, clusters, correction, delivery, demux, doublets, files, labelled, library_quality, matrix, runs, sheets, studies
from molecula.operators.reuse import materialize
from molecula.plans.deliver import publish_outcomes, run_deliver_job, run_deliver_matrices_job
from molecula.plans.ingest import run_ingest_job
from molecula.plans.intake import run_hold_back_job, run_load_sheets_job
from molecula.plans.process import run_process_job
from molecula.plans.projects import run_latest_matrices_job
from molecula.session import input_key, work_dir
from molecula.sources.tables import Tables
from molecula.streaming.counts import (PLAN_VERSION, incremental_count_matrix_job,
                                       streaming_demux_counts_job)

# Folder exclusions, name globs and anchored name patterns used for listings.
EXCLUDE_PATTERNS = ["tmp", "fork0", "*.pickle", "_*"]
MATCH_KEEP = ["[A-Za-z]"]
MATCH_DROP = ["web_", "possorted"]
ARCHIVE_EXCLUDE = ["tmp", "slurm_out", "*.pickle", ".*"]
ARCHIVE_KEEP: list[str] = []
ARCHIVE_DROP = ["_"]


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Runs and sheets

def run_keys(spark, root) -> DataFrame:
    return runs.run_keys(_t(spark, root).seq_runs)


def run_genomes(spark, root) -> DataFrame:
    t = _t(spark, root)
    return runs.run_genomes(t.seq_runs, t.genome_refs)


def resubmitted_runs(spark, root) -> DataFrame:
    return runs.resubmitted_runs(_t(spark, root).seq_runs)


def daily_throughput(spark, root) -> DataFrame:
    t = _t(spark, root)
    return runs.daily_throughput(t.seq_reads, t.seq_runs)


def genome_mismatch(spark, root) -> DataFrame:
    t = _t(spark, root)
    return runs.genome_mismatch(t.seq_reads, t.seq_runs, t.genes, t.genome_refs)


def distinct_lanes(spark, root) -> DataFrame:
    return sheets.distinct_lanes(_t(spark, root).sheet_rows)


def distinct_lanes_numeric(spark, root) -> DataFrame:
    return sheets.distinct_lanes_numeric(_t(spark, root).sheet_rows)


def summarize_runs(spark, root) -> DataFrame:
    t = _t(spark, root)
    return sheets.summarize_runs(t.sheet_rows, t.seq_runs)


def batch_lanes(spark, root) -> DataFrame:
    return sheets.batch_lanes(_t(spark, root).sheet_rows)


def batch_samples(spark, root) -> DataFrame:
    return sheets.batch_samples(_t(spark, root).sheet_rows)


def plan_run_batches(spark, root) -> DataFrame:
    return sheets.plan_run_batches(_t(spark, root).sheet_rows)


def resolve_inputs(spark, root) -> DataFrame:
    t = _t(spark, root)
    return sheets.resolve_inputs(t.sheet_rows, t.seq_runs)


def resolve_inputs_all_lanes(spark, root) -> DataFrame:
    t = _t(spark, root)
    return sheets.resolve_inputs_all_lanes(t.sheet_rows, t.seq_runs)


def validate_sheets(spark, root) -> DataFrame:
    t = _t(spark, root)
    return sheets.validate_sheets(t.sheet_rows, t.seq_runs)


def load_sheet_files(spark, root) -> DataFrame:
    """Load all raw sheet files, setting aside those without a required column, and return their rows."""
    return run_load_sheets_job(spark, _t(spark, root).load("sheet_files"), work_dir(spark, "sheet_files", input_key(root)))


def hold_back_runs(spark, root) -> DataFrame:
    """Set the sheet rows of runs with problems apart and return which runs are held back, and why."""
    t = _t(spark, root)
    return run_hold_back_job(spark, t.sheet_rows, t.seq_runs, work_dir(spark, "checked_sheets", input_key(root)))


def write_library_manifest(spark, root) -> DataFrame:
    """Write each run's manifest CSV and return the manifest rows."""
    from molecula.sources.sinks import write_manifests
    manifest = sheets.library_manifest(_t(spark, root).sheet_rows)
    write_manifests(manifest, work_dir(spark, "manifests", input_key(root)))
    return manifest


# Demultiplexing

def demultiplex(spark, root) -> DataFrame:
    t = _t(spark, root)
    return demux.demultiplex(t.seq_reads, t.sheet_rows)


def demux_summary(spark, root) -> DataFrame:
    t = _t(spark, root)
    return demux.demux_summary(t.seq_reads, t.sheet_rows)


def undetermined_indexes(spark, root) -> DataFrame:
    t = _t(spark, root)
    return demux.undetermined_indexes(t.seq_reads, t.sheet_rows)


def lane_balance(spark, root) -> DataFrame:
    t = _t(spark, root)
    return demux.lane_balance(t.seq_reads, t.sheet_rows)


def ignored_lane_reads(spark, root) -> DataFrame:
    t = _t(spark, root)
    return demux.ignored_lane_reads(t.seq_reads, t.sheet_rows)


# Matrices

def count_matrix(spark, root) -> DataFrame:
    t = _t(spark, root)
    return matrix.count_matrix(t.seq_reads, t.sheet_rows)


def sample_matrices(spark, root) -> DataFrame:
    t = _t(spark, root)
    return matrix.sample_matrices(t.seq_reads, t.sheet_rows)


def combine_libraries(spark, root) -> DataFrame:
    t = _t(spark, root)
    return matrix.combine_libraries(t.seq_reads, t.sheet_rows)


def normalize_depth(spark, root) -> DataFrame:
    t = _t(spark, root)
    return matrix.normalize_depth(t.seq_reads, t.sheet_rows, t.seq_runs)


def aggregated_matrix(spark, root) -> DataFrame:
    t = _t(spark, root)
    return matrix.aggregated_matrix(t.seq_reads, t.sheet_rows, t.seq_runs).select(
        "run_id", "cell_id", "gene_id", "umi_count")


def aggregate_studies(spark, root) -> DataFrame:
    t = _t(spark, root)
    return studies.aggregate_studies(t.seq_reads, t.sheet_rows, t.seq_runs, t.genome_refs)


def process_runs(spark, root) -> DataFrame:
    """Run the whole processing job, writing its tables, and return the matrices."""
    t = _t(spark, root)
    out = work_dir(spark, "process_runs", input_key(root))
    return run_process_job(spark, t.seq_runs, t.sheet_rows, t.seq_reads, out, resume=False)


def latest_project_matrices(spark, root) -> DataFrame:
    """Merge each project's latest-run matrix into the project matrix table
    and return the table."""
    t = _t(spark, root)
    table = work_dir(spark, "project_matrices", input_key(root))
    return run_latest_matrices_job(spark, t.seq_runs, t.sheet_rows, t.seq_reads, table)


# Cells

def cell_qc_metrics(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.cell_qc_metrics(t.seq_reads, t.sheet_rows, t.genes)


def barcode_ranks(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.barcode_ranks(t.seq_reads, t.sheet_rows)


def cell_calling(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.cell_calling(t.seq_reads, t.sheet_rows)


def filtered_matrix(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.filtered_matrix(t.seq_reads, t.sheet_rows)


def gene_summary(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.gene_summary(t.seq_reads, t.sheet_rows, t.genes)


def top_genes(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.top_genes(t.seq_reads, t.sheet_rows, t.genes)


def named_matrix(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.named_matrix(t.seq_reads, t.sheet_rows, t.genes)


def biotype_share(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.biotype_share(t.seq_reads, t.sheet_rows, t.genes)


def pseudobulk_counts(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.pseudobulk_counts(t.seq_reads, t.sheet_rows, t.seq_runs)


def duplicate_molecules(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.duplicate_molecules(t.seq_reads, t.sheet_rows)


def barcode_collisions(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.barcode_collisions(t.seq_reads, t.sheet_rows)


def sample_metrics(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.sample_metrics(t.seq_reads, t.sheet_rows)


def sample_qc_flags(spark, root) -> DataFrame:
    t = _t(spark, root)
    return library_quality.sample_qc_flags(t.seq_reads, t.sheet_rows, t.genes)


def optical_duplicates(spark, root) -> DataFrame:
    t = _t(spark, root)
    return library_quality.optical_duplicates(t.seq_reads, t.sheet_rows)


def saturation_curve(spark, root) -> DataFrame:
    t = _t(spark, root)
    return cells.saturation_curve(t.seq_reads, t.sheet_rows)


# Secondary analysis

def cluster_cells(spark, root) -> DataFrame:
    t = _t(spark, root)
    return analysis.cluster_cells(cells.filtered_matrix(t.seq_reads, t.sheet_rows))


def cluster_from_top_cells(spark, root) -> DataFrame:
    t = _t(spark, root)
    return clusters.cluster_from_top_cells(cells.filtered_matrix(t.seq_reads, t.sheet_rows))


def embed_cells(spark, root) -> DataFrame:
    t = _t(spark, root)
    return analysis.embed_cells(cells.filtered_matrix(t.seq_reads, t.sheet_rows))


def marker_genes(spark, root) -> DataFrame:
    t = _t(spark, root)
    return analysis.marker_genes(cells.filtered_matrix(t.seq_reads, t.sheet_rows), t.genes)


def reanalyze_combined(spark, root) -> DataFrame:
    """Recluster each run's combined matrix on the cells called in each of
    its libraries, leaving mitochondrial genes out of the variable genes,
    with eight clusters."""
    t = _t(spark, root)
    combined = materialize(matrix.aggregated_matrix(t.seq_reads, t.sheet_rows, t.seq_runs))
    per_cell = (combined.groupBy("run_id", "sample", F.col("cell_id").alias("barcode"))
                        .agg(F.sum("umi_count").alias("umis")))
    called = (cells.call_cells(per_cell).where("is_cell")
                   .select("run_id", F.col("barcode").alias("cell_id")))
    nuclear = t.genes.where(F.col("chrom") != cells.MITO_CHROM).select("gene_id")
    return analysis.reanalyze_combined(combined, called, nuclear, k=8)


def detect_doublets(spark, root) -> DataFrame:
    t = _t(spark, root)
    return doublets.detect_doublets(cells.filtered_matrix(t.seq_reads, t.sheet_rows))


def markers_of_given_clusters(spark, root) -> DataFrame:
    t = _t(spark, root)
    return labelled.markers_of_given_clusters(matrix.count_matrix(t.seq_reads, t.sheet_rows), t.cell_labels)


def label_unassigned_cells(spark, root) -> DataFrame:
    t = _t(spark, root)
    return labelled.label_unassigned_cells(matrix.count_matrix(t.seq_reads, t.sheet_rows), t.cell_labels)


# Approximate statistics

def approx_umis_per_cell(spark, root) -> DataFrame:
    t = _t(spark, root)
    return approx.approx_umis_per_cell(t.seq_reads, t.sheet_rows)


def approx_cells_per_sample(spark, root) -> DataFrame:
    t = _t(spark, root)
    return approx.approx_cells_per_sample(t.seq_reads, t.sheet_rows)


def approx_umi_quantiles(spark, root) -> DataFrame:
    t = _t(spark, root)
    return approx.approx_umi_quantiles(t.seq_reads, t.sheet_rows)


# Delivery and listings

def study_keys(spark, root) -> DataFrame:
    return delivery.study_keys(_t(spark, root).delivery_requests)


def check_studies(spark, root) -> DataFrame:
    return delivery.check_studies(_t(spark, root).delivery_requests)


def select_outputs(spark, root) -> DataFrame:
    t = _t(spark, root)
    return delivery.select_outputs(t.delivery_requests, t.project_files)


def merge_outputs(spark, root) -> DataFrame:
    t = _t(spark, root)
    return delivery.merge_outputs(delivery.select_outputs(t.delivery_requests, t.project_files))


def make_deliverable(spark, root) -> DataFrame:
    """Publish deliverables of new consistent requests and return the catalog
    of every consistent request."""
    t = _t(spark, root)
    run_deliver_job(spark, t.delivery_requests, t.project_files,
                    work_dir(spark, "deliverables", input_key(root)))
    return delivery.make_deliverable(t.delivery_requests, t.project_files)


def publish_deliverables(spark, root) -> DataFrame:
    """Publish the catalogs of new requests and return each request's outcome, as if no name had been taken before."""
    t = _t(spark, root)
    run_deliver_job(spark, t.delivery_requests, t.project_files, work_dir(spark, "published", input_key(root)))
    return publish_outcomes(t.delivery_requests, t.project_files)


def deliver_matrices(spark, root) -> DataFrame:
    """Publish the counts of new requests by sample and return those of every consistent request."""
    t = _t(spark, root)
    return run_deliver_matrices_job(spark, t.delivery_requests, t.seq_runs, t.sheet_rows, t.seq_reads,
                                    work_dir(spark, "delivered_matrices", input_key(root)))


def deliverable_sizes(spark, root) -> DataFrame:
    t = _t(spark, root)
    return delivery.deliverable_sizes(delivery.make_deliverable(t.delivery_requests, t.project_files))


def exclude_paths(spark, root) -> DataFrame:
    return files.exclude_paths(_t(spark, root).project_files, EXCLUDE_PATTERNS)


def match_paths(spark, root) -> DataFrame:
    return files.match_paths(_t(spark, root).project_files, MATCH_KEEP, MATCH_DROP)


def select_archive_files(spark, root) -> DataFrame:
    return files.select_archive_files(_t(spark, root).project_files, ARCHIVE_EXCLUDE,
                                      ARCHIVE_KEEP, ARCHIVE_DROP)


def project_storage(spark, root) -> DataFrame:
    return files.project_storage(_t(spark, root).project_files)


def failed_samples(spark, root) -> DataFrame:
    t = _t(spark, root)
    return files.failed_samples(t.seq_runs, t.sheet_rows, t.project_files)


def run_stage_status(spark, root) -> DataFrame:
    t = _t(spark, root)
    return files.run_stage_status(t.seq_runs, t.sheet_rows, t.project_files)


# Ingest and streaming

def ingest_reads(spark, root) -> DataFrame:
    t = _t(spark, root)
    return run_ingest_job(spark, t.seq_reads, work_dir(spark, "ingest_reads", input_key(root)))


def streaming_demux_counts(spark, root) -> DataFrame:
    t = _t(spark, root)
    folder, name_glob = t.stream_source("seq_reads")
    return streaming_demux_counts_job(spark, folder, t.seq_reads.schema, t.sheet_rows,
                                      work_dir(spark, "streaming_demux_counts", PLAN_VERSION, input_key(root)),
                                      name_glob=name_glob)


def incremental_count_matrix(spark, root) -> DataFrame:
    t = _t(spark, root)
    folder, name_glob = t.stream_source("seq_reads")
    return incremental_count_matrix_job(spark, folder, t.seq_reads.schema, t.sheet_rows,
                                        work_dir(spark, "incremental_count_matrix", PLAN_VERSION, input_key(root)),
                                        name_glob=name_glob)


# Sequencing error correction

def barcode_correction(spark, root) -> DataFrame:
    t = _t(spark, root)
    return correction.barcode_correction(t.seq_reads, t.sheet_rows)


def corrected_barcodes(spark, root) -> DataFrame:
    t = _t(spark, root)
    return correction.corrected_barcodes(t.seq_reads, t.sheet_rows)


def umi_correction(spark, root) -> DataFrame:
    t = _t(spark, root)
    return correction.umi_correction(t.seq_reads, t.sheet_rows)


def merged_umis(spark, root) -> DataFrame:
    t = _t(spark, root)
    return correction.merged_umis(t.seq_reads, t.sheet_rows)


def corrected_matrix(spark, root) -> DataFrame:
    t = _t(spark, root)
    return correction.corrected_matrix(t.seq_reads, t.sheet_rows)
