"""Small hand-worked cases: one sheet, delivery requests, merges and reads."""

from __future__ import annotations

from molecula.operators import delivery, demux, matrix, sheets

RUN_PATH = "/data/170101_D00410_0001_ACA3FYANXX/"
SHEET_PATH = "/sheets/10X_17_001_01_001.csv"


def _run(spark, organism="mm", aggr_norm=None):
    return spark.createDataFrame([(1, RUN_PATH, SHEET_PATH, organism, aggr_norm)],
                                 "run_id bigint, run_path string, sheet_path string, organism string, aggr_norm string")


def _sheet(spark):
    rows = [(1, 1, "2", "S1", "IX1"), (1, 2, "1", "S2", "IX2"), (1, 3, "10", "S3", "IX3"),
            (1, 4, "3", "S4", "IX4"), (1, 5, "4", "S5", "IX5"), (1, 6, "1", "S1", "IX1")]
    return spark.createDataFrame(rows, "run_id bigint, row_no bigint, lane string, sample string, sample_index string")


def test_one_row_sheet_has_no_manifest_and_odd_lanes(spark):
    one = spark.createDataFrame([(1, 1, " 4", "S1", "IX1")],
                                "run_id bigint, row_no bigint, lane string, sample string, sample_index string")
    assert sheets.library_manifest(one).count() == 0
    s = sheets.summarize_runs(one, _run(spark)).collect()[0]
    assert (s.min_lane, s.needs_aggregation) == (4, False)
    problems = {r.problem for r in sheets.validate_sheets(one, _run(spark)).collect()}
    assert problems == {"lane_space"}


def test_study_checks(spark):
    rows = [(1, 1, "project_FA_10X_17_001_01_001"), (1, 2, "project_FB_10X_17_001_01_002"),
            (2, 1, "project_FA_10X_17_001_01_001"), (2, 2, "project_FB_10X_17_002_01_001"),
            (3, 1, "a"), (3, 2, "b")]
    req = spark.createDataFrame(rows, "request_id bigint, pos bigint, project string")
    got = {r.request_id: (r.consistent, r.first_key, r.default_name)
           for r in delivery.check_studies(req).collect()}
    assert got == {1: (True, "10X_17_001_01", "10X_17_001_01_001"),
                   2: (False, "10X_17_001_01", None),
                   3: (True, "", "")}


def test_later_project_wins_file_by_file(spark):
    req = spark.createDataFrame([(1, 1, "A", True, None), (1, 2, "B", True, None)],
                                "request_id bigint, pos bigint, project string, include_reads boolean, out_name string")
    files = spark.createDataFrame(
        [("A", "counts/S1/outs/m.h5", 1), ("A", "counts/S1/_log", 2), ("B", "counts/S1/outs/m.h5", 3),
         ("B", "counts/.lock", 4), ("B", "counts/S1/.keep", 5), ("B", "fastqs/FB_1/r.fastq.gz", 6),
         ("B", "aggregation/m.h5", 7)],
        "project string, rel_path string, size_bytes bigint").selectExpr("*", "timestamp'2020-01-01' AS modified_at")
    merged = {r.destination: (r.project, r.candidates)
              for r in delivery.merge_outputs(delivery.select_outputs(req, files)).collect()}
    assert merged == {"S1/outs/m.h5": ("B", 2), "S1/_log": ("A", 1), "S1/.keep": ("B", 1),
                      "fastq_files/FB_1/r.fastq.gz": ("B", 1)}


READS = [("r1", "IA", "c1", "u1", "g1"), ("r2", "IA", "c1", "u1", "g1"), ("r3", "IA", "c1", "u2", "g1"),
         ("r4", "IA", "c1", "u3", "g2"), ("r5", "IA", "c1", "u4", None), ("r6", "IB", "c1", "u1", "g1"),
         ("r7", "IB", "c1", "u2", "g2"), ("r8", "NN", "c9", "u1", "g1"),
         ("r1", "IA", "c1", "u1", "g1")]  # a repeated delivery of r1


def _reads(spark):
    rows = [(1, rid, "1", idx, bc, umi, gene) for rid, idx, bc, umi, gene in READS]
    return spark.createDataFrame(
        rows, "run_id bigint, read_id string, lane string, sample_index string, barcode string, umi string, gene_id string")


def _two_samples(spark):
    return spark.createDataFrame([(1, 1, "1", "A", "IA"), (1, 2, "1", "B", "IB")],
                                 "run_id bigint, row_no bigint, lane string, sample string, sample_index string")


def test_reads_to_matrices(spark):
    reads, sheet = _reads(spark), _two_samples(spark)
    d = {r.read_id: r.sample for r in demux.demultiplex(reads, sheet).collect()}
    assert sum(1 for s in d.values() if s == "A") == 5 and sum(1 for s in d.values() if s == "B") == 2
    assert d["r8"] is None
    counts = {(r.sample, r.barcode, r.gene_id): r.umi_count
              for r in matrix.count_matrix(reads, sheet).collect()}
    assert counts == {("A", "c1", "g1"): 2, ("A", "c1", "g2"): 1, ("B", "c1", "g1"): 1, ("B", "c1", "g2"): 1}
    cells = {r.cell_id for r in matrix.combine_libraries(reads, sheet).collect()}
    assert cells == {"c1-1", "c1-2"}
    for mode, want in [("mapped", {"A": 0.5, "B": 1.0}), ("raw", {"A": 0.4, "B": 1.0}),
                       ("None", {"A": 1.0, "B": 1.0}), (None, {"A": 0.5, "B": 1.0})]:
        lib = demux.assigned_reads(reads, sheet, first_lane_only=True)
        rates = {r.sample: r.rate for r in matrix.library_rates(lib, _run(spark, aggr_norm=mode)).collect()}
        assert rates == want, mode


def test_index_naming_two_samples_is_a_conflict(spark):
    sheet = spark.createDataFrame([(1, 1, "1", "A", "IA"), (1, 2, " 1", "B", "IA"), (1, 3, "2", "C", "IC")],
                                  "run_id bigint, row_no bigint, lane string, sample string, sample_index string")
    status = {r.read_id: r.status for r in demux.demultiplex(_reads(spark), sheet).collect()}
    assert status["r1"] == "conflict" and status["r6"] == "undetermined"
