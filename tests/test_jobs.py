"""Jobs that write tables: reruns, quarantine, name clashes and manifests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from molecula.operators.sheets import library_manifest
from molecula.plans.deliver import publish_outcomes, run_deliver_job
from molecula.plans.ingest import run_ingest_job
from tests.conftest import data_dir


def test_ingest_rerun_leaves_same_rows_and_quarantines_gaps(spark):
    reads = spark.read.parquet(os.path.join(data_dir("odd"), "seq_reads.parquet"))
    broken = reads.limit(3).withColumn("barcode", F.lit(None).cast("string"))
    source = reads.unionByName(broken)
    out = tempfile.mkdtemp(prefix="ingest-")
    first = sorted(run_ingest_job(spark, source, out).collect())
    second = sorted(run_ingest_job(spark, source, out).collect())
    assert first == second
    distinct = source.where(F.col("barcode").isNotNull()).dropDuplicates(["run_id", "read_id"]).count()
    assert len(first) == distinct
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() >= 3


def test_deliverables_never_overwrite_a_name(spark):
    root = data_dir("sf0.01")
    requests = spark.read.parquet(os.path.join(root, "delivery_requests.parquet"))
    files = spark.read.parquet(os.path.join(root, "project_files.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="deliver-"), "deliverables")
    published, rejected = run_deliver_job(spark, requests, files, target)
    n_first = published.count()
    assert n_first > 0
    again, rejected_again = run_deliver_job(spark, requests, files, target)
    assert again.count() == 0
    reasons = {r.reason for r in rejected_again.collect()}
    assert "name_taken" in reasons
    assert spark.read.parquet(target).count() == n_first


REQUESTS = "request_id long, pos long, project string, include_reads boolean, out_name string, requested_at timestamp"
FILES = "project string, rel_path string, size_bytes long, modified_at timestamp"


def _requests(spark, rows):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, k + 1, project, False, name, at + dt.timedelta(hours=hour))
                                  for i, projects, name, hour in rows for k, project in enumerate(projects)], REQUESTS)


def test_a_name_goes_to_the_earliest_request_and_is_never_shared(spark, tmp_path):
    a, b = "project_F1_x_yy_sss_bb_l1", "project_F2_x_yy_sss_bb_l1"
    files = spark.createDataFrame([(p, f"counts/{p[8:10]}/m", 7, dt.datetime(2026, 1, 1)) for p in (a, b)], FILES)
    requests = _requests(spark, [(1, [a], "n", 5), (2, [b], "n", 3), (3, [a, "project_F3_other"], "m", 1), (4, [a], "  ", 1),
                                 (5, [a], "a/b", 1), (6, [b], None, 2), (7, ["project_F9_x_yy_sss_bb_l2"], " N", 2)])
    want = [(1, "n", "name_taken", 2, 0, 0), (2, "n", "published", None, 1, 7), (3, None, "inconsistent", None, 0, 0),
            (4, "", "bad_name", None, 0, 0), (5, "a/b", "bad_name", None, 0, 0), (6, "x_yy_sss_bb_l1", "published", None, 1, 7),
            (7, "N", "published", None, 0, 0)]
    assert sorted(tuple(r) for r in publish_outcomes(requests, files).collect()) == want

    root = f"{tmp_path}/deliverables"
    published, refused = run_deliver_job(spark, requests, files, root)
    assert sorted(r.request_id for r in published.collect()) == [2, 6]
    assert {r.request_id: r.reason for r in refused.collect()} == {1: "name_taken", 3: "inconsistent", 4: "bad_name", 5: "bad_name"}
    # A later batch can't have the name either, though its request was made earlier.
    published, refused = run_deliver_job(spark, _requests(spark, [(8, [a], "n", 0), (9, [a], "N", 0)]), files, root)
    assert published.count() == 0 and {r.reason for r in refused.collect()} == {"name_taken"}
    assert [tuple(r) for r in spark.read.parquet(root).where("name = 'n'").select("request_id", "folder").collect()] == [(2, "F2")]


def test_a_stopped_deliverable_is_written_again(spark, tmp_path):
    a, root = "project_F1_x_yy_sss_bb_l1", f"{tmp_path}/deliverables"
    files = spark.createDataFrame([(a, "counts/S1/m", 7, dt.datetime(2026, 1, 1))], FILES)
    requests = _requests(spark, [(1, [a], "n", 5), (2, [a], "n", 3)])
    # As if the job had ended right after request 2 claimed its name.
    spark.createDataFrame([(2, "n")], "request_id long, name string").write.parquet(f"{root}/_claims")
    for rows in (1, 0):
        published, _ = run_deliver_job(spark, requests, files, root)
        assert published.count() == rows and [r.request_id for r in spark.read.parquet(root).collect()] == [2]


def test_sheets_that_lose_a_column_lose_their_rows(spark, tmp_path):
    from molecula.sources.sheets import run_sheet_ingest_job
    path = tmp_path / "in" / "a.csv"
    path.parent.mkdir()
    files = spark.createDataFrame([(1, str(path))], "run_id long, sheet_path string")
    for header, rows in (("Lane,Sample", 1), ("Lane,Name", 0)):
        path.write_text(f"{header}\n1,a\n")
        assert run_sheet_ingest_job(spark, str(path.parent), files, f"{tmp_path}/out").count() == rows
