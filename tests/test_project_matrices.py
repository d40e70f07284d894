"""Upserting per-project matrices: a later run replaces a project whole, an
earlier one leaves it alone, and merging the same rows again changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import types as T

from molecula.plans.projects import TABLE_COLUMNS, merge_project_matrices

SCHEMA = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("sample", T.StringType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("gene_id", T.StringType()),
    T.StructField("umi_count", T.LongType()),
])

DAY1 = dt.datetime(2026, 1, 1)
DAY2 = dt.datetime(2026, 1, 2)


def _rows(table):
    return sorted(tuple(r) for r in table.select(*TABLE_COLUMNS).collect())


def test_later_run_replaces_project_whole(spark):
    table = tempfile.mkdtemp(prefix="project-matrices-") + "/t"
    first = spark.createDataFrame([
        ("project_A_s", 1, DAY1, "s1", "AAA", "g1", 3),
        ("project_A_s", 1, DAY1, "s1", "CCC", "g2", 1),
        ("project_B_s", 2, DAY1, "s2", "GGG", "g1", 5),
    ], SCHEMA)
    merge_project_matrices(spark, first, table)
    # Run 3 resubmits project A with fewer cells; project B is untouched.
    later = spark.createDataFrame([("project_A_s", 3, DAY2, "s1", "AAA", "g1", 4)], SCHEMA)
    got = _rows(merge_project_matrices(spark, later, table))
    assert [r[1] for r in got if r[0] == "project_A_s"] == [3]
    assert [r[1] for r in got if r[0] == "project_B_s"] == [2]
    # An older submission arriving late does not replace the newer one.
    older = spark.createDataFrame([("project_A_s", 9, DAY1, "s1", "TTT", "g9", 7)], SCHEMA)
    again = _rows(merge_project_matrices(spark, older, table))
    assert again == got
    # Merging the same rows again is a no-op.
    assert _rows(merge_project_matrices(spark, later, table)) == got


def test_tie_on_time_goes_to_larger_run(spark):
    table = tempfile.mkdtemp(prefix="project-matrices-") + "/t"
    both = spark.createDataFrame([
        ("project_A_s", 4, DAY1, "s1", "AAA", "g1", 1),
        ("project_A_s", 5, DAY1, "s1", "AAA", "g1", 2),
    ], SCHEMA)
    got = _rows(merge_project_matrices(spark, both, table))
    assert [(r[1], r[6]) for r in got] == [(5, 2)]
