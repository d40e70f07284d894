"""Streaming jobs over reads arriving as several files, with a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from molecula import catalog
from molecula.operators.matrix import count_matrix
from molecula.streaming import upsert
from molecula.streaming.counts import incremental_count_matrix_job, streaming_demux_counts_job
from molecula.functions.timeparts import utc_hour
from molecula.operators.demux import demultiplex
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _arrive(reads, folder, name, part):
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_streams_catch_up_and_resume_without_doubling(spark):
    root = data_dir("odd")
    reads = spark.read.parquet(os.path.join(root, "seq_reads.parquet"))
    sheet = spark.read.parquet(os.path.join(root, "sheet_rows.parquet"))
    bucket = F.abs(F.hash("read_id")) % 3
    incoming = tempfile.mkdtemp(prefix="arrivals-")
    # batch 1: a third of the reads; batch 2: another third plus repeats of batch 1
    _arrive(reads, incoming, "b1", reads.where(bucket == 0))
    _arrive(reads, incoming, "b2", reads.where(bucket == 1).unionByName(reads.where(bucket == 0).limit(50)))
    table = tempfile.mkdtemp(prefix="matrix-")
    hourly = tempfile.mkdtemp(prefix="hourly-")
    files = os.path.join(incoming, "*")
    schema = reads.schema

    def check(seen):
        got = incremental_count_matrix_job(spark, files, schema, sheet, table)
        assert_same_rows(got.collect(), count_matrix(seen, sheet).collect())
        hours = streaming_demux_counts_job(spark, files, schema, sheet, hourly)
        d = (demultiplex(seen, sheet).join(seen.select("run_id", "read_id", "called_at").distinct(),
                                           ["run_id", "read_id"])
             .groupBy("run_id", utc_hour("called_at").alias("hour"), "lane", "status", "sample")
             .agg(F.count(F.lit(1)).alias("reads")))
        assert_same_rows(hours.collect(), d.collect())

    check(reads.where(bucket <= 1))
    # after a stop: the last third arrives, with more repeats; counts must not double
    _arrive(reads, incoming, "b3", reads.where(bucket == 2).unionByName(reads.where(bucket == 1).limit(80)))
    check(reads)


@pytest.mark.parametrize("layout", ["one file", "part files", "partitions"])
def test_streams_read_the_whole_table_in_any_layout(spark, layout):
    source, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="tables-")
    reads = spark.read.parquet(os.path.join(source, "seq_reads.parquet"))
    sheet = spark.read.parquet(os.path.join(source, "sheet_rows.parquet"))
    sheet.write.parquet(os.path.join(root, "sheet_rows.parquet"))
    table = os.path.join(root, "seq_reads.parquet")
    if layout == "one file":
        shutil.copyfile(os.path.join(source, "seq_reads.parquet"), table)
    elif layout == "part files":
        reads.repartition(3).write.parquet(table)
    else:
        reads.withColumn("part", F.abs(F.hash("read_id")) % 2).coalesce(1).write.partitionBy("part").parquet(table)
    assert_same_rows(catalog.incremental_count_matrix(spark, root).collect(), count_matrix(reads, sheet).collect())
    counted = catalog.streaming_demux_counts(spark, root).agg(F.sum("reads")).first()[0]
    assert counted == demultiplex(reads, sheet).count()


def test_folding_a_log_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    table, batch = str(tmp_path / "t"), lambda *rows: spark.createDataFrame(rows, "key string, value long")
    rows = lambda df: sorted((r.key, r.value, r.versions) for r in df.collect())
    upsert.write_batch(batch(("a", 1), ("b", 1)), 0, table)
    upsert.write_batch(batch(("a", 5)), 1, table)
    assert rows(upsert.compact(spark, table, ["key"])) == [("a", 5, 2), ("b", 1, 1)]
    assert rows(upsert.compact(spark, table, ["key"])) == [("a", 5, 2), ("b", 1, 1)]
    upsert.write_batch(batch(("b", 7), ("c", 2)), 2, table)

    # A batch that arrives while the fold is running waits for the next one.
    fold = upsert._folded
    def slow(*args):
        upsert.write_batch(batch(("a", 9)), 3, table)
        return fold(*args)
    monkeypatch.setattr(upsert, "_folded", slow)
    assert rows(upsert.compact(spark, table, ["key"])) == [("a", 5, 2), ("b", 7, 2), ("c", 2, 1)]
    monkeypatch.setattr(upsert, "_folded", fold)
    current = [("a", 9, 3), ("b", 7, 2), ("c", 2, 1)]
    assert rows(upsert.read_upserts(spark, table, ["key"])) == current

    # A fold that stops before its version is noted changes nothing.
    batch(("a", 0)).write.parquet(f"{table}/folded/stopped")
    assert rows(upsert.read_upserts(spark, table, ["key"])) == current == rows(upsert.compact(spark, table, ["key"]))
