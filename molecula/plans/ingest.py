"""Loading decoded reads into the partitioned read table."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molecula.operators.spread import gathered
from molecula.sources.sinks import write_table

READ_TABLE_COLUMNS = ["run_id", "read_id", "lane", "sample_index", "barcode", "umi",
                      "gene_id", "called_at"]
# Columns a delivered read must fill; rows missing one are quarantined.
REQUIRED_READ_COLUMNS = ["run_id", "read_id", "lane", "sample_index", "barcode", "umi",
                         "called_at"]


def split_quarantine(reads: DataFrame, required=REQUIRED_READ_COLUMNS):
    """(loadable rows, quarantined rows with the list of missing columns)."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    good = reads.where(complete)
    bad = reads.where(~complete).withColumn("missing", missing)
    return good, bad


def clean_reads(reads: DataFrame) -> DataFrame:
    """One row per (run_id, read_id), values unchanged; late rows are kept."""
    good, _ = split_quarantine(reads.select(*READ_TABLE_COLUMNS))
    return good.dropDuplicates(["run_id", "read_id"])


def run_ingest_job(spark: SparkSession, reads: DataFrame, out: str) -> DataFrame:
    """Write the read table under `out/reads`, partitioned by run_id, and the
    quarantined rows under `out/quarantine`.

    Repeated deliveries are removed by an aggregation on (run_id, read_id), in
    tasks whose number grows with that of the reads.
    The rows are then rebalanced by run so each run is written as few
    files, while adaptive execution splits a very large run over several
    tasks. Partitions are replaced per run, so rerunning over the same input
    (or after a stop) leaves the same rows.
    """
    good, bad = split_quarantine(reads.select(*READ_TABLE_COLUMNS))
    deduped = gathered(good, reads.count(), "run_id", "read_id").dropDuplicates(["run_id", "read_id"])
    write_table(deduped, posixpath.join(out, "reads"), ["run_id"])
    write_table(bad, posixpath.join(out, "quarantine"))
    loaded = spark.read.parquet(posixpath.join(out, "reads"))
    return loaded.withColumn("run_id", F.col("run_id").cast("bigint")).select(*READ_TABLE_COLUMNS)


# Reference SQL (DuckDB dialect, over views named after the input tables).
INGEST_READS_SQL = """
SELECT DISTINCT run_id, read_id, lane, sample_index, barcode, umi, gene_id, called_at
FROM seq_reads
WHERE run_id IS NOT NULL AND read_id IS NOT NULL AND lane IS NOT NULL AND sample_index IS NOT NULL
  AND barcode IS NOT NULL AND umi IS NOT NULL AND called_at IS NOT NULL
"""
