"""Streaming read counts and UMI matrices, kept current as reads arrive.

Reads are read as a file stream in arrival order; the sample sheet is a
static table joined to every micro-batch. Repeated deliveries are removed
with streaming deduplication on (run_id, read_id) or on the molecule, whose
state lives in the state store (RocksDB when configured) and is restored
from the checkpoint after a stop. There is no watermark: late reads count
in their own hour like any other, and no state is dropped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molecula.functions.timeparts import utc_hour
from molecula.operators.demux import ASSIGNED, DEMUX_CTES, assign_reads
from molecula.streaming.upsert import batch_writer, compact

# Version of the stateful plans below. A checkpoint only resumes the plan that
# wrote it, so a change to either plan gets a new version and a new folder.
PLAN_VERSION = "v1"

BATCH_BYTES = 64 << 30

HOURLY_KEYS = ["run_id", "hour", "lane", "status", "sample"]
MATRIX_KEYS = ["run_id", "sample", "barcode", "gene_id"]


def read_stream(spark: SparkSession, folder: str, schema, name_glob: str | None = None,
                bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Reads arriving as Parquet files in `folder` (only names matching
    `name_glob`, when given), oldest file first. Batches take as many files
    as `bytes_per_batch` holds, so neither many small files nor a long
    backlog make a batch of each file or one of all."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(folder)


def hourly_demux_counts(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Distinct reads per (run, UTC hour, lane, status, sample) of a read stream."""
    a = (assign_reads(reads, sheet)
         .select("run_id", "read_id", utc_hour("called_at").alias("hour"), "lane", "status", "sample")
         .dropDuplicates(["run_id", "read_id"]))
    return a.groupBy(*HOURLY_KEYS).agg(F.count(F.lit(1)).alias("reads"))


def streaming_count_matrix(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Distinct UMIs per (run, sample, barcode, gene) of a read stream."""
    a = (assign_reads(reads, sheet)
         .where((F.col("status") == ASSIGNED) & F.col("gene_id").isNotNull())
         .select(*MATRIX_KEYS, "umi")
         .dropDuplicates([*MATRIX_KEYS, "umi"]))
    return a.groupBy(*MATRIX_KEYS).agg(F.count(F.lit(1)).alias("umi_count"))


def run_until_caught_up(counts: DataFrame, table: str) -> None:
    """Process every file that has arrived, upserting changed keys into
    `table`, then stop. Restarting resumes from the checkpoint."""
    query = (counts.writeStream.outputMode("update")
                   .option("checkpointLocation", posixpath.join(table, "_checkpoint"))
                   .foreachBatch(batch_writer(table))
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def streaming_demux_counts_job(spark: SparkSession, reads_folder: str, reads_schema,
                               sheet: DataFrame, table: str, name_glob: str | None = None) -> DataFrame:
    """Bring the hourly demultiplexing counts in `table` up to date with every
    read file that has arrived, and return the current counts."""
    stream = read_stream(spark, reads_folder, reads_schema, name_glob)
    run_until_caught_up(hourly_demux_counts(stream, sheet), table)
    return compact(spark, table, HOURLY_KEYS).select(*HOURLY_KEYS, "reads")


def incremental_count_matrix_job(spark: SparkSession, reads_folder: str, reads_schema,
                                 sheet: DataFrame, table: str, name_glob: str | None = None) -> DataFrame:
    """Bring the UMI matrix in `table` up to date with every read file that
    has arrived, and return the current matrix."""
    stream = read_stream(spark, reads_folder, reads_schema, name_glob)
    run_until_caught_up(streaming_count_matrix(stream, sheet), table)
    return compact(spark, table, MATRIX_KEYS).select(*MATRIX_KEYS, "umi_count")


# Reference SQL (DuckDB dialect, over views named after the input tables):
# what the streams hold once every file has been processed.
HOURLY_DEMUX_COUNTS_SQL = "WITH " + DEMUX_CTES + """,
hours AS (SELECT DISTINCT run_id, read_id, date_trunc('hour', called_at) AS hour FROM seq_reads)
SELECT d.run_id, h.hour, d.lane, d.status, d.sample, count(DISTINCT d.read_id) AS reads
FROM demux d JOIN hours h ON h.run_id = d.run_id AND h.read_id = d.read_id
GROUP BY d.run_id, h.hour, d.lane, d.status, d.sample
"""

STREAMING_COUNT_MATRIX_SQL = "WITH " + DEMUX_CTES + "SELECT * FROM counts"
