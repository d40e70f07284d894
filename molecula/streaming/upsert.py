"""Keyed tables fed by streaming micro-batches, kept current by folding their log.

Each micro-batch of an update-mode streaming aggregation carries the current
value of every key it changed. The batch is written to its own partition of the
log (`log/batch_id=<n>`), replacing it if the batch is replayed after a failure,
so writes are idempotent.

`compact` folds the log into a table with one row per key. Every fold writes a
folder of its own and then adds one row to `versions`, which says how far into
the log that table reaches. That row takes effect at once and as a whole: readers
see the table before or after it, log rows that arrive during a fold stay for the
next one, and a fold that is stopped leaves nothing but an unused folder. Batches
that a version covers are not read again; storage rules may remove them.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molecula.sources.sinks import read_table


def write_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write a micro-batch to the log of `table`."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("batch_id").parquet(posixpath.join(table, "log")))


def batch_writer(table: str):
    """foreachBatch function appending a micro-batch to the log."""
    return lambda batch, batch_id: write_batch(batch, batch_id, table)


def _state(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    """The latest folded table and the last batch that it covers."""
    versions = read_table(spark, posixpath.join(table, "versions"))
    latest = versions and versions.orderBy(F.desc("covered"), "folder").first()
    return (spark.read.parquet(posixpath.join(table, "folded", latest.folder)), latest.covered) if latest else (None, -1)


def _folded(folded: DataFrame | None, log: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the columns of its latest row by `order`, and `versions`, the number of its log rows."""
    rows = log.withColumn("versions", F.lit(1).cast("long"))
    rows = rows if folded is None else folded.unionByName(rows)
    values = [c for c in rows.columns if c not in (*keys, "versions")]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("latest"), F.sum("versions").alias("versions"))
            .select(*keys, "latest.*", "versions"))


def read_upserts(spark: SparkSession, table: str, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The current row of every key, whether its latest change is folded in or still in the log."""
    folded, covered = _state(spark, table)
    log = spark.read.parquet(posixpath.join(table, "log")).withColumn("batch_id", F.col("batch_id").cast("long"))
    return _folded(folded, log.where(F.col("batch_id") > covered), keys, order)


def compact(spark: SparkSession, table: str, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Fold all batches that have arrived into the table, and return it.

    Rows keep the columns of the log; `versions` counts each key's log rows.
    `order` is the column whose highest value marks a key's latest row.
    """
    folded, covered = _state(spark, table)
    log = spark.read.parquet(posixpath.join(table, "log")).withColumn("batch_id", F.col("batch_id").cast("long"))
    log = log.where(F.col("batch_id") > covered)
    last = log.agg(F.max("batch_id")).first()[0]
    if last is None:
        return folded if folded is not None else _folded(None, log, keys, order)
    name = uuid.uuid4().hex
    path = posixpath.join(table, "folded", name)
    _folded(folded, log.where(F.col("batch_id") <= last), keys, order).write.parquet(path)
    (spark.createDataFrame([(name, last)], "folder string, covered long").coalesce(1)
          .write.mode("append").parquet(posixpath.join(table, "versions")))
    return spark.read.parquet(path)
