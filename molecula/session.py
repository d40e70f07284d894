"""Session settings and the shared work folder.

The library never creates a session on its own; `build_session` is a
convenience for local runs and tests. On a cluster, pass the same settings
through `spark-submit --conf`.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

# Settings the operators are designed for: adaptive execution (runtime join
# selection, partition coalescing, skew-join splitting), UTC session time and
# no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Lineage cuts (reused intermediates, k-means rounds) are written to the
    # checkpoint folder; let Spark remove each one once nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen reads, molecules) grows with the data; keep it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "molecula", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs that write tables, streaming checkpoints or lineage cuts put them
    under this folder, which on a cluster must be shared storage visible to
    every executor. It is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir or None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)")
    return root.rstrip("/")


def input_key(path: str) -> str:
    """Short stable key for an input folder, so reruns on the same input reuse
    (and overwrite) the same output tables and checkpoints."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below `work_root` for one job's tables and checkpoints."""
    return posixpath.join(work_root(spark), "molecula", *parts)
