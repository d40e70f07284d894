"""Listing the files under project folders as a table.

Spark's `binaryFile` source skips empty files and names starting with `_`
or `.`, which are exactly the files a delivery or archive must decide
about, so folders are listed with `pyarrow.fs` inside Spark tasks instead.
Listing runs in rounds, one per level of the tree: each round lists the
folders that the one before found, a folder per row, dealt anew to all tasks.
A project whose files lie in one deep or wide folder is so spread like any other.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molecula.operators.reuse import discard, materialize

# Entries in a batch that a task hands on; a folder may have any number.
ENTRIES = 10_000
_ENTRY = pa.schema([("project", pa.string()), ("root", pa.string()), ("rel_path", pa.string()), ("is_dir", pa.bool_()),
                    ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us", tz="UTC"))])
ENTRY_SCHEMA = ("project string, root string, rel_path string, is_dir boolean, size_bytes bigint, "
                "modified_at timestamp")


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies directly in each folder. A link to a folder is not followed, so links can't form circles."""
    import pyarrow.fs as pafs
    for batch in batches:
        for project, root, folder in zip(*(batch[c].to_pylist() for c in ("project", "root", "folder"))):
            fs, base = pafs.FileSystem.from_uri(root)
            local = isinstance(fs, pafs.LocalFileSystem)
            found = fs.get_file_info(pafs.FileSelector(posixpath.join(base, folder) if folder else base, allow_not_found=True))
            for start in range(0, len(found), ENTRIES):
                rows = {k: [] for k in _ENTRY.names}
                for info in found[start:start + ENTRIES]:
                    is_dir = info.type == pafs.FileType.Directory
                    if is_dir and local and os.path.islink(info.path):
                        continue
                    rows["project"].append(project)
                    rows["root"].append(root)
                    rows["rel_path"].append(posixpath.join(folder, info.base_name))
                    rows["is_dir"].append(is_dir)
                    rows["size_bytes"].append(None if is_dir else info.size)
                    rows["modified_at"].append(info.mtime)
                yield pa.RecordBatch.from_pydict(rows, schema=_ENTRY)


def scan_files(roots: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every file below each root: (project, root, rel_path, size_bytes, modified_at).

    `roots` has (project, root) with `root` a local path or a filesystem
    URI; a project may have several roots, and each is listed once. Hidden,
    underscore and empty files are all listed; `rel_path` is '/'-separated
    and relative to the root. A root that does not exist lists nothing.
    """
    n = partitions or int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folders = roots.select("project", "root", F.lit("").alias("folder")).distinct()
    levels = []
    while True:
        # Dealt out by hash, not in turn, so that a repeated task lists the same folders.
        level = materialize(folders.repartition(n, "project", "root", "folder").mapInArrow(_list, ENTRY_SCHEMA))
        levels.append(materialize(level.where("not is_dir").drop("is_dir")))
        inner = materialize(level.where("is_dir").select("project", "root", F.col("rel_path").alias("folder")))
        discard(level)
        if len(levels) > 1:
            discard(folders)
        if inner.isEmpty():
            discard(inner)
            break
        folders = inner
    files = levels[0]
    for level in levels[1:]:
        files = files.unionByName(level)
    return files


def project_listing(roots: DataFrame) -> DataFrame:
    """(project, rel_path, size_bytes): a project's files by their path below its roots, each path once.

    Where several roots hold a path, the latest file counts, then the larger one.
    """
    return (scan_files(roots).groupBy("project", "rel_path")
            .agg(F.max(F.struct("modified_at", "size_bytes"))["size_bytes"].alias("size_bytes")))
