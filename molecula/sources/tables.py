"""Loading the input tables of a site from one folder of Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Input tables the operators read, each stored as `<root>/<name>.parquet`.
TABLE_NAMES = (
    "seq_runs", "sheet_rows", "seq_reads", "genes", "genome_refs",
    "delivery_requests", "project_files", "cell_labels",
)


class Tables:
    """Access to `<root>/<name>.parquet`, each table listed and opened once.

    Catalyst prunes columns and pushes filters into the scans, so operators
    select only what they use.

    Spark never splits a Parquet row group, so a table of one file with one
    row group is read by one task. `spread` deals the rows of `spread_tables`
    to so many partitions first, at the cost of a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, spread: int | None = None,
                 spread_tables: tuple[str, ...] = ("seq_reads",)):
        self.spread, self.spread_tables = spread, spread_tables if spread else ()
        self.spark = spark
        self.root = root.rstrip("/")
        self._loaded: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return posixpath.join(self.root, f"{name}.parquet")

    def load(self, name: str) -> DataFrame:
        if name not in self._loaded:
            df = self.spark.read.parquet(self.path(name))
            self._loaded[name] = df.repartition(self.spread) if name in self.spread_tables else df
        return self._loaded[name]

    def stream_source(self, name: str) -> tuple[str, str | None]:
        """Folder and file-name glob by which a stream finds all files of a table.

        A table is a folder of part files or a single file. Streams take only
        folders, so a single file is found by its name in the root.
        """
        path = self.path(name)
        files = self.spark.read.parquet(path).inputFiles()
        single = len(files) == 1 and files[0].endswith(f"/{name}.parquet")
        return (self.root, posixpath.basename(path)) if single else (path, None)

    @property
    def seq_runs(self) -> DataFrame:
        return self.load("seq_runs")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.load("sheet_rows")

    @property
    def seq_reads(self) -> DataFrame:
        return self.load("seq_reads")

    @property
    def genes(self) -> DataFrame:
        return self.load("genes")

    @property
    def genome_refs(self) -> DataFrame:
        return self.load("genome_refs")

    @property
    def delivery_requests(self) -> DataFrame:
        return self.load("delivery_requests")

    @property
    def project_files(self) -> DataFrame:
        return self.load("project_files")

    @property
    def cell_labels(self) -> DataFrame:
        return self.load("cell_labels")
