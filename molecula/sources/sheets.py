"""Reading CSV sample sheets into one table, by header name.

Sheets come from many people and tools: columns appear in any order, some
carry extra columns, some lack required ones. Every file is parsed by
Spark's CSV reader with quoting (RFC 4180 doubled quotes, quoted commas,
CRLF endings) and no header handling; the first line of each file is then
its header, and each data row takes its values by header name. A sheet is
read whole by one task (quoted fields may span lines), which is fine
because a sheet holds at most a few hundred rows; many sheets are read in
parallel.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from molecula.sources.sinks import read_partitions, replace_partitions, write_table

# Header names of the columns the table keeps, and the required ones.
SHEET_COLUMNS = {"Lane": "lane", "Sample": "sample", "Index": "sample_index"}
REQUIRED_COLUMNS = ("Lane", "Sample")
# A null marker that never occurs in a sheet, so empty fields stay strings.
_NO_NULL = "\u0000"


def _normalized_path(col) -> F.Column:
    """File path without a `file:` scheme, so it compares with plain paths."""
    return F.regexp_replace(col, r"^file:/+", "/")


def _scanned_path():
    """Path of the file a row was read from. Spark gives it URL-encoded, except for `+`."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_sheet_files(spark: SparkSession, location) -> DataFrame:
    """(path, line, cells) for every parsed line of every CSV at `location`
    (a path, glob or list); `line` counts from 1 in file order."""
    # No record has more cells than commas and one. Without its quoted cells, which may hold line breaks, it is one line.
    unquoted = F.regexp_replace("value", r'(^|[,\r\n])"(?:[^"]++|"")*+"', "$1")
    commas = F.transform(F.split(F.concat_ws("\n", "value", unquoted), r"[\r\n]"),
                         lambda line: F.length(line) - F.length(F.replace(line, F.lit(","))))
    width = (spark.read.text(location, wholetext=True).agg(F.max(F.array_max(commas))).first()[0] or 0) + 1
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(width)])
    raw = (spark.read.schema(schema)
                .option("header", False).option("multiLine", True)
                .option("escape", '"').option("nullValue", _NO_NULL)
                .option("mode", "PERMISSIVE")
                .csv(location))
    cells = F.array(*[F.col(f"_c{i}") for i in range(width)])
    lines = raw.select(_normalized_path(_scanned_path()).alias("path"),
                       F.monotonically_increasing_id().alias("_seq"), cells.alias("cells"))
    in_file = Window.partitionBy("path").orderBy("_seq")
    return lines.select("path", F.row_number().over(in_file).alias("line"), "cells")


def read_sheets(spark: SparkSession, location, sheet_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the sheets at `location` into rows, and list files set aside.

    `sheet_files` maps each file to its run: (run_id, sheet_path). Rows are
    (run_id, row_no, lane, sample, sample_index, extras): values as written,
    never cast, empty fields as empty strings, row_no from 1 in file order,
    repeated rows kept, other columns kept in `extras` as (name, value)
    pairs. Files without a Lane or Sample column, and files with no lines at
    all, give no rows and appear in the quarantine table (path, run_id,
    reason).
    """
    lines = read_sheet_files(spark, location)
    header = (lines.where(F.col("line") == 1)
                   .select("path", F.transform("cells", lambda c: F.trim(c)).alias("names")))
    width = F.size(F.array_compact("names"))
    header = header.withColumn("_width", width)
    files = sheet_files.select("run_id", _normalized_path(F.col("sheet_path")).alias("path"))

    def position(name: str) -> F.Column:
        return F.array_position("names", name)

    missing = F.array_compact(F.array(*[
        F.when(position(c) == 0, F.lit(c)) for c in REQUIRED_COLUMNS]))
    checked = header.join(files, "path").withColumn("_missing", missing)
    readable = checked.where(F.size("_missing") == 0)

    data = lines.where(F.col("line") > 1).join(readable, "path")

    def value(name: str) -> F.Column:
        p = position(name)
        cell = F.when(p > 0, F.coalesce(F.element_at("cells", F.greatest(p, F.lit(1)).cast("int")), F.lit("")))
        return cell.alias(SHEET_COLUMNS[name])

    known = F.array(*[F.lit(n) for n in SHEET_COLUMNS])
    extras = F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.col("_width"), F.lit(1))),
                    lambda i: F.struct(F.element_at("names", i).alias("name"),
                                       F.coalesce(F.element_at("cells", i), F.lit("")).alias("value"))),
        lambda kv: ~F.array_contains(known, kv["name"]) & kv["name"].isNotNull() & (kv["name"] != ""))
    rows = data.select("run_id", (F.col("line") - 1).cast("bigint").alias("row_no"),
                       *[value(n) for n in SHEET_COLUMNS], extras.alias("extras"))

    bad = checked.where(F.size("_missing") > 0).select(
        "path", "run_id",
        F.concat(F.lit("missing_column:"), F.array_join("_missing", ",")).alias("reason"))
    unread = (files.join(header.select("path"), "path", "left_anti")
                   .select("path", "run_id", F.lit("no_lines").alias("reason")))
    return rows, bad.unionByName(unread)


def run_sheet_ingest_job(spark: SparkSession, location, sheet_files: DataFrame,
                         out: str) -> DataFrame:
    """Write the sheet table (`out/sheet_rows`, by run) and the quarantine
    table (`out/quarantine`); return the sheet rows written."""
    rows, quarantine = read_sheets(spark, location, sheet_files)
    # A run whose file has no rows any more loses those it had.
    replace_partitions(rows, sheet_files, posixpath.join(out, "sheet_rows"), ["run_id"])
    write_table(quarantine, posixpath.join(out, "quarantine"))
    table = read_partitions(spark, posixpath.join(out, "sheet_rows"), "row_no")
    return table.withColumn("run_id", F.col("run_id").cast("bigint"))
