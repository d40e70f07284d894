"""Taking in sample sheets: loading the files that laboratories send, and
holding back runs whose sheets have problems."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molecula.functions.records import csv_records
from molecula.operators.reuse import materialize
from molecula.operators.sheets import VALIDATE_SHEETS_SQL, validate_sheets
from molecula.sources.sheets import REQUIRED_COLUMNS, SHEET_COLUMNS
from molecula.sources.sinks import write_table


def _place(name: str) -> Column:
    """Where a column stands in the header, from 0; of equal names the last. Null if it is missing."""
    back = F.array_position(F.reverse("names"), F.lit(name))
    return F.when(back > 0, F.size("names") - back).cast("int")


def load_sheets(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of sheet files given as text, and the files set aside.

    files: file_id, content. Columns are found by their exact name in the
    first line. Rows have file_id, row_no (from 1, empty lines left out),
    lane, sample, sample_index and extra, all other columns with name and
    value; values are as written, and missing ones are ''. Files without a
    Lane or Sample column, without text or with a null content give no rows
    but stand in the second table, with a reason.
    """
    records = csv_records(F.coalesce("content", F.lit("")))
    parsed = materialize(files.select("file_id", records.alias("records"))
                         .withColumn("names", F.coalesce(F.get("records", F.lit(0)), F.array().cast("array<string>"))))
    missing = F.filter(F.array(*map(F.lit, REQUIRED_COLUMNS)), lambda name: ~F.array_contains("names", name))
    checked = parsed.withColumn("missing", missing)
    aside = checked.where(F.size("missing") > 0).select(
        "file_id", F.concat(F.lit("missing_column:"), F.array_join("missing", ",")).alias("reason"))
    lines = F.filter(F.slice("records", 2, 1 << 30), lambda line: F.size(line) > 0)
    rows = checked.where(F.size("missing") == 0).select("file_id", "names", F.posexplode(lines).alias("place", "line"))
    value = lambda place: F.coalesce(F.get("line", place), F.lit(""))
    columns = F.transform("names", lambda name, k: F.struct(name.alias("name"), value(k).alias("value")))
    return rows.select(
        "file_id", (F.col("place") + 1).cast("long").alias("row_no"),
        *(value(_place(name)).alias(column) for name, column in SHEET_COLUMNS.items()),
        F.filter(columns, lambda c: ~c["name"].isin(*SHEET_COLUMNS)).alias("extra")), aside


def run_load_sheets_job(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Writes the rows of all sheet files (`out/rows`) and the files set aside (`out/quarantine`); returns the rows."""
    rows, aside = load_sheets(files)
    write_table(aside, posixpath.join(out, "quarantine"))
    write_table(rows, posixpath.join(out, "rows"))
    return spark.read.parquet(posixpath.join(out, "rows"))


def check_runs(sheet: DataFrame, runs: DataFrame, problems: DataFrame) -> DataFrame:
    """(run_id, held, bad_rows, problems) of every run with a sheet or a registration.

    A run is held back if any row of its sheet has a problem.
    """
    found = problems.groupBy("run_id").agg(F.count_distinct("row_no").alias("bad_rows"), F.array_sort(F.collect_set("problem")).alias("problems"))
    every = runs.select("run_id").unionByName(sheet.select("run_id")).distinct()
    return every.join(found, "run_id", "left").select(
        "run_id", F.col("bad_rows").isNotNull().alias("held"), F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
        F.coalesce("problems", F.array().cast("array<string>")).alias("problems"))


def run_hold_back_job(spark: SparkSession, sheet: DataFrame, runs: DataFrame, out: str) -> DataFrame:
    """Splits the sheet rows: `out/held_rows` with each row's problems, and `out/sheet_rows`, which may be processed.

    Returns `check_runs`. Both tables are written anew, so a run whose sheet
    was mended moves from one to the other.
    """
    problems = materialize(validate_sheets(sheet, runs))
    checked = materialize(check_runs(sheet, runs, problems))
    held = checked.where("held").select("run_id")
    of_row = problems.groupBy("run_id", "row_no").agg(F.array_sort(F.collect_set("problem")).alias("problems"))
    write_table(sheet.join(held, "run_id", "left_semi").join(of_row, ["run_id", "row_no"], "left"), posixpath.join(out, "held_rows"))
    write_table(sheet.join(held, "run_id", "left_anti"), posixpath.join(out, "sheet_rows"))
    return checked


# Reference SQL (DuckDB dialect, over views named after the input tables).
HOLD_BACK_RUNS_SQL = "WITH found AS (" + VALIDATE_SHEETS_SQL + """)
SELECT r.run_id, count(f.problem) > 0 AS held, count(DISTINCT f.row_no) AS bad_rows,
       coalesce(list_sort(list(DISTINCT f.problem) FILTER (WHERE f.problem IS NOT NULL)), []) AS problems
FROM (SELECT run_id FROM seq_runs UNION SELECT run_id FROM sheet_rows) r LEFT JOIN found f ON f.run_id = r.run_id
GROUP BY r.run_id
"""
