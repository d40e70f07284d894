"""Sample-sheet operators: lanes, run summaries, batches, inputs and checks.

Sheets are small (a few to tens of rows per run) but there is one per run,
so every operator here is keyed by `run_id` and handles all runs at once.
Windows are only ever partitioned by run or finer, never over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molecula.functions.text import flowcell, lane_number, trimmed

BATCH_SIZE = 4


def usable_rows(sheet: DataFrame) -> DataFrame:
    """Rows naming both a lane and a sample, with the lane trimmed."""
    return (sheet.where(F.col("lane").isNotNull() & F.col("sample").isNotNull())
                 .select("run_id", "row_no", trimmed("lane").alias("lane"),
                         "sample", "sample_index"))


def distinct_lanes(sheet: DataFrame) -> DataFrame:
    """Each run's distinct lanes as written, ranked in binary string order ('10' < '2')."""
    lanes = sheet.where(F.col("lane").isNotNull()).select("run_id", "lane").distinct()
    w = Window.partitionBy("run_id").orderBy("lane")
    return lanes.withColumn("rank", F.row_number().over(w).cast("bigint"))


def distinct_lanes_numeric(sheet: DataFrame) -> DataFrame:
    """Each run's distinct lane numbers, ranked numerically.

    Lanes are trimmed; values that are not whole numbers are left out.
    """
    lanes = (sheet.select("run_id", lane_number("lane").alias("lane_no"))
                  .where(F.col("lane_no").isNotNull()).distinct())
    w = Window.partitionBy("run_id").orderBy("lane_no")
    return lanes.withColumn("rank", F.row_number().over(w).cast("bigint"))


def summarize_runs(sheet: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: distinct lanes, sample rows, numeric lane range, and whether
    the run needs a combined matrix (sample rows other than one, so an empty
    sheet needs one too). Runs without sheet rows are kept.
    """
    per_run = (sheet.groupBy("run_id")
               .agg(F.count_distinct("lane").alias("lanes"),
                    F.count("sample").alias("sample_rows"),
                    F.min(lane_number("lane")).alias("min_lane"),
                    F.max(lane_number("lane")).alias("max_lane")))
    out = runs.select("run_id").join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("lanes", F.lit(0)).alias("lanes"),
        F.coalesce("sample_rows", F.lit(0)).alias("sample_rows"),
        "min_lane", "max_lane",
        (F.coalesce("sample_rows", F.lit(0)) != 1).alias("needs_aggregation"))


def runs_needing_aggregation(sheet: DataFrame) -> DataFrame:
    """run_id of sheets whose rows naming a sample number other than one.

    Only runs with at least one sheet row appear; callers that start from
    the run table treat a run without rows as needing aggregation.
    """
    return (sheet.groupBy("run_id").agg(F.count("sample").alias("_n"))
                 .where(F.col("_n") != 1).select("run_id"))


def batch_rows(items: DataFrame, keys: list[str], order: list, item: str,
               size: int = BATCH_SIZE) -> DataFrame:
    """Cut each group's ordered items into consecutive batches of `size`.

    Batches are numbered from 1 and only the last may be short (unlike
    `ntile`, which evens sizes out). A batch never holds more than `size`
    items, so the per-batch list is bounded.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = (items.withColumn("_pos", F.row_number().over(w))
                     .withColumn("batch_no", (F.floor((F.col("_pos") - 1) / size) + 1).cast("bigint")))
    grouped = (numbered.groupBy(*keys, "batch_no")
               .agg(F.array_sort(F.collect_list(F.struct("_pos", F.col(item).alias("_item"))))
                    .alias("_members")))
    return grouped.select(*keys, "batch_no",
                          F.transform("_members", lambda m: m["_item"]).alias("members"),
                          F.size("_members").cast("bigint").alias("size"))


def batch_lanes(sheet: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Each run's distinct lanes, as written, in text order, cut into batches."""
    lanes = sheet.where(F.col("lane").isNotNull()).select("run_id", "lane").distinct()
    b = batch_rows(lanes, ["run_id"], ["lane"], "lane", size)
    return b.select("run_id", "batch_no", "members",
                    F.array_join("members", " ").alias("member_text"), "size")


def batch_samples(sheet: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Each run's rows naming a sample, in sheet order and not deduplicated, cut into batches."""
    rows = sheet.where(F.col("sample").isNotNull()).select("run_id", "row_no", "sample")
    b = batch_rows(rows, ["run_id"], ["row_no"], "sample", size)
    return b.select("run_id", "batch_no", "members",
                    F.array_join("members", " ").alias("member_text"), "size")


def plan_run_batches(sheet: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Lane batches (kind 'lane') and sample batches (kind 'sample') of each run."""
    lanes = batch_lanes(sheet, size).select(
        "run_id", F.lit("lane").alias("kind"), "batch_no", "members", "size")
    samples = batch_samples(sheet, size).select(
        "run_id", F.lit("sample").alias("kind"), "batch_no", "members", "size")
    return lanes.unionByName(samples)


def first_lanes(sheet: DataFrame) -> DataFrame:
    """(run_id, sample, first_lane, first_row): the trimmed lane of each
    sample's lowest usable row, the only lane the counting stage reads."""
    return (usable_rows(sheet).groupBy("run_id", "sample")
            .agg(F.min_by("lane", "row_no").alias("first_lane"),
                 F.min("row_no").alias("first_row")))


def libraries(sheet: DataFrame) -> DataFrame:
    """(run_id, sample, library_no): a run's distinct samples numbered from 1
    by their lowest row_no, for runs whose sample rows number other than one.
    """
    firsts = (sheet.where(F.col("sample").isNotNull())
                   .groupBy("run_id", "sample").agg(F.min("row_no").alias("_first")))
    needing = runs_needing_aggregation(sheet)
    w = Window.partitionBy("run_id").orderBy("_first")
    return (firsts.join(needing, "run_id", "left_semi")
                  .withColumn("library_no", F.row_number().over(w).cast("bigint"))
                  .select("run_id", "sample", "library_no"))


def _fastq_path(fc, lane):
    return F.concat(F.lit("../fastqs/"), fc, F.lit("_"), lane, F.lit("/outs/fastq_path/"))


def resolve_inputs(sheet: DataFrame, runs: DataFrame) -> DataFrame:
    """The one lane each sample is counted from (its first row's lane, not its
    smallest) and the read folder that lane produced."""
    fl = first_lanes(sheet)
    fc = runs.select("run_id", flowcell("run_path").alias("_fc"))
    return (fl.join(fc, "run_id")
              .select("run_id", "sample", F.col("first_lane").alias("lane"),
                      _fastq_path(F.col("_fc"), F.col("first_lane")).alias("fastq_path")))


def resolve_inputs_all_lanes(sheet: DataFrame, runs: DataFrame) -> DataFrame:
    """Every lane each sample was sequenced on, with its first row and read folder."""
    per_lane = (usable_rows(sheet).groupBy("run_id", "sample", "lane")
                .agg(F.min("row_no").alias("first_row")))
    fc = runs.select("run_id", flowcell("run_path").alias("_fc"))
    return (per_lane.join(fc, "run_id")
                    .select("run_id", "sample", "lane", "first_row",
                            _fastq_path(F.col("_fc"), F.col("lane")).alias("fastq_path")))


def library_manifest(sheet: DataFrame) -> DataFrame:
    """One manifest line per row naming a sample, for runs that need aggregation.

    `library_id` is the sample as written and `molecule_h5` its molecule
    file. Repeated samples stay repeated; `row_no` keeps sheet order.
    """
    rows = sheet.where(F.col("sample").isNotNull()).select("run_id", "row_no", "sample")
    return (rows.join(runs_needing_aggregation(sheet), "run_id", "left_semi")
                .select("run_id", "row_no", F.col("sample").alias("library_id"),
                        F.concat(F.lit("../counts/"), F.col("sample"),
                                 F.lit("/outs/molecule_info.h5")).alias("molecule_h5")))


# Sheet problems reported by validate_sheets.
SHEET_PROBLEMS = ("null_lane", "null_sample", "lane_not_number", "lane_space",
                  "sample_space", "repeated_row", "index_conflict", "unknown_run")


def validate_sheets(sheet: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per (run_id, row_no, problem) for rows that would break
    demultiplexing, batching or the manifest."""
    s = sheet.select("run_id", "row_no", "lane", "sample", "sample_index")
    dup_w = Window.partitionBy("run_id", "lane", "sample", "sample_index").orderBy("row_no")
    key_w = Window.partitionBy("run_id", "_lane_t", "sample_index")
    known = runs.select("run_id", F.lit(True).alias("_known"))
    checked = (s.withColumn("_lane_t", trimmed("lane"))
                .withColumn("_dup_pos", F.row_number().over(dup_w))
                .withColumn("_samples", F.when(
                    F.col("_lane_t").isNotNull() & F.col("sample_index").isNotNull(),
                    F.size(F.collect_set("sample").over(key_w))))
                .join(known, "run_id", "left"))
    flags = [
        ("null_lane", F.col("lane").isNull()),
        ("null_sample", F.col("sample").isNull()),
        ("lane_not_number", F.col("lane").isNotNull() & ~F.col("_lane_t").rlike(r"^[0-9]{1,3}\z")),
        ("lane_space", F.col("lane") != F.col("_lane_t")),
        ("sample_space", F.col("sample") != trimmed("sample")),
        ("repeated_row", F.col("_dup_pos") > 1),
        ("index_conflict", F.col("sample").isNotNull() & (F.col("_samples") > 1)),
        ("unknown_run", F.col("_known").isNull()),
    ]
    problems = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in flags]))
    return (checked.select("run_id", "row_no", F.explode(problems).alias("problem")))


def quarantine_runs(sheet: DataFrame, problems: DataFrame,
                    blocking=SHEET_PROBLEMS) -> tuple[DataFrame, DataFrame]:
    """Split sheet rows into those of clean runs and a (run_id, problems) table
    of runs held back because a row has a blocking problem."""
    held = (problems.where(F.col("problem").isin(list(blocking)))
                    .groupBy("run_id").agg(F.array_sort(F.collect_set("problem")).alias("problems")))
    clean = sheet.join(held.select("run_id"), "run_id", "left_anti")
    return clean, held


# Reference SQL (DuckDB dialect, over views named after the input tables).
DISTINCT_LANES_SQL = """
SELECT run_id, lane, row_number() OVER (PARTITION BY run_id ORDER BY lane) AS rank
FROM (SELECT DISTINCT run_id, lane FROM sheet_rows WHERE lane IS NOT NULL)
"""

DISTINCT_LANES_NUMERIC_SQL = """
SELECT run_id, lane_no, row_number() OVER (PARTITION BY run_id ORDER BY lane_no) AS rank
FROM (SELECT DISTINCT run_id, CAST(trim(lane) AS BIGINT) AS lane_no FROM sheet_rows
      WHERE regexp_full_match(trim(lane), '[0-9]+'))
"""

SUMMARIZE_RUNS_SQL = """
SELECT r.run_id, count(DISTINCT s.lane) AS lanes, count(s.sample) AS sample_rows,
       min(CASE WHEN regexp_full_match(trim(s.lane), '[0-9]+') THEN CAST(trim(s.lane) AS BIGINT) END) AS min_lane,
       max(CASE WHEN regexp_full_match(trim(s.lane), '[0-9]+') THEN CAST(trim(s.lane) AS BIGINT) END) AS max_lane,
       count(s.sample) <> 1 AS needs_aggregation
FROM seq_runs r LEFT JOIN sheet_rows s ON s.run_id = r.run_id
GROUP BY r.run_id
"""

_LANE_ITEMS = """
lane_items AS (
  SELECT run_id, lane AS item, row_number() OVER (PARTITION BY run_id ORDER BY lane) - 1 AS i
  FROM (SELECT DISTINCT run_id, lane FROM sheet_rows WHERE lane IS NOT NULL))
"""
_SAMPLE_ITEMS = """
sample_items AS (
  SELECT run_id, sample AS item, row_number() OVER (PARTITION BY run_id ORDER BY row_no) - 1 AS i
  FROM sheet_rows WHERE sample IS NOT NULL)
"""


def _batches_sql(items: str, text: bool, kind: str | None = None) -> str:
    cols = ["run_id"]
    if kind:
        cols.append(f"'{kind}' AS kind")
    cols += ["i // 4 + 1 AS batch_no", "list(item ORDER BY i) AS members"]
    if text:
        cols.append("array_to_string(list(item ORDER BY i), ' ') AS member_text")
    cols.append("count(*) AS size")
    return f"SELECT {', '.join(cols)} FROM {items} GROUP BY run_id, i // 4 + 1"


BATCH_LANES_SQL = "WITH " + _LANE_ITEMS + _batches_sql("lane_items", True)
BATCH_SAMPLES_SQL = "WITH " + _SAMPLE_ITEMS + _batches_sql("sample_items", True)
PLAN_RUN_BATCHES_SQL = ("WITH " + _LANE_ITEMS + "," + _SAMPLE_ITEMS
                        + _batches_sql("lane_items", False, "lane") + " UNION ALL "
                        + _batches_sql("sample_items", False, "sample"))

_FLOWCELLS = """
flowcells AS (
  SELECT run_id, substr(string_split(string_split(
           regexp_replace(regexp_replace(run_path, '/+$', ''), '(/\\.)+$', ''),
           '/')[-1], '_')[-1], 2) AS flowcell
  FROM seq_runs)
"""

RESOLVE_INPUTS_SQL = "WITH " + _FLOWCELLS + """,
firsts AS (
  SELECT run_id, sample, trim(lane) AS lane,
         row_number() OVER (PARTITION BY run_id, sample ORDER BY row_no) AS rn
  FROM sheet_rows WHERE sample IS NOT NULL AND lane IS NOT NULL)
SELECT f.run_id, f.sample, f.lane,
       '../fastqs/' || c.flowcell || '_' || f.lane || '/outs/fastq_path/' AS fastq_path
FROM firsts f JOIN flowcells c ON c.run_id = f.run_id WHERE f.rn = 1
"""

RESOLVE_INPUTS_ALL_LANES_SQL = "WITH " + _FLOWCELLS + """
SELECT s.run_id, s.sample, trim(s.lane) AS lane, min(s.row_no) AS first_row,
       '../fastqs/' || c.flowcell || '_' || trim(s.lane) || '/outs/fastq_path/' AS fastq_path
FROM sheet_rows s JOIN flowcells c ON c.run_id = s.run_id
WHERE s.sample IS NOT NULL AND s.lane IS NOT NULL
GROUP BY s.run_id, s.sample, trim(s.lane), c.flowcell
"""

VALIDATE_SHEETS_SQL = """
WITH s AS (SELECT *, trim(lane) AS lt FROM sheet_rows)
SELECT run_id, row_no, 'null_lane' AS problem FROM s WHERE lane IS NULL
UNION ALL SELECT run_id, row_no, 'null_sample' FROM s WHERE sample IS NULL
UNION ALL SELECT run_id, row_no, 'lane_not_number' FROM s
  WHERE lane IS NOT NULL AND NOT regexp_full_match(lt, '[0-9]{1,3}')
UNION ALL SELECT run_id, row_no, 'lane_space' FROM s WHERE lane <> lt
UNION ALL SELECT run_id, row_no, 'sample_space' FROM s WHERE sample <> trim(sample)
UNION ALL SELECT run_id, row_no, 'repeated_row' FROM s WHERE EXISTS (
  SELECT 1 FROM s t WHERE t.run_id = s.run_id AND t.row_no < s.row_no
    AND t.lane IS NOT DISTINCT FROM s.lane AND t.sample IS NOT DISTINCT FROM s.sample
    AND t.sample_index IS NOT DISTINCT FROM s.sample_index)
UNION ALL SELECT run_id, row_no, 'index_conflict' FROM s WHERE EXISTS (
  SELECT 1 FROM s t WHERE t.run_id = s.run_id AND t.lt = s.lt
    AND t.sample_index = s.sample_index AND t.sample <> s.sample)
UNION ALL SELECT run_id, row_no, 'unknown_run' FROM s
  WHERE run_id NOT IN (SELECT run_id FROM seq_runs)
"""

WRITE_LIBRARY_MANIFEST_SQL = """
SELECT run_id, row_no, sample AS library_id,
       '../counts/' || sample || '/outs/molecule_info.h5' AS molecule_h5
FROM sheet_rows
WHERE sample IS NOT NULL AND run_id IN (
  SELECT run_id FROM sheet_rows GROUP BY run_id HAVING count(sample) <> 1)
"""
