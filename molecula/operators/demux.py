"""Demultiplexing: assign reads to samples by run, lane and index.

The sheet side is reduced to one row per (run, trimmed lane) holding a map
from index to (sample, conflict, first-lane flag). Reads then take part in a
single equi-join on (run_id, lane) followed by a map lookup, so the read
table is scanned once and, when the sheet side is small, never shuffled:
Spark's size-based join selection (and adaptive execution at run time)
broadcasts it, and falls back to a sort-merge join when sheets are large.
Hot keys on the read side are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molecula.functions.text import trimmed
from molecula.operators.sheets import first_lanes, usable_rows

ASSIGNED = "assigned"
CONFLICT = "conflict"
UNDETERMINED = "undetermined"
UNLISTED_LANE = "unlisted_lane"

READ_COLUMNS = ("run_id", "read_id", "lane", "sample_index", "barcode", "umi", "gene_id")


def demux_plan(sheet: DataFrame) -> DataFrame:
    """(run_id, _lane_t, _index_map): per listed lane, index → assignment.

    Only rows naming both a lane and a sample take part. An index naming two
    or more samples on one lane is a conflict. `on_first_lane` tells whether
    the lane is the sample's first lane (the lane of its lowest row).
    """
    u = usable_rows(sheet)
    keys = (u.groupBy("run_id", "lane", "sample_index")
             .agg(F.min("sample").alias("_s_min"), F.max("sample").alias("_s_max")))
    firsts = first_lanes(sheet).select("run_id", F.col("sample").alias("_s_min"), "first_lane")
    keys = keys.join(firsts, ["run_id", "_s_min"], "left")
    conflict = F.col("_s_min") != F.col("_s_max")
    entry = F.when(
        F.col("sample_index").isNotNull(),
        F.struct(
            F.col("sample_index").alias("key"),
            F.struct(
                F.when(~conflict, F.col("_s_min")).alias("sample"),
                conflict.alias("conflict"),
                (~conflict & (F.col("first_lane") == F.col("lane"))).alias("on_first_lane"),
            ).alias("value")))
    return (keys.groupBy("run_id", F.col("lane").alias("_lane_t"))
                .agg(F.map_from_entries(F.collect_list(entry)).alias("_index_map")))


def assign_reads(reads: DataFrame, sheet: DataFrame, keep_unlisted: bool = False) -> DataFrame:
    """Reads with `sample`, `status` and `on_first_lane`; repeated rows are kept.

    Reads on lanes the run's sheet does not list are dropped, or kept with
    status 'unlisted_lane' when `keep_unlisted` is set. Works on streaming
    reads as well (a stream-static join).
    """
    plan = demux_plan(sheet)
    r = reads.withColumn("_lane_t", trimmed("lane"))
    j = r.join(plan, ["run_id", "_lane_t"], "left" if keep_unlisted else "inner")
    hit = F.try_element_at(F.col("_index_map"), F.col("sample_index"))
    status = (F.when(F.col("_index_map").isNull(), F.lit(UNLISTED_LANE))
               .when(hit.isNull(), F.lit(UNDETERMINED))
               .when(hit["conflict"], F.lit(CONFLICT))
               .otherwise(F.lit(ASSIGNED)))
    keep = [c for c in j.columns if c not in ("_index_map", "_lane_t")]
    return j.select(*keep, status.alias("status"),
                    F.when(status == ASSIGNED, hit["sample"]).alias("sample"),
                    F.coalesce(hit["on_first_lane"], F.lit(False)).alias("on_first_lane"))


def assigned_reads(reads: DataFrame, sheet: DataFrame, first_lane_only: bool = False,
                   mapped_only: bool = False) -> DataFrame:
    """Reads assigned to exactly one sample, optionally only on each sample's
    first lane and only with a gene. Repeated rows are kept; every consumer
    counts distinct reads or UMIs."""
    a = assign_reads(reads, sheet).where(F.col("status") == ASSIGNED)
    if first_lane_only:
        a = a.where(F.col("on_first_lane"))
    if mapped_only:
        a = a.where(F.col("gene_id").isNotNull())
    return a


def demultiplex(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """One row per distinct (run_id, read_id) on a listed lane, with its sample and status."""
    return (assign_reads(reads, sheet)
            .select(*READ_COLUMNS, "sample", "status")
            .dropDuplicates(["run_id", "read_id"]))


def demux_summary(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Reads per run, lane, status and sample, with each row's share of its lane.

    Reads on lanes the sheet does not list form one 'unlisted_lane' row per
    run and lane. Duplicates are removed by a (run, read) aggregation before
    counting; the per-lane share is a window over the small summary.
    """
    a = (assign_reads(reads, sheet, keep_unlisted=True)
         .select("run_id", "read_id", "lane", "status", "sample",
                 F.col("gene_id").isNotNull().alias("_mapped"))
         .dropDuplicates(["run_id", "read_id"]))
    g = (a.groupBy("run_id", "lane", "status", "sample")
          .agg(F.count(F.lit(1)).alias("reads"), F.count_if("_mapped").alias("mapped")))
    lane_total = F.sum("reads").over(Window.partitionBy("run_id", "lane"))
    return g.withColumn("share", F.col("reads") / lane_total)


def undetermined_indexes(reads: DataFrame, sheet: DataFrame, top: int = 10) -> DataFrame:
    """The `top` most frequent unmatched index values per run and lane.

    The rank filter becomes a partial top-k before the shuffle, so each map
    task ships at most `top` candidates per lane.
    """
    u = (assign_reads(reads, sheet).where(F.col("status") == UNDETERMINED)
         .select("run_id", "lane", "sample_index", "read_id")
         .dropDuplicates(["run_id", "read_id"])
         .groupBy("run_id", "lane", "sample_index").agg(F.count(F.lit(1)).alias("reads")))
    w = Window.partitionBy("run_id", "lane").orderBy(F.desc("reads"), "sample_index")
    return (u.withColumn("rank", F.row_number().over(w))
             .where(F.col("rank") <= top)
             .select("run_id", "lane", F.col("rank").cast("bigint"), "sample_index", "reads"))


def lane_balance(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Share of each sample's assigned reads per (trimmed) lane, with the
    number of the sample's sheet rows naming that lane."""
    a = (assigned_reads(reads, sheet)
         .select("run_id", "sample", trimmed("lane").alias("lane"), "read_id")
         .dropDuplicates(["run_id", "read_id"])
         .groupBy("run_id", "sample", "lane").agg(F.count(F.lit(1)).alias("reads")))
    rows = (sheet.where(F.col("sample").isNotNull() & F.col("lane").isNotNull())
                 .groupBy("run_id", "sample", trimmed("lane").alias("lane"))
                 .agg(F.count(F.lit(1)).alias("sheet_rows")))
    share = F.col("reads") / F.sum("reads").over(Window.partitionBy("run_id", "sample"))
    return (a.join(rows, ["run_id", "sample", "lane"], "left")
             .select("run_id", "sample", "lane", "reads", share.alias("share"),
                     F.coalesce("sheet_rows", F.lit(0)).alias("sheet_rows")))


def ignored_lane_reads(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per sample: assigned reads on all lanes versus those on its first lane,
    which is all the counting stage reads."""
    a = (assigned_reads(reads, sheet)
         .select("run_id", "sample", "read_id", "on_first_lane")
         .dropDuplicates(["run_id", "read_id"])
         .groupBy("run_id", "sample")
         .agg(F.count(F.lit(1)).alias("all_reads"),
              F.count_if("on_first_lane").alias("counted_reads")))
    firsts = first_lanes(sheet).select("run_id", "sample", "first_lane")
    return (a.join(firsts, ["run_id", "sample"], "left")
             .select("run_id", "sample", "first_lane", "all_reads", "counted_reads",
                     (1 - F.col("counted_reads") / F.col("all_reads")).alias("ignored_share")))


# Reference SQL (DuckDB dialect, over views named after the input tables).
# DEMUX_CTES is the shared prefix: usable sheet rows, index keys, each
# sample's first lane, distinct demultiplexed reads, the assigned ones and
# the count matrix.
DEMUX_CTES = """
usable AS (
  SELECT run_id, row_no, trim(lane) AS lane, sample, sample_index
  FROM sheet_rows WHERE lane IS NOT NULL AND sample IS NOT NULL),
listed AS (SELECT DISTINCT run_id, lane FROM usable),
idx AS (
  SELECT run_id, lane, sample_index, count(DISTINCT sample) AS n_samples, min(sample) AS sample
  FROM usable GROUP BY run_id, lane, sample_index),
first_lane AS (
  SELECT run_id, sample, lane AS first_lane FROM (
    SELECT run_id, sample, lane,
           row_number() OVER (PARTITION BY run_id, sample ORDER BY row_no) AS rn
    FROM usable) WHERE rn = 1),
demux AS (
  SELECT DISTINCT r.run_id, r.read_id, r.lane, r.sample_index, r.barcode, r.umi, r.gene_id,
         CASE WHEN i.n_samples = 1 THEN i.sample END AS sample,
         CASE WHEN i.n_samples IS NULL THEN 'undetermined'
              WHEN i.n_samples = 1 THEN 'assigned' ELSE 'conflict' END AS status
  FROM seq_reads r
  JOIN listed l ON l.run_id = r.run_id AND l.lane = trim(r.lane)
  LEFT JOIN idx i ON i.run_id = r.run_id AND i.lane = trim(r.lane)
                 AND i.sample_index = r.sample_index),
assigned AS (SELECT * FROM demux WHERE status = 'assigned'),
counts AS (
  SELECT run_id, sample, barcode, gene_id, count(DISTINCT umi) AS umi_count
  FROM assigned WHERE gene_id IS NOT NULL GROUP BY run_id, sample, barcode, gene_id)
"""

DEMULTIPLEX_SQL = "WITH " + DEMUX_CTES + """
SELECT run_id, read_id, lane, sample_index, barcode, umi, gene_id, sample, status FROM demux
"""

DEMUX_SUMMARY_SQL = "WITH " + DEMUX_CTES + """,
all_reads AS (
  SELECT DISTINCT r.run_id, r.read_id, r.lane, r.gene_id IS NOT NULL AS mapped,
         CASE WHEN l.lane IS NULL THEN 'unlisted_lane'
              WHEN i.n_samples IS NULL THEN 'undetermined'
              WHEN i.n_samples = 1 THEN 'assigned' ELSE 'conflict' END AS status,
         CASE WHEN i.n_samples = 1 THEN i.sample END AS sample
  FROM seq_reads r
  LEFT JOIN listed l ON l.run_id = r.run_id AND l.lane = trim(r.lane)
  LEFT JOIN idx i ON i.run_id = r.run_id AND i.lane = trim(r.lane)
                 AND i.sample_index = r.sample_index)
SELECT run_id, lane, status, sample, count(*) AS reads,
       count(*) FILTER (WHERE mapped) AS mapped,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, lane) AS share
FROM all_reads GROUP BY run_id, lane, status, sample
"""

UNDETERMINED_INDEXES_SQL = "WITH " + DEMUX_CTES + """
SELECT run_id, lane, rank, sample_index, reads FROM (
  SELECT run_id, lane, sample_index, count(DISTINCT read_id) AS reads,
         row_number() OVER (PARTITION BY run_id, lane
                            ORDER BY count(DISTINCT read_id) DESC, sample_index) AS rank
  FROM demux WHERE status = 'undetermined' GROUP BY run_id, lane, sample_index)
WHERE rank <= 10
"""

LANE_BALANCE_SQL = "WITH " + DEMUX_CTES + """,
a AS (SELECT run_id, sample, trim(lane) AS lane, count(DISTINCT read_id) AS reads
      FROM assigned GROUP BY run_id, sample, trim(lane)),
sr AS (SELECT run_id, sample, trim(lane) AS lane, count(*) AS n FROM sheet_rows
       WHERE sample IS NOT NULL AND lane IS NOT NULL GROUP BY run_id, sample, trim(lane))
SELECT a.run_id, a.sample, a.lane, a.reads,
       a.reads / sum(a.reads) OVER (PARTITION BY a.run_id, a.sample) AS share,
       coalesce(sr.n, 0) AS sheet_rows
FROM a LEFT JOIN sr ON sr.run_id = a.run_id AND sr.sample = a.sample AND sr.lane = a.lane
"""

IGNORED_LANE_READS_SQL = "WITH " + DEMUX_CTES + """,
x AS (
  SELECT a.run_id, a.sample, f.first_lane, count(DISTINCT a.read_id) AS all_reads,
         count(DISTINCT a.read_id) FILTER (WHERE trim(a.lane) = f.first_lane) AS counted_reads
  FROM assigned a JOIN first_lane f ON f.run_id = a.run_id AND f.sample = a.sample
  GROUP BY a.run_id, a.sample, f.first_lane)
SELECT run_id, sample, first_lane, all_reads, counted_reads,
       1 - counted_reads / all_reads AS ignored_share FROM x
"""
