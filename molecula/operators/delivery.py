"""Delivery requests: study checks, file selection, merging by precedence.

A request lists projects in order (`pos`); later projects win when two
offer the same destination. File listings are joined to request rows on the
project name (a shuffle or broadcast join chosen by size); merging groups by
(request, destination), whose groups hold at most one row per project of
the request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molecula.functions.text import default_deliverable_name, first_component, study_key, trimmed

READS_FOLDER = "fastq_files"


def study_keys(requests: DataFrame) -> DataFrame:
    """Each request row's study key (tokens 3–6) and default name (tokens 3–7)."""
    return requests.select("request_id", "pos", "project",
                           study_key("project").alias("study_key"),
                           default_deliverable_name("project").alias("default_name"))


def check_studies(requests: DataFrame) -> DataFrame:
    """Per request: the first project's study key, whether every project
    shares it, the default deliverable name (null when inconsistent) and the
    number of request rows."""
    k = study_keys(requests)
    g = (k.groupBy("request_id")
          .agg(F.min_by(F.struct("study_key", "default_name"), "pos").alias("_first"),
               (F.min("study_key") == F.max("study_key")).alias("consistent"),
               F.count(F.lit(1)).alias("projects")))
    return g.select("request_id", F.col("_first.study_key").alias("first_key"), "consistent",
                    F.when(F.col("consistent"), F.col("_first.default_name")).alias("default_name"),
                    "projects")


def latest_listing(files: DataFrame) -> DataFrame:
    """One row per (project, rel_path): the latest listing, then the larger size."""
    return (files.groupBy("project", "rel_path")
                 .agg(F.max_by("size_bytes", F.struct("modified_at", "size_bytes")).alias("size_bytes"),
                      F.max("modified_at").alias("modified_at")))


def destination(rel_path, include_reads) -> F.Column:
    """Where a project file lands in a deliverable, or null when it is not
    delivered: 'counts/X' → 'X'; 'fastqs/X' → 'fastq_files/X' with read
    files requested. Entries whose first component below those folders
    starts with '.' are left out, as a shell glob leaves them out."""
    top = first_component(rel_path)
    rest = F.regexp_extract(rel_path, r"^[^/]*/([\s\S]*)$", 1)
    visible = (rest != "") & ~first_component(rest).startswith(".")
    return (F.when(visible & (top == "counts"), rest)
             .when(visible & (top == "fastqs") & F.coalesce(include_reads, F.lit(False)),
                   F.concat(F.lit(READS_FOLDER + "/"), rest)))


def select_outputs(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Files each request row asks for, with their destination paths."""
    listing = latest_listing(files)
    req = requests.select("request_id", "pos", "project", "include_reads")
    return (req.join(listing, "project")
               .withColumn("destination", destination(F.col("rel_path"), F.col("include_reads")))
               .where(F.col("destination").isNotNull())
               .select("request_id", "pos", "project", "rel_path", "destination", "size_bytes"))


def merge_by_precedence(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Union semantics where the row with the highest values in `order` wins per key.

    Returns keys, `values` of the winner, and `candidates`, the number of
    rows that offered the key (so overwrites stay visible). Groups hold one
    row per competing source, so they are small.
    """
    g = (df.groupBy(*keys)
           .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_w"),
                F.count(F.lit(1)).alias("candidates")))
    return g.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values], "candidates")


def merge_outputs(selected: DataFrame) -> DataFrame:
    """Per (request, destination) the candidate with the highest pos wins;
    `candidates` counts offering rows and `overwritten` the losers."""
    merged = merge_by_precedence(selected, ["request_id", "destination"], ["pos", "rel_path"],
                                 ["pos", "project", "rel_path", "size_bytes"])
    return merged.withColumn("overwritten", F.col("candidates") - 1)


def deliverable_names(requests: DataFrame) -> DataFrame:
    """(request_id, name): the requested name trimmed, else the first project's default name."""
    g = (requests.groupBy("request_id")
                 .agg(F.min_by(F.struct("out_name", "project"), "pos").alias("_first")))
    return g.select("request_id", F.coalesce(trimmed(F.col("_first.out_name")),
                                             default_deliverable_name(F.col("_first.project"))).alias("name"))


def make_deliverable(requests: DataFrame, files: DataFrame) -> DataFrame:
    """The catalog of files each consistent request delivers: its projects'
    sample outputs merged by destination, later projects winning.
    `candidates` counts the projects offering a destination."""
    consistent = check_studies(requests).where("consistent").select("request_id")
    req = requests.join(consistent, "request_id", "left_semi")
    selected = select_outputs(req, files)
    g = (selected.groupBy("request_id", "destination")
                 .agg(F.max_by(F.struct("project", "rel_path", "size_bytes"), F.struct("pos", "rel_path")).alias("_w"),
                      F.count_distinct("project").alias("candidates")))
    return (g.join(deliverable_names(req), "request_id")
             .select("request_id", "name", "destination", "_w.project", "_w.rel_path",
                     "_w.size_bytes", "candidates"))


def deliverable_sizes(catalog: DataFrame) -> DataFrame:
    """Files, bytes and unknown sizes per request and delivered top folder."""
    return (catalog.groupBy("request_id", first_component("destination").alias("folder"))
                   .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
                        F.count_if(F.col("size_bytes").isNull()).alias("unknown_sizes")))


# Reference SQL (DuckDB dialect, over views named after the input tables).
STUDY_KEYS_SQL = """
SELECT request_id, pos, project,
       array_to_string(string_split(project, '_')[3:6], '_') AS study_key,
       array_to_string(string_split(project, '_')[3:7], '_') AS default_name
FROM delivery_requests
"""

CHECK_STUDIES_SQL = "WITH k AS (" + STUDY_KEYS_SQL + """),
f AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY pos) AS rn FROM k)
SELECT f.request_id, f.study_key AS first_key, a.n_keys = 1 AS consistent,
       CASE WHEN a.n_keys = 1 THEN f.default_name END AS default_name, a.projects
FROM f JOIN (SELECT request_id, count(DISTINCT study_key) AS n_keys, count(*) AS projects
             FROM k GROUP BY request_id) a ON a.request_id = f.request_id
WHERE f.rn = 1
"""

SELECTED_CTE = """
listing AS (
  SELECT project, rel_path, size_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY project, rel_path
                                 ORDER BY modified_at DESC, size_bytes DESC NULLS LAST) AS rn
    FROM project_files) WHERE rn = 1),
parts AS (
  SELECT *, split_part(rel_path, '/', 1) AS top,
         CASE WHEN position('/' IN rel_path) > 0
              THEN substr(rel_path, position('/' IN rel_path) + 1) ELSE '' END AS rest
  FROM listing),
selected AS (
  SELECT r.request_id, r.pos, r.project, p.rel_path,
         CASE WHEN p.top = 'counts' THEN p.rest ELSE 'fastq_files/' || p.rest END AS destination,
         p.size_bytes
  FROM delivery_requests r JOIN parts p ON p.project = r.project
  WHERE p.rest <> '' AND NOT starts_with(split_part(p.rest, '/', 1), '.')
    AND (p.top = 'counts' OR (p.top = 'fastqs' AND coalesce(r.include_reads, false))))
"""

SELECT_OUTPUTS_SQL = "WITH " + SELECTED_CTE + "SELECT * FROM selected"

MERGE_OUTPUTS_SQL = "WITH " + SELECTED_CTE + """
SELECT request_id, destination, pos, project, rel_path, size_bytes, candidates,
       candidates - 1 AS overwritten FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id, destination ORDER BY pos DESC, rel_path DESC) AS rn,
         count(*) OVER (PARTITION BY request_id, destination) AS candidates
  FROM selected) WHERE rn = 1
"""

MAKE_DELIVERABLE_CTE = SELECTED_CTE + """,
keys AS (SELECT *, array_to_string(string_split(project, '_')[3:6], '_') AS k,
                row_number() OVER (PARTITION BY request_id ORDER BY pos) AS rn
         FROM delivery_requests),
good AS (SELECT request_id FROM keys GROUP BY request_id HAVING count(DISTINCT k) = 1),
names AS (
  SELECT request_id,
         coalesce(trim(out_name), array_to_string(string_split(project, '_')[3:7], '_')) AS name
  FROM keys WHERE rn = 1),
catalog AS (
  SELECT w.request_id, n.name, w.destination, w.project, w.rel_path, w.size_bytes, w.candidates
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id, destination ORDER BY pos DESC, rel_path DESC) AS rn,
               count(DISTINCT project) OVER (PARTITION BY request_id, destination) AS candidates
        FROM selected WHERE request_id IN (SELECT request_id FROM good)) w
  JOIN names n ON n.request_id = w.request_id
  WHERE w.rn = 1)
"""

MAKE_DELIVERABLE_SQL = "WITH " + MAKE_DELIVERABLE_CTE + "SELECT * FROM catalog"

DELIVERABLE_SIZES_SQL = "WITH " + MAKE_DELIVERABLE_CTE + """
SELECT request_id, split_part(destination, '/', 1) AS folder, count(*) AS files,
       sum(size_bytes) AS bytes, count(*) FILTER (WHERE size_bytes IS NULL) AS unknown_sizes
FROM catalog GROUP BY request_id, split_part(destination, '/', 1)
"""
