"""Publishing deliverables: every name once, whatever is published under it.

Requests are handled in the order they were made. The first valid request for a
name claims it in `<root>/_claims` before anything is written; later ones are
refused, also those of one batch. A request's rows then go to
`<root>/name=<name>/`, laid out by folder, and its end is noted in
`<root>/_done`. A request that was stopped in between still holds its name, and
the next run writes it again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molecula.functions.text import first_component
from molecula.operators.delivery import check_studies, deliverable_names, make_deliverable
from molecula.operators.matrix import MATRIX_CTES, sample_matrices
from molecula.operators.reuse import materialize
from molecula.operators.runs import RUN_KEYS_CTE
from molecula.plans.projects import project_winners
from molecula.sources.sinks import read_table, write_table

INCONSISTENT, BAD_NAME, NAME_TAKEN, PUBLISHED = "inconsistent", "bad_name", "name_taken", "published"


def decide_requests(requests: DataFrame, claims: DataFrame | None = None) -> DataFrame:
    """(request_id, name, outcome, taken_by): which requests may be published, and why others may not.

    The earliest request gets a name (ties: the smallest request_id), unless
    `claims` (request_id, name) gives it to an earlier one. A name must not be
    empty, '.' or '..', or hold a '/'. name is null for inconsistent requests,
    and taken_by the request that holds the name.
    """
    asked = requests.groupBy("request_id").agg(F.min("requested_at").alias("asked_at"))
    checked = (asked.join(check_studies(requests).select("request_id", "consistent"), "request_id")
               .join(deliverable_names(requests), "request_id"))
    name = F.coalesce("name", F.lit(""))
    refused = (F.when(~F.col("consistent"), INCONSISTENT)
               .when(name.isin("", ".", "..") | F.contains(name, F.lit("/")), BAD_NAME))
    checked = checked.withColumn("refused", refused)
    holders = (checked.where("refused is null").groupBy("name")
               .agg(F.min(F.struct("asked_at", "request_id"))["request_id"].alias("holder")))
    if claims is not None:
        held = claims.groupBy("name").agg(F.min("request_id").alias("held"))
        holders = holders.join(held, "name", "left").select("name", F.coalesce("held", "holder").alias("holder"))
    taken = F.col("refused").isNull() & (F.col("holder") != F.col("request_id"))
    return checked.join(holders, "name", "left").select(
        "request_id", F.when(F.col("consistent"), F.col("name")).alias("name"),
        F.coalesce("refused", F.when(taken, NAME_TAKEN), F.lit(PUBLISHED)).alias("outcome"), F.when(taken, F.col("holder")).alias("taken_by"))


def publish(spark: SparkSession, requests: DataFrame, rows: DataFrame, root: str, folder: F.Column) -> tuple[DataFrame, DataFrame]:
    """Publish `rows` (request_id, name, …) of new requests, by `folder`; returns (rows published, refusals).

    A request that was published before is refused like any other that asks
    for an existing name. Refusals are (request_id, reason).
    """
    claims, done = (read_table(spark, posixpath.join(root, part)) for part in ("_claims", "_done"))
    decided = materialize(decide_requests(requests, claims))
    granted = decided.where(F.col("outcome") == PUBLISHED).select("request_id", "name")
    finished = granted.limit(0) if done is None else granted.join(done, "request_id", "left_semi")
    granted = materialize(granted.join(finished, "request_id", "left_anti"))
    refused = materialize(decided.where(F.col("outcome") != PUBLISHED).select("request_id", F.col("outcome").alias("reason"))
                          .unionByName(finished.select("request_id", F.lit(NAME_TAKEN).alias("reason"))))
    granted.write.mode("append").parquet(posixpath.join(root, "_claims"))
    published = materialize(rows.join(granted.select("request_id"), "request_id", "left_semi"))
    write_table(published.withColumn("folder", folder), root, ["name", "folder"])
    granted.select("request_id").write.mode("append").parquet(posixpath.join(root, "_done"))
    refused.write.mode("append").parquet(posixpath.join(root, "_rejected"))
    return published, refused


def run_deliver_job(spark: SparkSession, requests: DataFrame, files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Publish the file catalogs of new requests by delivered folder; returns (catalog written, refusals)."""
    return publish(spark, requests, make_deliverable(requests, files), root, first_component("destination"))


def publish_outcomes(requests: DataFrame, files: DataFrame) -> DataFrame:
    """(request_id, name, outcome, taken_by, files, bytes) of all requests, where no name is taken beforehand."""
    sizes = make_deliverable(requests, files).groupBy("request_id").agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    value = lambda c: F.when(F.col("outcome") == PUBLISHED, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c)
    return decide_requests(requests).join(sizes, "request_id", "left").select(
        "request_id", "name", "outcome", "taken_by", value("files"), value("bytes"))


def deliver_matrices(requests: DataFrame, runs: DataFrame, sheet: DataFrame, reads: DataFrame) -> DataFrame:
    """The gene-by-cell counts of each consistent request's samples, over all its projects.

    A project's counts are those of its latest run. Where several projects of
    a request have counts for a sample, the last one in the request supplies
    all of them; counts of two projects are never mixed.
    """
    consistent = check_studies(requests).where("consistent").select("request_id")
    asked = (requests.join(consistent, "request_id", "left_semi").groupBy("request_id", "project").agg(F.max("pos").alias("pos"))
             .join(project_winners(runs).select("project", "run_id"), "project"))
    needed = materialize(asked)
    run_ids = needed.select("run_id").distinct()
    counts = materialize(sample_matrices(reads.join(run_ids, "run_id", "left_semi"), sheet.join(run_ids, "run_id", "left_semi")))
    supplied = (needed.join(counts.select("run_id", "sample").distinct(), "run_id").groupBy("request_id", "sample")
                .agg(F.max_by(F.struct("project", "run_id"), "pos").alias("from")).select("request_id", "sample", "from.*"))
    return (counts.join(supplied, ["run_id", "sample"]).join(deliverable_names(requests), "request_id")
            .select("request_id", "name", "sample", "project", "run_id", "barcode", "gene_id", "umi_count"))


def run_deliver_matrices_job(spark: SparkSession, requests: DataFrame, runs: DataFrame, sheet: DataFrame, reads: DataFrame,
                             root: str) -> DataFrame:
    """Publish the counts of new requests by sample, and return those of all consistent requests."""
    counts = materialize(deliver_matrices(requests, runs, sheet, reads))
    publish(spark, requests, counts, root, F.col("sample"))
    return counts


# Reference SQL (DuckDB dialect, over views named after the input tables).
DELIVER_MATRICES_SQL = "WITH " + RUN_KEYS_CTE + "," + MATRIX_CTES + """,
asked AS (SELECT *, array_to_string(string_split(project, '_')[3:6], '_') AS study,
                 row_number() OVER (PARTITION BY request_id ORDER BY pos) AS first
          FROM delivery_requests),
latest AS (SELECT k.project, k.run_id, row_number() OVER (PARTITION BY k.project ORDER BY r.submitted_at DESC, k.run_id DESC) AS rn
           FROM run_keys k JOIN seq_runs r ON r.run_id = k.run_id),
offers AS (
  SELECT a.request_id, c.sample, a.project, l.run_id, row_number() OVER (PARTITION BY a.request_id, c.sample ORDER BY a.pos DESC) AS rn
  FROM asked a JOIN latest l ON l.project = a.project AND l.rn = 1
  JOIN (SELECT DISTINCT run_id, sample FROM sample_counts) c ON c.run_id = l.run_id
  WHERE a.request_id IN (SELECT request_id FROM asked GROUP BY request_id HAVING count(DISTINCT study) = 1))
SELECT o.request_id, coalesce(trim(a.out_name), array_to_string(string_split(a.project, '_')[3:7], '_')) AS name,
       o.sample, o.project, o.run_id, c.barcode, c.gene_id, c.umi_count
FROM offers o JOIN asked a ON a.request_id = o.request_id AND a.first = 1
JOIN sample_counts c ON c.run_id = o.run_id AND c.sample = o.sample WHERE o.rn = 1
"""
