"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so, mostly after sentences and
lines, so equal passages give equal chunks. Each chunk gets a short
identifier, which is verified against a long digest of its content, and a
document becomes the ordered list of its chunks' identifiers. Equal texts are
found by comparing these lists; the texts themselves are read once and never
move between executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molecula.llm.text import ascii_lower
from molecula.operators.reuse import materialize

# At least 256 characters up to the next line or sentence end, or 2,048 where
# none comes.
CHUNK = r"(?s).{256,2047}?(?:\n|[.!?] |\z)|.{1,2048}"


def chunk_recipe(text: Column) -> Column:
    """The chunks of `text` in order, each as (id, digest): a 64-bit hash and SHA-256."""
    return F.transform(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)),
                       lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))


def group_copies(docs: DataFrame) -> DataFrame:
    """Finds documents whose texts are equal once A to Z are lower-cased.

    A null text counts as empty, and empty texts are equal. Of each group the
    row with the largest doc_id stays; of rows that repeat it, one. A null
    doc_id loses to any other. The table is written to the session's work
    folder once, as recipes.

    Returns one row per input row: doc_id, keep_id (doc_id of the row that
    stays), group_size, kept, text_sha256 (of the lower-cased text, hex).
    """
    lowered = ascii_lower(F.coalesce("text", F.lit("")))
    recipes = materialize(
        docs.select(F.col("doc_id").cast("long"), lowered.alias("text"))
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"), chunk_recipe(F.col("text")).alias("chunks")))
    # A chunk identifier is verified if all chunks that share it have one digest.
    chunks = recipes.select(F.explode("chunks").alias("chunk")).select("chunk.*")
    # Written first, so that Spark knows how few there are and need not move all chunks to join them.
    shared = materialize(chunks.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
                         .where("low != high").select("id"))
    doubtful = (recipes.select("text_sha256", F.explode("chunks.id").alias("id"))
                .join(shared, "id", "left_semi").select("text_sha256").distinct().withColumn("doubtful", F.lit(True)))
    rows = (recipes.join(doubtful, "text_sha256", "left")
            .select("doc_id", "text_sha256", F.col("chunks.id").alias("recipe"),
                    F.when(F.col("doubtful"), F.col("chunks.digest")).alias("digests"))
            .groupBy("recipe", "digests", "text_sha256", "doc_id").agg(F.count("*").alias("n")))
    groups = rows.groupBy("recipe", "digests").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"))
    same = rows["recipe"].eqNullSafe(groups["recipe"]) & rows["digests"].eqNullSafe(groups["digests"])
    return (rows.join(groups, same)
            .select("doc_id", "keep_id", "group_size", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("i"),
                    "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("i") == 1)).alias("kept"), "text_sha256"))


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `group_copies` keeps, with all their columns."""
    kept = group_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256).alias("digest"))
    repeated = Window.partitionBy("id", "digest").orderBy("id")
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_text")), "left_semi")
            .withColumn("copy", F.row_number().over(repeated)).where("copy = 1").select("row.*"))
