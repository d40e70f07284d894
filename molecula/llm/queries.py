"""The operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molecula.llm import byte_bpe, exact_dedup, line_dedup, near_dedup, neighbours, packing, quality_rules, recount, repeated_text, rule_ensemble, secrets


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _ranks()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def recounted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts before and after personal data is masked."""
    return recount.recount_tokens(_table(spark, folder, "documents"), _ranks())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_dedup.group_copies(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of each strong kind, and all spans."""
    strong = lambda spans: F.filter(spans, lambda s: s["strong"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *map(count, secrets.STRONG), F.sha2(joined(strong("spans")), 256).alias("base_sha256"),
        joined("spans").alias("spans"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return byte_bpe.encode_documents(_table(spark, folder, "documents"), _ranks()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return rule_ensemble.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines after those that earlier documents have are dropped, as a digest."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.group_near_copies(_table(spark, folder, "documents"), width=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier, as a digest."""
    return repeated_text.remove_repeated_text(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
