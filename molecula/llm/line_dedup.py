"""Removing lines that many documents share, with minimal perfect hashing.

Lines found in several documents are split into shards by hash. Each shard
gets a minimal perfect hash function, which numbers its lines without gaps or
storing them, and arrays in that order: a fingerprint, the number of documents
and the document that keeps the line. Documents send the hashes of their lines
to the shards and get back which to drop; no table of lines is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from molecula.llm.text import ascii_lower
from molecula.operators.reuse import materialize

# Lines that the documents look up per shard, which also bounds its shared ones.
PROBES = 1 << 17
_LAST = (1 << 63) - 1


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    mixed = (hashes + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(8)


class PerfectHash:
    """Numbers n distinct 64-bit hashes 0 to n - 1 in about three bits each.

    Every level is a bit array of twice its hashes. A hash that alone falls on
    a position is settled there; the others go on to the next level. Numbers
    count the bits set before.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before, before = [], 0
        for bits in levels:
            self._before.append(before + np.cumsum(bits, dtype=np.int64) - bits)
            before += int(bits.sum())

    @classmethod
    def of(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            at = _mixed(hashes, len(levels)) % np.uint64(2 * len(hashes))
            alone = np.bincount(at.astype(np.int64), minlength=2 * len(hashes)) == 1
            levels.append(alone)
            hashes = hashes[~alone[at]]
        return cls(levels)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; -1 or any number for hashes it was not built of."""
        found = np.full(len(hashes), -1, np.int64)
        rest = np.arange(len(hashes))
        for level, (bits, before) in enumerate(zip(self.levels, self._before)):
            at = _mixed(hashes[rest], level) % np.uint64(len(bits))
            hit = bits[at]
            found[rest[hit]] = before[at[hit]]
            rest = rest[~hit]
        return found


SHARD_COLUMNS = ("shard int, salts int, sizes array<int>, bits array<binary>, "
                 "fingerprints binary, counts binary, owners binary")


def _index_shard(key: tuple, table: pa.Table) -> pa.Table:
    hashes = table["hash"].to_numpy().view(np.uint64)
    index = PerfectHash.of(hashes)
    order = np.argsort(index.number(hashes))
    counts = table["n"].to_numpy()
    return pa.table({
        "shard": pa.array([key[0].as_py()], pa.int32()),
        "salts": pa.array([1 + int(counts.sum()) // PROBES], pa.int32()),
        "sizes": pa.array([[len(b) for b in index.levels]], pa.list_(pa.int32())),
        "bits": pa.array([[np.packbits(b).tobytes() for b in index.levels]], pa.list_(pa.binary())),
        "fingerprints": pa.array([hashes[order].astype("<u8").tobytes()], pa.binary()),
        "counts": pa.array([counts[order].astype("<u4").tobytes()], pa.binary()),
        "owners": pa.array([table["owner"].to_numpy()[order].astype("<i8").tobytes()], pa.binary())})


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers the probes that follow each shard's arrays, one shard in memory at a time."""
    index = fingerprints = owners = None
    for batch in batches:
        loads = [*np.flatnonzero(batch["fingerprints"].is_valid().to_numpy(zero_copy_only=False)).tolist(), batch.num_rows]
        start = 0
        for at in loads:
            part = batch.slice(start, at - start)
            if part.num_rows:
                hashes, doc = part["hash"].to_numpy().view(np.uint64), part["doc"].to_numpy()
                number = index.number(hashes)
                known = number >= 0
                known[known] = fingerprints[number[known]] == hashes[known]
                known[known] = owners[number[known]] != doc[known]
                yield pa.record_batch({"doc": doc[known], "hash": hashes[known].view(np.int64)})
            if at < batch.num_rows:
                row = {c: batch[c][at].as_py() for c in ("sizes", "bits", "fingerprints", "owners")}
                index = PerfectHash([np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool)
                                     for n, b in zip(row["sizes"], row["bits"])])
                fingerprints, owners = np.frombuffer(row["fingerprints"], "<u8"), np.frombuffer(row["owners"], "<i8")
            start = at + 1


def line_hashes(text: Column, shortest: int) -> Column:
    """A 64-bit hash of every line's key, null where the key is shorter than `shortest`."""
    keys = F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")))
    return F.transform(keys, lambda k: F.when(F.length(k) >= shortest, F.xxhash64(k)))


def index_lines(hashed: DataFrame) -> DataFrame:
    """The arrays of all shards, over rows of doc (not null) and hashes (of its lines)."""
    lines = hashed.select("doc", F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null")
    shared = materialize(lines.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc").alias("owner"), F.max("doc").alias("last"))
                         .where("owner < last").drop("last"))
    shards = max(1, (hashed.agg(F.sum(F.size("hashes"))).first()[0] or 0) // PROBES)
    return materialize(shared.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))
                       .groupBy("shard").applyInArrow(_index_shard, SHARD_COLUMNS)
                       .withColumn("shards", F.lit(shards)))


@F.pandas_udf(ArrayType(IntegerType()))
def _places_left(hashes: pd.Series, drops: pd.Series) -> pd.Series:
    """Where in `hashes` (0: no key) no value of `drops` stands; null where nothing is dropped."""
    return pd.Series([None if own is None else np.flatnonzero((own == 0) | ~np.isin(own, gone)).astype(np.int32)
                      for own, gone in zip(hashes, drops)], dtype=object)


def drop_repeated_lines(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """Drops lines that an earlier document has already.

    A line's key is the line without white space at its ends, A to Z
    lower-cased. Keys of at least `shortest` characters that several documents
    hold stay only in the smallest doc_id among them, there as often as they
    occur. Rows with one doc_id count as one document; a null doc_id counts as
    the largest. A null or empty text is one empty line. Keys are told apart
    by 64-bit hashes.

    Returns one row per input row: doc_id, text (the remaining lines),
    n_lines (before), n_dropped.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"))
    hashed = materialize(docs.select("doc", line_hashes(F.col("text"), shortest).alias("hashes")))
    index = index_lines(hashed)
    shards = (index.agg(F.max("shards")).first()[0] or 1)
    probes = (hashed.select("doc", F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null")
              .withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))
              .join(index.select("shard", "salts"), "shard")
              .select("shard", F.pmod(F.xxhash64("doc"), "salts").cast("int").alias("salt"), "doc", "hash"))
    arrays = index.select("shard", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
                          "sizes", "bits", "fingerprints", "owners")
    drops = (probes.unionByName(arrays, allowMissingColumns=True)
             .repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("fingerprints").isNull())
             .mapInArrow(_answer, "doc long, hash long")
             .groupBy("doc").agg(F.collect_set("hash").alias("drops")))
    lines = F.split("text", "\n", -1)
    hashes = F.when(F.col("drops").isNotNull(), F.transform(line_hashes(F.col("text"), shortest), lambda h: F.coalesce(h, F.lit(0))))
    kept = F.get(F.transform(F.array(lines), lambda own: F.when(F.col("places").isNull(), own)
                             .otherwise(F.transform("places", lambda place: F.get(own, place)))), F.lit(0))
    return (docs.join(drops, "doc", "left").withColumn("places", _places_left(hashes, F.col("drops")))
            .select("doc_id", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))
            .select("doc_id", F.array_join("kept", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.size("kept")).alias("n_dropped")))
