"""Near-duplicate documents by bottom-k sketches.

One hash function orders the word shingles of all documents, and a document's
sketch keeps its k smallest values. Documents that share retained values meet
in inverted lists; the sketch of their union estimates their similarity, and
exact Jaccard similarity on the full shingle sets confirms it. Documents that
share a list are compared inside tasks, a bounded number at a time, which give
back a link per document instead of pairs.

Lists are keyed by three values that follow each other in a sketch. Unrelated
documents that share a frequent phrase share one value, rarely three in a row,
while two documents with a similarity of 0.8 share about half of all triples.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molecula.llm.spans import SpanHasher, mixed, text_windows
from molecula.operators.components import components
from molecula.operators.reuse import discard, materialize

RETAINED = 48
# How many standard deviations below the limit an estimate may lie for a pair to be compared in full.
DEVIATIONS = 4
WINDOW = 1 << 21
# Most sets and shingles that are compared with each other in one go, and the size of the matrices for it.
MEMBERS = 2048
SHINGLES = 1 << 21
CELLS = 1 << 22
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _hasher() -> SpanHasher:
    return SpanHasher()


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct 63-bit shingle hashes of every text.

    Words are runs without ASCII white space, A to Z lower-cased. A text of
    fewer words than `width` is one shingle; one without words has none.
    """
    for _, data, edges in text_windows(column, WINDOW):
        data = _LOWER[data]
        word = (data != 32) & ((data < 9) | (data > 13))
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        inner = edges[(edges > 0) & (edges < len(data))]
        starts[inner] = word[inner]
        ends[inner - 1] = word[inner - 1]
        at = np.flatnonzero(starts)
        words = _hasher()(data, at, np.flatnonzero(ends) + 1)
        cuts = np.searchsorted(at, edges)
        for a, b in zip(cuts, cuts[1:]):
            own, n = words[a:b], min(width, b - a)
            if not n:
                yield own.view(np.int64)
                continue
            total = np.zeros(len(own) - n + 1, np.uint64)
            for k in range(n):
                total = total * _STEP + own[k:len(own) - n + 1 + k]
            yield np.unique(mixed(total + np.uint64(n)) >> np.uint64(1)).view(np.int64)


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, kept = [], [], []
            for values in shingle_sets(batch["text"], width):
                digest = hashlib.blake2b(values.tobytes(), digest_size=8).digest()
                nodes.append(int.from_bytes(digest, "little", signed=True) if len(values) else None)
                sizes.append(len(values))
                kept.append(values[:RETAINED])
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(kept, pa.list_(pa.int64()))], ["doc_id", "text_hash", "node", "n_shingles", "sketch"])
    return sketch


def _keys(sketch: Column, size: Column) -> Column:
    """Keys of the inverted lists: three retained values in a row, for tiny sets also two."""
    row = lambda n: F.when(F.size(sketch) >= n, F.transform(
        F.sequence(F.lit(0), F.size(sketch) - n), lambda i: F.xxhash64(*(F.get(sketch, i + k) for k in range(n)))))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.coalesce(row(3), none), F.when(size <= 5, F.coalesce(row(2), none)).otherwise(none)))


def _shared_lists(sets: DataFrame) -> DataFrame:
    """The inverted lists that hold several sets, as rows of key, node and n, the list's length."""
    lists = sets.select("node", F.explode(_keys(F.col("sketch"), F.col("n_shingles"))).alias("key"))
    return lists.join(lists.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")


def _buckets(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets that meet: leader, part and `sets`' columns, for every leader of a list all sets on its lists.

    One order of all sets gives every list its leader, so the lists of a group
    mostly have the same few leaders, and a set is in few buckets. Sets that
    share a list always share a bucket. A bucket of more than `MEMBERS` sets or
    `SHINGLES` shingles is dealt to parts, its leader to all of them.
    """
    leaders = lists.groupBy("key").agg(F.min_by("node", F.xxhash64("node")).alias("leader"))
    members = lists.join(leaders, "key").select("leader", "node").distinct().join(sets, "node")
    parts = members.groupBy("leader").agg(_parts().alias("parts"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("node"), "parts"))
    return members.join(parts, "leader").select(
        "leader", *sets.columns, "parts", F.explode(F.when(F.col("node") == F.col("leader"), every).otherwise(own)).alias("part"))


def _parts() -> Column:
    """How many parts a group of sets needs."""
    return F.greatest(F.ceil(F.count("*") / MEMBERS), F.ceil(F.sum("n_shingles") / SHINGLES))


def _left_over(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Of buckets in several parts, what their parts have not compared.

    Sets outside of a bucket's largest group meet all of its sets, part by part.
    """
    members = (buckets.where("parts > 1").drop("part").distinct().join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    largest = members.groupBy("leader", "component").agg(F.count("*").alias("n")).groupBy("leader").agg(F.max_by("component", "n").alias("largest"))
    members = members.join(largest, "leader").withColumn("rest", F.col("component") != F.col("largest"))
    columns = members.groupBy("leader").agg(_parts().alias("columns"))
    rows = members.where("rest").groupBy("leader").agg(_parts().alias("rows"))
    members = members.join(rows.join(columns, "leader"), "leader")
    cell = lambda row, column: F.transform(row, lambda r: F.transform(column, lambda c: r * F.col("columns") + c))
    all_ = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.array(F.pmod(F.xxhash64("node"), n))
    cells = F.concat(F.flatten(cell(all_("rows"), own("columns"))),
                     F.when(F.col("rest"), F.flatten(cell(own("rows"), all_("columns")))).otherwise(F.array().cast("array<bigint>")))
    return members.select("leader", "node", "source", F.explode(F.array_distinct(cells)).alias("part"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts > 1
    column, owner = (np.cumsum(several) - 1)[place[several[place]]], owner[several[place]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total, width = np.zeros((len(sets), len(sets))), max(256, CELLS // len(sets))
    for start in range(0, int(several.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), min(width, int(several.sum()) - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held @ held.T
    return total


def _may_be_similar(sets: list[np.ndarray], sizes: np.ndarray, least: float) -> np.ndarray:
    """Pairs whose union sketch estimates a similarity of `least`, or up to `DEVIATIONS` less.

    The union sketch of two sets reaches up to where the first of their own sketches ends.
    """
    sketches = [s[:RETAINED] for s in sets]
    ends = np.array([s[RETAINED - 1] if len(s) > RETAINED else np.iinfo(np.int64).max for s in sets])
    reached = np.array([np.searchsorted(s, ends, side="right") for s in sketches])
    shared = _overlaps(sketches)
    margin = DEVIATIONS * (least * (1 - least) / RETAINED) ** 0.5
    return ((shared >= (least - margin) * (reached + reached.T - shared))
            & (np.minimum.outer(sizes, sizes) >= least * np.maximum.outer(sizes, sizes)))


def linked_to(sets: list[np.ndarray], least: float) -> np.ndarray:
    """For each set, the first set that it reaches over links of a Jaccard similarity of `least`, in exact hundredths."""
    sizes, first = np.array([len(s) for s in sets]), np.arange(len(sets))
    near = _may_be_similar(sets, sizes, least)
    near[first, first] = False
    some = np.flatnonzero(near.any(axis=1))
    if not len(some):
        return first
    shared, own = _overlaps([sets[k] for k in some]), sizes[some]
    similar = near[np.ix_(some, some)] & (100 * shared >= round(100 * least) * (own[:, None] + own - shared))
    group = np.arange(len(some))
    while True:
        new = np.minimum(group, np.where(similar, group, len(some)).min(axis=1))
        new = new[new]
        if (new == group).all():
            first[some] = some[group]
            return first
        group = new


def _links(width: int, least: float):
    """Compares the sets of each bucket, whose texts follow each other, and links each to the first of its group."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, members, links = None, {}, []

        def compare() -> None:
            nodes, first = list(members), linked_to(list(members.values()), least) if len(members) > 1 else []
            links.extend((nodes[k], nodes[to]) for k, to in enumerate(first) if k != to)

        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                keys = zip(part["leader"].to_pylist(), part["part"].to_pylist())
                for key, node, values in zip(keys, part["node"].to_pylist(), shingle_sets(part["text"], width)):
                    if key != bucket:
                        compare()
                        bucket, members = key, {}
                    members[node] = values
            yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
            links = []
        compare()
        yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
    return link


def _linked(sets: DataFrame, docs: DataFrame, lists: DataFrame, width: int, least: float) -> DataFrame:
    """Components of similar sets: every two sets that share a list are compared, or known to be in one component."""
    def links(buckets: DataFrame) -> DataFrame:
        source = F.col("doc_id").eqNullSafe(F.col("source.doc_id")) & (F.col("text_hash") == F.col("source.text_hash"))
        return (docs.join(buckets.select("leader", "part", "node", "source"), source).select("leader", "part", "node", "text")
                .repartition("leader", "part").sortWithinPartitions("leader", "part")
                .mapInArrow(_links(width, least), "a long, b long"))

    buckets = materialize(_buckets(lists, sets))
    found = materialize(links(buckets))
    groups = components(found)
    rest = materialize(_left_over(buckets, groups))
    if not rest.isEmpty():
        groups = components(found.unionByName(links(rest)))
    discard(buckets, found, rest)
    return groups


def _grouped(docs: DataFrame, width: int, least: float) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    sketched = materialize(docs.mapInArrow(
        _sketches(width), "doc_id long, text_hash long, node long, n_shingles long, sketch array<long>"))
    sets = sketched.where("node is not null").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.min(F.struct("doc_id", "text_hash")).alias("source"))
    lists = materialize(_shared_lists(sets))
    used = materialize(sets.join(lists.select("node").distinct(), "node", "left_semi").select("node", "n_shingles", "source"))
    groups = _linked(used, docs, lists, width, least)
    discard(lists, used)
    rows = (sketched.drop("sketch").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return (rows.join(smallest, "component", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("smallest")))
            .select("doc_id", "text_hash", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def group_near_copies(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """Groups documents that are linked by near-equal texts.

    Two documents are linked if their sets of `width`-word shingles have a
    Jaccard similarity of at least `least`. Documents with equal sets are
    handled as one, so groups of copies make no pairs. A null or empty text,
    or one without words, is linked with nothing. Sets are told apart by
    64-bit hashes.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id reachable; null where no linked row has one), kept (doc_id is
    component_id, also where both are null).
    """
    return _grouped(docs, width, least).drop("text_hash")


def keep_one_of_near_copies(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """The rows of `docs` that `group_near_copies` keeps, with all their columns."""
    dropped = (_grouped(docs, width, least).where("not kept").distinct()
               .select(F.col("doc_id").alias("dropped"), F.col("text_hash").alias("dropped_text")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"))
    same = F.col("id").eqNullSafe(F.col("dropped")) & (F.col("text_hash") == F.col("dropped_text"))
    return rows.join(dropped, same, "left_anti").select("row.*")
