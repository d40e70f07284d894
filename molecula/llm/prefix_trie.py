"""The trie of conversation prefixes: which openings conversations share.

A node stands for a distinct sequence of first turns; its members are the
conversations that start with it. Conversations are sorted by their turns and
dealt to shards by splitters, conversations from a sample. The members of a
node stand side by side in that order, so a node lies in several shards only if
it is an opening of a splitter. Those nodes, the skeleton, are known beforehand
and broadcast; each shard finishes all its other nodes alone and gives partial
sums for the skeleton's, which are then added up.

Turns are told apart by 128 bits of their SHA-256, so texts stay where they are.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molecula.operators.reuse import materialize

DIGEST = 16
SHARD_TURNS = 1_000_000
# Sampled conversations per shard, and the most bytes of splitters to broadcast.
SAMPLED = 8
SKELETON_BYTES = 64 << 20
WORD = r"[^\x20\x09-\x0D]+"

_NODE, _PARTIAL, _END = 0, 1, 2
_SHARD_ROWS = pa.schema([("kind", pa.int8()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                         ("skeleton", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                         ("saved_tokens", pa.int64()), ("words", pa.int64()), ("member", pa.int64())])
_SHARD_TYPES = "kind tinyint, " + ", ".join(f"{name} long" for name in _SHARD_ROWS.names[1:])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (the digests of its turns in a row) and words (per turn) of every conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.left(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), F.lit(2 * DIGEST)).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    ordered = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ordered = ids.join(ordered, "conv_id", "left")
    return ordered.select("conv_id", F.coalesce(F.unhex(F.array_join("turns.digest", "")), F.lit(b"")).alias("path"),
                          F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    most = min(len(a), len(b)) // DIGEST
    if a[:most * DIGEST] == b[:most * DIGEST]:
        return most
    low, high = 0, most - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle - 1)
    return low


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    """Conversations, as path and conv_id, that cut all into shards of about equally many turns."""
    n, turns = paths.agg(F.count("*"), F.sum(F.size("words") + 1)).first()
    cores = paths.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-(turns or 0) // SHARD_TURNS), min(cores, (turns or 0) // 10_000))
    if shards < 2:
        return []
    rows = paths.select("path", "conv_id").sample(min(1.0, SAMPLED * shards / n), seed=1).collect()
    rows = sorted((bytes(r.path), r.conv_id) for r in rows)
    weight, cuts = sum(len(path) // DIGEST + 1 for path, _ in rows) / shards, []
    so_far = 0
    for row in rows:
        so_far += len(row[0]) // DIGEST + 1
        if so_far > (len(cuts) + 1) * weight and len(cuts) < shards - 1:
            cuts.append(row)
    while sum(len(path) for path, _ in cuts) > SKELETON_BYTES:
        cuts = cuts[1::2]
    return cuts


def _skeleton(splitters: list[tuple[bytes, int]]) -> tuple[list[list[int]], list[int], list[int]]:
    """The trie of the splitters: each one's node numbers by depth, and every node's parent and depth.

    Parents have smaller numbers than their children; the root is node 0.
    """
    lines, parents, depths, before = [], [-1], [0], b""
    line = [0]
    for path, _ in splitters:
        line = line[:_shared(before, path) + 1]
        for depth in range(len(line), len(path) // DIGEST + 1):
            parents.append(line[-1])
            depths.append(depth)
            line.append(len(parents) - 1)
        lines.append(line)
        before = path
    return lines, parents, depths


class _Open:
    """A node whose members are still being read."""

    __slots__ = ("conv_id", "n", "children", "leaves", "saved", "words", "skeleton", "below", "ends")

    def __init__(self, words: int, skeleton: int | None):
        self.conv_id, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.words, self.skeleton, self.below, self.ends = words, skeleton, [], []

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n


def _finished(rows: list[tuple[bytes, int, list[int]]], low: tuple[bytes, list[int]], high: tuple[bytes, list[int]]) -> list[list]:
    """A shard's columns: its own nodes, partial sums of the skeleton's, and where conversations end.

    low, high: the paths of the splitters around it, with their node numbers (none: no nodes).
    """
    out, path, open_nodes = [], b"", []

    def close() -> None:
        node, depth = open_nodes.pop(), len(open_nodes)
        if node.skeleton is None:
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.words
        for child in node.below:
            out[child][3], out[child][4] = (node.conv_id, None) if node.skeleton is None else (None, node.skeleton)
        where = (node.conv_id, depth, None, None) if node.skeleton is None else (None, depth, None, node.skeleton)
        out.extend([_END, *where, None, None, None, None, None, member] for member in node.ends)
        if node.skeleton is None and open_nodes:
            above = open_nodes[-1]
            above.add(node.conv_id, node.n)
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            above.below.append(len(out))
        out.append([_NODE if node.skeleton is None else _PARTIAL, node.conv_id, depth, None, node.skeleton, node.n, node.children,
                    node.leaves, node.saved, node.words, None])

    for own, conv_id, words in sorted(rows, key=lambda row: row[:2]):
        keep = _shared(path, own) + 1 if open_nodes else 0
        while len(open_nodes) > keep:
            close()
        near = [(_shared(own, split), line) for split, line in (low, high) if line]
        for depth in range(len(open_nodes), len(own) // DIGEST + 1):
            numbers = [line[depth] for shared, line in near if shared >= depth]
            open_nodes.append(_Open(words[depth - 1] if depth else 0, numbers[0] if numbers else None))
        open_nodes[-1].add(conv_id, 1)
        open_nodes[-1].ends.append(conv_id)
        path = own
    while open_nodes:
        close()
    return out


def _whole_skeleton(partials: DataFrame, parents: list[int], depths: list[int]) -> list[tuple]:
    """The skeleton's finished nodes: shards' sums added up by Spark, then from the deepest node to the root."""
    sums = {r.skeleton: r for r in partials.groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("words").alias("words")).collect()}
    nodes = [_Open(sums[k].words, k) for k in range(len(parents))] if sums else []
    for k in reversed(range(len(nodes))):
        node, own = nodes[k], sums[k]
        if own.conv_id is not None:
            node.add(own.conv_id, own.n_convs)
        node.children += own.n_children
        node.leaves = (node.leaves + own.n_leaves) or 1
        node.saved += own.saved_tokens + (node.n - 1) * node.words
        if k:
            above = nodes[parents[k]]
            above.add(node.conv_id, node.n)
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
    return [(k, x.conv_id, depths[k], nodes[parents[k]].conv_id if k else None, x.n, x.children, x.leaves, x.saved)
            for k, x in enumerate(nodes)]


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' prefixes, and where each conversation ends in it.

    turns: conv_id (integer), turn, role, text; other columns are ignored.
    A conversation's turns follow `turn`, nulls first; equal ones stand in an
    order that their content fixes. A null role or text is an empty one. Rows
    without conv_id belong to no conversation. Repeated rows are turns of
    their own. conversations: conv_id of all conversations, to count those
    without turns too; by default those in `turns`.

    Returns nodes and ends. A node is named by conv_id, its smallest member,
    and depth, its number of turns: the root has depth 0 and no parent. It has
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes
    in its subtree, itself included) and saved_tokens (words that need not be
    read again if shared openings are read once, over its subtree). ends has
    conv_id and depth of a node and member, a conversation that ends there.
    Without conversations both are empty. A conversation takes 20 bytes per
    turn in one row, however long its texts are.
    """
    spark = turns.sparkSession
    paths = materialize(_paths(turns, conversations))
    splitters = _splitters(paths)
    lines, parents, depths = _skeleton(splitters)
    shared = spark.sparkContext.broadcast((splitters, lines))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, _ = shared.value
        for batch in batches:
            rows = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
            shards = pa.array([bisect.bisect_right(cuts, row) for row in rows], pa.int64())
            yield pa.record_batch([shards, *batch.columns], ["shard", *batch.schema.names])

    def finish(key: tuple, shard: pa.Table) -> pa.Table:
        cuts, numbers = shared.value
        k = key[0].as_py()
        low = (cuts[k - 1][0], numbers[k - 1]) if k else (b"", [])
        high = (cuts[k][0], numbers[k]) if k < len(cuts) else (b"", [])
        rows = _finished(list(zip(*(shard[c].to_pylist() for c in ("path", "conv_id", "words")))), low, high)
        return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows), _SHARD_ROWS)], schema=_SHARD_ROWS)

    found = materialize(paths.mapInArrow(deal, "shard long, conv_id long, path binary, words array<int>")
                        .groupBy("shard").applyInArrow(finish, _SHARD_TYPES))
    top = spark.createDataFrame(
        _whole_skeleton(found.where(F.col("kind") == _PARTIAL), parents, depths) if splitters else [],
        "skeleton long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    # The skeleton is as small as the splitters: at most SKELETON_BYTES / DIGEST nodes.
    names = F.broadcast(top.select("skeleton", F.col("conv_id").alias("named")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = (found.where(F.col("kind") == _NODE).join(names, "skeleton", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named")).select(columns).unionByName(top.select(columns)))
    ends = (found.where(F.col("kind") == _END).join(names, "skeleton", "left")
            .select(F.coalesce("conv_id", "named").alias("conv_id"), "depth", "member"))
    return nodes, ends
