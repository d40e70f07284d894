"""Byte-level BPE encoding and decoding.

A pre-token starts as its single bytes. The pair of neighbours with the
lowest rank, leftmost among equals, is merged until no pair has a rank. A
segment tree over the byte positions holds at each node the lowest
(rank, position) below it, so a merge reads the root and updates three leaves
and their ancestors: the merged symbol, its dead right half and its live left
neighbour. The trees of many pre-tokens are rows of one array, and every step
merges one pair in each of them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from molecula.llm.chunks import ChunkTable
from molecula.llm.ranks import load_ranks

# White space as the split pattern sees it (Unicode White_Space).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# The pre-token split pattern, with white space written out.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^S\p{L}\p{N}]+|[S]+(?![^S])|[S]+".replace("S", SPACE))

_NONE = np.int64(1) << 62
# Cells of the segment trees merged at a time.
_CELLS = 1 << 21
# Merged pre-tokens remembered by a Python worker, and the longest of them.
_REMEMBERED, _LONGEST = 600_000, 64


class ByteBpe:
    """A vocabulary of byte strings with ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, i in ranks.items():
            self.tokens[i] = token
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {ranks[t[:k]] * self.size + ranks[t[k:]]: i
                 for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self._pairs = np.array(sorted(pairs) + [_NONE], np.int64)
        self._merged = np.array([pairs[k] for k in sorted(pairs)] + [0], np.int64)
        self._words: dict[bytes, bytes] = {}
        self.table = ChunkTable(self._chunks)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        return cls(load_ranks(path))

    def encode(self, text: str) -> bytes:
        """The ids of `text` as little-endian unsigned 32-bit integers."""
        return next(self.table.ids(pa.array([text]))).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _chunks(self, chunks: list[bytes]) -> list[bytes]:
        split = [[w.encode() for w in SPLIT.findall(c.decode())] for c in chunks]
        if len(self._words) > _REMEMBERED:
            self._words.clear()
        known = {}
        merge = []
        for word in {w for words in split for w in words}:
            if (rank := self.ranks.get(word)) is not None:
                known[word] = rank.to_bytes(4, "little")
            elif (ids := self._words.get(word)) is not None:
                known[word] = ids
            else:
                merge.append(word)
        merge.sort(key=len)
        start = 0
        while start < len(merge):
            width, end = 2, start + 1
            while width < len(merge[start]):
                width *= 2
            while end < len(merge) and len(merge[end]) <= width and (end - start) * width < _CELLS:
                end += 1
            new = dict(zip(merge[start:end], self._merge(merge[start:end], width)))
            known.update(new)
            if width <= _LONGEST:
                self._words.update(new)
            start = end
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values rank * width + position; _NONE where a pair has no rank."""
        key = np.where(right >= 0, left * self.size + right, -1)
        found = np.searchsorted(self._pairs, key)
        return np.where(self._pairs[found] == key, self._merged[found] * width + at, _NONE)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        cells = np.arange(width)
        live = cells < lengths[:, None]
        symbols = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        symbols[:, :-1][live] = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        after = np.minimum(np.tile(cells + 1, (n, 1)), lengths[:, None])
        after[after == lengths[:, None]] = width
        before = np.tile(cells - 1, (n, 1))
        before = np.concatenate([before, np.full((n, 1), -1)], axis=1)
        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:] = np.where(live, self._leaf(symbols[:, :-1], symbols[:, 1:], cells, width), _NONE)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2

        def update(row: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = at + width
            tree[row, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            merged, left = np.divmod(tree[row, 1], width)
            right = after[row, left]
            beyond = after[row, right]
            symbols[row, left] = merged
            symbols[row, right] = -1
            after[row, left] = beyond
            before[row, beyond] = left
            update(row, right, _NONE)
            update(row, left, self._leaf(merged, symbols[row, beyond], left, width))
            first = before[row, left]
            some = first >= 0
            if some.any():
                r, f = row[some], first[some]
                update(r, f, self._leaf(symbols[r, f], merged[some], f, width))
            row = row[tree[row, 1] < _NONE]
        kept = symbols[:, :-1]
        ids = kept[kept >= 0].astype("<u4").tobytes()
        ends = 4 * np.cumsum((kept >= 0).sum(axis=1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


@functools.cache
def _vocabulary(path: str) -> ByteBpe:
    return ByteBpe.from_file(path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to.

    ranks_path: file of base64 tokens and ranks, readable on every executor.
    Returns one row per input row: doc_id, ids (binary: little-endian unsigned
    32-bit integers), decoded (binary). A null or empty text has no ids.
    Repeated rows each get their own row; no row depends on another.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(ranks_path)
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                ids = [i.astype("<u4").tobytes() for i in bpe.table.ids(part["text"])]
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary()),
                                       "decoded": pa.array(map(bpe.decode, ids), pa.binary())})

    docs = docs.select(docs["doc_id"].cast("long"), docs["text"])
    return docs.mapInArrow(encode, "doc_id long, ids binary, decoded binary")
