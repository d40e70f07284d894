"""Packing documents into training sequences of equal attention cost.

A document of n tokens costs a*n + b*n*n to attend to. Sequences that hold a
few long pieces cost more than sequences of many short ones, and a training
step waits for its most expensive sequence. Documents are therefore assigned
in descending order, each to the sequence of lowest cost that still has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from molecula.llm.ranks import rank_table

# Sequences filled at a time by one task.
WINDOW = 256
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def assign(lengths: np.ndarray, sequences: int, capacity: int,
           linear: float = 1.0, quadratic: float = 1 / 1024) -> list[tuple[int, int, int, int, int]]:
    """Deals pieces of at most `capacity` tokens to `sequences` sequences.

    Pieces go in descending order to the sequence of lowest cost with room
    for all of them. Those that fit nowhere whole are cut, again by lowest
    cost. Returns (piece, start in the piece, length, sequence, offset); what
    exceeds the room of all sequences is left out, from the ends of pieces.
    """
    room = np.full(sequences, capacity)
    cost = np.zeros(sequences)
    placed, late = [], []

    def put(piece: int, start: int, n: int, at: int) -> None:
        placed.append((piece, start, n, at, int(capacity - room[at])))
        room[at] -= n
        cost[at] += linear * n + quadratic * n * n

    for piece in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[piece])
        at = int(np.where(room >= n, cost, np.inf).argmin()) if sequences else 0
        if sequences and room[at] >= n:
            put(piece, 0, n, at)
        else:
            late.append(piece)
    for piece in late:
        start, n = 0, int(lengths[piece])
        while start < n and room.any():
            at = int(np.where(room > 0, cost, np.inf).argmin())
            part = int(min(room[at], n - start))
            put(piece, start, part, at)
            start += part
    return placed


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024, separator: int = 0,
                   linear: float = 1.0, quadratic: float = 1 / 1024) -> DataFrame:
    """Packs all documents into sequences of `capacity` tokens.

    ranks_path: file of base64 tokens and ranks, readable on every executor. The
    tokens of a document are its ids followed by `separator`, so a null or
    empty text has one token. Documents longer than a sequence fill whole
    sequences first; the rest is dealt by cost. Each task packs the documents
    it reads, WINDOW sequences at a time, and leaves at most one sequence
    partly filled, so nothing is shuffled and memory is bounded.

    Returns one row per piece: doc_id, start (tokens of its document before
    it), length, ids (binary: little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id (unique, not gapless), offset in the sequence.
    Repeated rows are packed once each. An empty table gives no rows.
    """
    end = np.array([separator], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rank_table(ranks_path)
        sequence = TaskContext.get().partitionId() << 36
        pool: list[tuple[int | None, int, int, bytes]] = []  # doc_id, doc_tokens, start, ids
        rows: list[tuple] = []
        tokens = 0

        def deal(n: int) -> None:
            """Fills `n` sequences from the pool."""
            nonlocal pool, tokens, sequence
            lengths = np.array([len(p[3]) // 4 for p in pool], np.int64)
            done = np.zeros(len(pool), np.int64)
            for piece, start, length, at, offset in assign(lengths, n, capacity, linear, quadratic):
                doc_id, doc_tokens, first, ids = pool[piece]
                rows.append((doc_id, first + start, length, ids[4 * start:4 * (start + length)], doc_tokens,
                             sequence + at, offset))
                done[piece] = start + length
            sequence += n
            pool = [(d, t, first + k, ids[4 * k:]) for (d, t, first, ids), k, m
                    in zip(pool, done.tolist(), lengths.tolist()) if k < m]
            tokens = sum(len(p[3]) for p in pool) // 4

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [x.split()[0] for x in PIECES.split(", ")]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), table.ids(batch["text"])):
                ids = ids.astype("<u4").tobytes() + end
                n = len(ids) // 4
                whole = n - n % capacity
                for start in range(0, whole, capacity):
                    rows.append((doc_id, start, capacity, ids[4 * start:4 * (start + capacity)], n, sequence, 0))
                    sequence += 1
                if whole < n:
                    pool.append((doc_id, n, whole, ids[4 * whole:]))
                    tokens += n - whole
                if tokens >= WINDOW * capacity:
                    deal(tokens // capacity)
                if len(rows) >= 4096:
                    yield taken()
        deal(tokens // capacity)
        deal(int(tokens > 0))
        if rows:
            yield taken()

    docs = docs.select(docs["doc_id"].cast("long"), docs["text"])
    return docs.mapInArrow(pack, PIECES)
