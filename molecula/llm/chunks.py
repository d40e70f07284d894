"""Token ids of many texts, encoding each distinct chunk once.

Byte-level BPE first splits a text into pre-tokens. Whatever the text around
it, a split always falls between a character that is not white space and
white space that follows it. A chunk is what lies between two such places,
so chunks can be encoded on their own, and the ids of a text are those of its
chunks in order. Texts are taken as one array of UTF-8 bytes; chunks are
found, hashed and looked up with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from molecula.llm.spans import SpanHasher, texts_of

# Bytes of text looked up at a time.
WINDOW = 1 << 21
# Distinct chunks remembered by a Python worker.
REMEMBERED = 2_000_000

def starts(data: np.ndarray) -> np.ndarray:
    """Where chunks start in `data`, UTF-8 bytes of one text; 0 is not listed.

    Only ASCII white space starts a chunk, and none starts after a character
    that is, or by its first bytes may be, other Unicode white space.
    """
    white = (data == 32) | ((data >= 9) & (data <= 13))
    found = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    last, second, third = (data[np.maximum(found - k, 0)] for k in (1, 2, 3))
    other = (last >= 0x80) & (((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
                              | ((third >= 0xE1) & (third <= 0xE3)
                                 & ((second == 0x80) | (second == 0x81) | (second == 0x9A))))
    return found[~other]


class ChunkTable:
    """Encodes texts with a memory of chunks.

    `encode` turns chunks into ids, little-endian unsigned 32-bit integers.
    The memory is emptied when full, so it does not grow with the corpus.
    Chunks are told apart by 64-bit hashes.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self._encode = encode
        self._hash = SpanHasher()
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # sorted
        self._slots = np.zeros(0, np.int32)
        self._first = np.zeros(1, np.int64)  # of each slot's ids
        self._ids = np.zeros(0, np.uint32)

    def _look_up(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks that start at `at` and cover `data`, and each chunk's number of ids."""
        to = np.append(at[1:], len(data))
        distinct, one, which = np.unique(self._hash(data, at, to), return_index=True, return_inverse=True)
        place = np.searchsorted(self._hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self._hashes)
        known[inside] = self._hashes[place[inside]] == distinct[inside]
        if not known.all():
            if len(self._hashes) + len(distinct) > REMEMBERED:
                self._forget()
                place, known = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool)
            new = ~known
            raw = data.tobytes()
            found = self._encode([raw[a:b] for a, b in zip(at[one[new]].tolist(), to[one[new]].tolist())])
            slots = np.arange(len(found), dtype=np.int32) + (len(self._first) - 1)
            self._hashes = np.insert(self._hashes, place[new], distinct[new])
            self._slots = np.insert(self._slots, place[new], slots)
            lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
            self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(lengths)])
            self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(found), "<u4")])
            place = np.searchsorted(self._hashes, distinct)
        slot = self._slots[place][which]
        first = self._first[slot]
        counts = self._first[slot + 1] - first
        ends = np.cumsum(counts)
        gather = np.repeat(first - (ends - counts), counts)
        gather += np.arange(len(gather))
        return self._ids[gather], counts

    def chunks(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(row, bytes, chunk starts, ids per chunk, ids) of every text, in order.

        A text longer than WINDOW comes in several parts.
        """
        data, at = texts_of(column)
        row, rows = 0, len(at) - 1
        while row < rows:
            if at[row + 1] - at[row] > WINDOW:
                text = data[at[row]:at[row + 1]]
                own = np.append(np.insert(starts(text), 0, 0), len(text))
                k = 0
                while k < len(own) - 1:
                    end = max(k + 1, int(np.searchsorted(own, own[k] + WINDOW, side="right")) - 1)
                    part = text[own[k]:own[end]]
                    ids, counts = self._look_up(part, own[k:end] - own[k])
                    yield row, part, own[k:end] - own[k], counts, ids
                    k = end
                row += 1
                continue
            end = max(row + 1, int(np.searchsorted(at, at[row] + WINDOW, side="right")) - 1)
            part, edges = data[at[row]:at[end]], at[row:end + 1] - at[row]
            own = np.union1d(starts(part), edges[:-1][np.diff(edges) > 0]) if len(part) else np.zeros(0, np.int64)
            ids, counts = self._look_up(part, own) if len(own) else (np.zeros(0, np.uint32), own)
            cuts = np.searchsorted(own, edges)
            ends = np.concatenate([[0], np.cumsum(counts)])
            for k in range(end - row):
                a, b = cuts[k], cuts[k + 1]
                yield row + k, part[edges[k]:edges[k + 1]], own[a:b] - edges[k], counts[a:b], ids[ends[a]:ends[b]]
            row = end

    def ids(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, in order."""
        row, parts = 0, []
        for at, _, _, _, ids in self.chunks(column):
            if at != row:
                yield parts[0] if len(parts) == 1 else np.concatenate(parts)
                row, parts = at, []
            parts.append(ids)
        if parts:
            yield parts[0] if len(parts) == 1 else np.concatenate(parts)
