"""Token counts that follow edits without encoding whole documents again.

Every document keeps a segment tree over its pre-token chunks. A leaf is a
chunk; every node holds the bytes and tokens below it. An edit descends by
byte count to the leaves it touches, encodes only those and as much context
as can change with them, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from molecula.llm.ranks import rank_encoder, rank_table

Edit = tuple[int, int, bytes]  # start in the current text, bytes removed, bytes inserted

# What masking replaces: e-mail addresses, IPv4 addresses, phone numbers.
MASKS = (
    (re.compile(rb"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), b"<EMAIL>"),
    (re.compile(rb"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])"), b"<IP>"),
    (re.compile(rb"\+?\d[\d ()-]{7,}\d"), b"<PHONE>"),
)


def masking_edits(text: bytes) -> list[Edit]:
    """Edits that mask personal data, from the end of the text to its start."""
    found = sorted((m.start(), m.end(), mask) for pattern, mask in MASKS for m in pattern.finditer(text))
    edits, reached = [], 0
    for start, end, mask in found:
        if start >= reached:
            edits.append((start, end - start, mask))
            reached = end
    return edits[::-1]


def _ends_in_white(text: bytes) -> bool:
    return text[-4:].decode(errors="ignore")[-1:].isspace()


class CountedText:
    """A text (UTF-8) whose token count is kept up to date under edits.

    starts, counts: where its chunks start, and their token counts.
    count: gives the token count of any text.
    """

    def __init__(self, text: bytes, starts: np.ndarray, counts: np.ndarray, count: Callable[[bytes], int]):
        self._count = count
        self.encoded = 0  # bytes encoded again because of edits
        self._text, self._starts = text, np.append(starts, len(text))
        self._changed: dict[int, bytes] = {}
        n = len(starts)
        self._width = 1 << max(0, n - 1).bit_length()
        self._sums = np.zeros((2 * self._width, 2), np.int64)  # bytes, tokens
        self._sums[self._width:self._width + n, 0] = np.diff(self._starts)
        self._sums[self._width:self._width + n, 1] = counts
        level = self._width // 2
        while level:
            below = self._sums[2 * level:4 * level]
            self._sums[level:2 * level] = below[::2] + below[1::2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self._sums[1, 1])

    @property
    def size(self) -> int:
        return int(self._sums[1, 0])

    @property
    def text(self) -> bytes:
        return b"".join(map(self._leaf, range(self._width)))

    def _leaf(self, leaf: int) -> bytes:
        if leaf in self._changed or leaf >= len(self._starts) - 1:
            return self._changed.get(leaf, b"")
        return self._text[self._starts[leaf]:self._starts[leaf + 1]]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the byte at `position`, and where it starts."""
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if (left := int(self._sums[node, 0])) <= position - start:
                start += left
                node += 1
        return node - self._width, start

    def _set(self, leaf: int, text: bytes, tokens: int) -> None:
        self._changed[leaf] = text
        node = leaf + self._width
        change = np.array([len(text), tokens]) - self._sums[node]
        while node:
            self._sums[node] += change
            node //= 2

    def edit(self, start: int, removed: int, inserted: bytes) -> None:
        """Replaces `removed` bytes from `start` on with `inserted`.

        Both ends must lie between characters; what lies beyond the text is
        moved to its end.
        """
        size = self.size
        start = min(max(start, 0), size)
        end = min(start + max(removed, 0), size)
        if not size:
            first, region, touched = 0, inserted, set()
        else:
            first, first_start = self._leaf_at(min(start, size - 1))
            last, last_start = self._leaf_at(max(end - 1, min(start, size - 1)))
            last_end = last_start + int(self._sums[last + self._width, 0])
            region = self._leaf(first)[:start - first_start] + inserted + self._leaf(last)[end - last_start:]
            touched = set(range(first, last + 1))
            # Chunks stay apart only where white space follows something else.
            while first_start and region[:1] not in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"):
                first, first_start = self._leaf_at(first_start - 1)
                region = self._leaf(first) + region
                touched.add(first)
            while last_end < size and (not region or _ends_in_white(region)):
                last, last_start = self._leaf_at(last_end)
                last_end = last_start + int(self._sums[last + self._width, 0])
                region += self._leaf(last)
                touched.add(last)
        self.encoded += len(region)
        for leaf in touched - {first}:
            if self._sums[leaf + self._width, 0]:
                self._set(leaf, b"", 0)
        self._set(first, region, self._count(region))


def recount_tokens(docs: DataFrame, ranks_path: str,
                   edits: Callable[[bytes], Iterable[Edit]] = masking_edits) -> DataFrame:
    """Token counts of every document before and after its edits.

    edits: gives a text's edits in the order they apply, each in byte
    positions of the text as the edits before it left it; by default they
    mask personal data.
    ranks_path: file of base64 tokens and ranks, readable on every executor.

    Returns one row per input row: doc_id, n_tokens, n_edits, n_tokens_edited,
    n_encoded_again (bytes encoded again). A null or empty text has no
    tokens. Rows do not depend on each other, so repeated rows are fine.
    """
    names = ["n_tokens", "n_edits", "n_tokens_edited", "n_encoded_again"]

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, count = rank_table(ranks_path), rank_encoder(ranks_path).count

        def row(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple:
            counted, n = CountedText(text, starts, counts, count), 0
            before = counted.tokens
            for n, edit in enumerate(edits(text), 1):
                counted.edit(*edit)
            return before, n, counted.tokens, counted.encoded

        for batch in batches:
            rows, at, parts = [], 0, []
            for i, data, starts, counts, _ in table.chunks(batch["text"]):
                if i != at:
                    rows.append(row(*_joined(parts)))
                    at, parts = i, []
                parts.append((data, starts, counts))
            if parts:
                rows.append(row(*_joined(parts)))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *names])

    docs = docs.select(docs["doc_id"].cast("long"), docs["text"])
    return docs.mapInArrow(recount, "doc_id long, " + ", ".join(f"{n} long" for n in names))


def _joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """A text's bytes, chunk starts and counts from its consecutive parts."""
    shift = np.cumsum([0, *(len(data) for data, _, _ in parts)])
    return (b"".join(data.tobytes() for data, _, _ in parts),
            np.concatenate([starts + s for (_, starts, _), s in zip(parts, shift)]),
            np.concatenate([counts for _, _, counts in parts]))
