"""Bytes of many texts at once, and hashes of spans of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64)
_BASE = int(_rng.integers(1, 1 << 62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts and the last ends; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def text_windows(column: pa.Array, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in groups of about `window` bytes: first row, bytes, edges of the texts."""
    data, at = texts_of(column)
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + window, side="right")) - 1)
        yield row, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** n, modulo 2 ** 64."""
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class SpanHasher:
    """Polynomial hashes of any spans of bytes, from sums over prefixes."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        if len(self._up) <= len(data):
            n = 1 << len(data).bit_length()
            self._up, self._down = _powers(_BASE, n), _powers(_INVERSE, n)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self._up[:len(data)], out=sums[1:])
        return sums

    def between(self, prefixes: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Hashes of the spans from `at` to `to`; equal spans have equal hashes wherever they lie."""
        return mixed((prefixes[to] - prefixes[at]) * self._down[at])

    def __call__(self, data: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
        return self.between(self.prefixes(data), at, to)
