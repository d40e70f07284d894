"""Byte-level BPE ids from rank files, by the tiktoken library."""

from __future__ import annotations

import base64
import functools

import numpy as np

from molecula.llm.chunks import ChunkTable

# Split pattern that belongs to the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WHITE = b" \t\n\r\x0b\x0c"


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class RankEncoder:
    """Encodes chunks with the library.

    ASCII chunks that start with white space and end with something else keep
    their boundaries when joined, so all of them are encoded in one call and
    told apart by the bytes their tokens stand for.
    """

    def __init__(self, path: str):
        import tiktoken

        ranks = load_ranks(path)
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self._bytes[i] = len(token)

    def count(self, text: bytes) -> int:
        return len(self._encoding.encode_ordinary(text.decode()))

    def __call__(self, chunks: list[bytes]) -> list[bytes]:
        safe = [c[0] in _WHITE and c[-1] not in _WHITE and c[-1] < 128 for c in chunks]
        joined = [c for c, s in zip(chunks, safe) if s]
        ids = np.array(self._encoding.encode_ordinary(b"".join(joined).decode()), "<u4")
        ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))
        cuts = [0, *(4 * (np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1)).tolist()]
        data = ids.tobytes()
        found = iter([data[a:b] for a, b in zip(cuts, cuts[1:])])
        return [next(found) if s else np.array(self._encoding.encode_ordinary(c.decode()), "<u4").tobytes()
                for c, s in zip(chunks, safe)]


@functools.cache
def rank_encoder(path: str) -> RankEncoder:
    return RankEncoder(path)


@functools.cache
def rank_table(path: str) -> ChunkTable:
    """The worker's table of chunks and their ids."""
    return ChunkTable(rank_encoder(path))
