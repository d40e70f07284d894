"""Encoding, packing and recounting against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from molecula.llm import chunks, packing, recount
from molecula.llm.byte_bpe import ByteBpe, encode_documents
from molecula.llm.ranks import PATTERN, RankEncoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string"

# Made-up texts with odd white space, marks, digits, scripts and long runs.
TEXTS = [
    "", None, " ", "\n\n  \n", "a", "It's here,  isn't it? We'll see... 12345 67", " lead", "trail  ",
    "tab\tand\r\nline end nbsp\x1c\x1dsep", "größer als Ärger — 東京都は日本の首都です", "😀😀 éé",
    "<|endoftext|> inside <|endoftext|>", "x" * 3000, "ab" * 700 + " " + "!?" * 300, " " * 500 + "end",
]


@pytest.fixture(scope="module")
def encoding():
    bpe = ByteBpe.from_file(RANKS)
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def _random_texts(n):
    rnd = random.Random(7)
    letters = ["the ", "ing", "Zq", "'s", " ", "  ", "\n", "\t", "é", "ß", "東", "1", "42", "-", "...", "\x85", "\x1f"]
    return ["".join(rnd.choices(letters, k=rnd.randrange(60))) for _ in range(n)]


def test_ids_equal_the_library_and_decode_to_the_text(encoding):
    bpe = ByteBpe.from_file(RANKS)
    for text in [t or "" for t in TEXTS] + _random_texts(1500):
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text), text
        assert bpe.decode(ids) == text.encode()


def test_long_texts_are_encoded_in_parts(encoding, monkeypatch):
    monkeypatch.setattr(chunks, "WINDOW", 10)
    texts = [t or "" for t in TEXTS] + _random_texts(200)
    found = list(ByteBpe.from_file(RANKS).table.ids(pa.array(texts)))
    assert [f.tolist() for f in found] == [encoding.encode_ordinary(t) for t in texts]


def test_a_full_memory_changes_nothing(encoding, monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED", 50)
    table = chunks.ChunkTable(RankEncoder(RANKS))
    for _ in range(3):
        texts = _random_texts(300)
        assert [f.tolist() for f in table.ids(pa.array(texts))] == [encoding.encode_ordinary(t) for t in texts]


def test_encode_documents_rows(spark, encoding):
    docs = spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(TEXTS)] + [(4, "a", "x")], SCHEMA)
    rows = encode_documents(docs, RANKS).collect()
    assert len(rows) == len(TEXTS) + 1
    want = sorted((t or "").encode() for t in [*TEXTS, "a"])
    assert sorted(bytes(r["decoded"]) for r in rows) == want
    assert encode_documents(docs.limit(0), RANKS).collect() == []


def test_pieces_cover_every_id_once_in_full_sequences(spark):
    texts = TEXTS + _random_texts(800) + ["word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, RANKS, capacity=128).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(range(len(texts)))
    for i, own in pieces.items():
        own.sort(key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own[:-1])]).tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    totals = []
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        totals.append(at)
    assert max(totals) <= 128 and sum(t < 128 for t in totals) <= 1


def test_assignment_goes_to_the_cheapest_sequence_with_room():
    placed = packing.assign(np.array([60, 50, 40, 30, 20]), 2, 100)
    whole = {p: s for p, start, n, s, _ in placed if start == 0}
    assert whole[0] != whole[1] and sum(n for _, _, n, _, _ in placed) == 200


def test_counts_after_random_edits_equal_a_full_count(encoding):
    rnd = random.Random(3)
    table, count = chunks.ChunkTable(RankEncoder(RANKS)), RankEncoder(RANKS).count
    for text in [t or "" for t in TEXTS[:12]] + _random_texts(150):
        (_, data, starts, counts, _), = table.chunks(pa.array([text]))
        counted, plain = recount.CountedText(data.tobytes(), starts, counts, count), text
        assert counted.tokens == len(encoding.encode_ordinary(plain))
        for _ in range(12):
            start, removed = min(rnd.randrange(len(plain) + 2), len(plain)), rnd.choice([0, 0, 1, 2, 9, 400])
            inserted = rnd.choice(["", " ", "x", "\n", "new words ", "  ", "é!"])
            counted.edit(len(plain[:start].encode()), len(plain[start:start + removed].encode()), inserted.encode())
            plain = plain[:start] + inserted + plain[start + removed:]
            assert counted.text.decode() == plain and counted.size == len(plain.encode())
            assert counted.tokens == len(encoding.encode_ordinary(plain))


def test_recount_encodes_only_near_the_edits(spark, encoding):
    # Personal data made up for the test.
    text = "some words " * 500 + "mail jo@example.org or call +44 20 7946 0000 now " + "more words " * 500
    docs = spark.createDataFrame([(1, text), (1, text), (None, None), (2, "")], "doc_id long, text string")
    rows = sorted(map(tuple, recount.recount_tokens(docs, RANKS).collect()), key=repr)
    masked = text.replace("jo@example.org", "<EMAIL>").replace("+44 20 7946 0000", "<PHONE>")
    want = (len(encoding.encode_ordinary(text)), 2, len(encoding.encode_ordinary(masked)))
    assert [r[1:4] for r in rows if r[0] == 1] == [want, want]
    assert all(r[4] < 60 for r in rows)
    assert [r[1:] for r in rows if r[0] != 1] == [(0, 0, 0, 0)] * 2


def test_crc_of_ids_is_that_of_the_little_endian_bytes(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = packing.pack_documents(docs, RANKS).withColumn("crc", F.crc32("ids")).first()
    assert row["crc"] == zlib.crc32(bytes(row["ids"]))
