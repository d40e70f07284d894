"""The conversation trie against a plain one of nested prefixes."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from molecula.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, member string"


def plain_trie(conversations):
    """Nodes and ends by collecting the members of every prefix."""
    members, ends = defaultdict(list), []
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = defaultdict(list)
    for path in members:
        for depth in range(len(path) + 1):
            below[path[:depth]].append(path)
    children = {path: sum(len(x) == len(path) + 1 for x in below[path]) for path in members}
    words = lambda path: len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
    nodes = [(min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path],
              sum(not children[x] for x in below[path]), sum((len(members[x]) - 1) * words(x) for x in below[path]))
             for path, own in members.items()]
    ends = [(min(members[tuple(turns)]), len(turns), conv_id) for conv_id, turns in conversations.items()]
    return sorted(nodes), sorted(ends)


def built(spark, rows, ids=None):
    table = spark.createDataFrame([(*row, 7, "x") for row in rows], TURNS)
    all_ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    nodes, ends = prefix_trie.build_trie(table, all_ids)
    return sorted(tuple(r) for r in nodes.collect()), sorted(tuple(r) for r in ends.collect())


def conversations_of(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv_id].append((role or "", text or ""))
    return turns


@pytest.mark.parametrize("shard_turns", [10, 300, 1_000_000])
def test_equals_plain_trie_however_it_is_cut(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(shard_turns)
    # Made-up chat turns: few different ones, so that many conversations share openings; a third are copies.
    talk = [("user", "hi there"), ("assistant", "hello\nwhat now"), ("user", ""), ("", "a  b c"), ("user", "é ß")]
    chats = {i: [talk[0]] * 4 if i % 3 == 0 else draw.choices(talk, k=draw.randint(1, 6)) for i in range(400)}
    chats[1000] = [talk[0]] * 3 + [talk[1]] * 500
    rows = [(i, k, *turn) for i, chat in chats.items() for k, turn in enumerate(chat)]
    assert built(spark, rows) == plain_trie(chats)


def test_odd_rows(spark):
    # Made-up chat turns with nulls, repeated rows and a conversation without turns.
    rows = [(5, None, "user", "first"), (5, 1, None, None), (5, 1, None, None), (6, 0, "user", "first"), (6, 3, "", ""),
            (7, -2, "use", "r:x"), (8, 0, "user", ":x")]
    assert built(spark, rows, [5, 6, 7, 8, 9]) == plain_trie(conversations_of(rows, [9]))
    assert built(spark, [*rows, (None, 0, "user", "nobody")]) == plain_trie(conversations_of(rows))


def test_no_conversations(spark):
    assert built(spark, []) == ([], [])
