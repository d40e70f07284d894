"""Repeated passages and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from molecula.llm import near_dedup, queries, repeated_text
from molecula.operators.components import components
from tests.conftest import data_dir

LAST = (1 << 63) - 1


def plain_removal(rows, length=100):
    """Every string of every text in order, remembered in a set."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: LAST if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = True
            seen.add(string)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if data else 0
        out.append((doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def removed(docs, **sizes):
    rows = repeated_text.remove_repeated_text(docs, **sizes).collect()
    return sorted(((r[0], r[2], r[3], r[4], hashlib.sha256(r[1]).hexdigest()) for r in rows), key=repr)


def test_repeated_text_of_small_rows(spark):
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randrange(2, 9))) for _ in range(60)]
    passages = [" ".join(rnd.choices(words, k=40)) for _ in range(5)]
    rows = [(1, None), (2, ""), (3, "x" * 350), (4, "x" * 99), (5, "ab" * 120), (None, passages[0])]
    for i in range(6, 90):
        text = " ".join(rnd.choices(words, k=30)).join(rnd.sample(passages, 2))
        at = rnd.randrange(len(text))
        rows.append((i, text[:at] + rnd.choice(["", "!", "new"]) + text[at:]))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int").repartition(5)
    assert removed(docs) == plain_removal(rows)
    assert removed(docs, contexts=3) == plain_removal(rows)
    assert removed(docs.limit(0)) == []


def test_passage_quoted_by_every_document(spark):
    rnd = random.Random(8)
    passage = "".join(rnd.choices("abcdefgh ", k=140))
    around = lambda: "".join(rnd.choices("ijklmnop ", k=rnd.randrange(0, 90)))
    # Some surroundings are shared for a few letters, so that strings across the passage's ends repeat too.
    rows = [(i, around() + rnd.choice(["", "x", "xyz" * 9]) + passage + rnd.choice(["", "q", "qrs" * 12]) + around()) for i in range(700)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = sorted(plain_removal(rows[:700]), key=repr)
    found = removed(docs, contexts=100)
    assert sorted(set(found), key=repr) == expected and len(found) == 705
    assert removed(docs) == found


def test_repeated_rows_are_one_document(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert [r[:4] for r in removed(docs)] == [(1, 490, 0, 0)] * 2 + [(2, 490, 490, 1)]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_repeated_text_of_tables(spark, name):
    rows = [tuple(r) for r in spark.read.parquet(data_dir(name) + "/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, queries.repeated_passages(spark, data_dir(name)).collect()), key=repr) == plain_removal(rows)


def test_suffixes_sort_like_byte_strings():
    rnd = np.random.default_rng(2)
    data = rnd.integers(97, 99, 400, np.uint8)
    data[200:300] = data[50:150]
    at, group = rnd.integers(0, 380, 300), np.sort(rnd.integers(0, 4, 300))
    suffixes = repeated_text.Suffixes(data, 20)
    order = suffixes.sort(at, group)
    string = lambda i: (group[i], bytes(data[at[i]:at[i] + 20]))
    assert order.tolist() == sorted(range(300), key=string)


def plain_groups(rows, width, least):
    sets, ids = [], []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
        ids.append(doc_id)
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= least * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in set(group)}
    return sorted(((i, len(s), smallest[g]) for i, s, g in zip(ids, sets, group)), key=repr)


def test_near_copies_of_small_rows(spark):
    rnd = random.Random(9)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one "), (905, "one two"), (None, "ONE two"), (906, "É a b"), (907, "é a b")]
    for i in range(60):
        words = [f"w{rnd.randrange(4000)}" for _ in range(rnd.choice([4, 5, 6, 7, 9, 20, 120]))]
        for k in range(3):
            own = list(words)
            for _ in range(rnd.randrange(3)):
                own.insert(rnd.randrange(len(own) + 1), f"new{rnd.randrange(99)}")
            rows.append((i * 10 + k, " ".join(own)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    for width in (2, 5):
        got = near_dedup.group_near_copies(docs, width).collect()
        assert sorted(((r[0], r[1], r[2]) for r in got), key=repr) == plain_groups(rows, width, 80)
        assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["component_id"]) for r in got)
    assert near_dedup.group_near_copies(docs.limit(0)).collect() == []


def test_near_copies_with_one_link_to_a_large_group(spark):
    first = [f"w{i}" for i in range(404)]
    changed = lambda places, name: " ".join(f"{name}{i}" if i in places else w for i, w in enumerate(first))
    texts = [" ".join(first), *(changed({6 + 5 * k}, f"copy{k}x") for k in range(78))]
    # Similar to the first text alone, by 0.802; these seeds give sketches that estimate 0.58 to 0.67.
    for seed in (1777, 1223, 2249, 1267, 1918):
        texts.append(changed({3, *(10 + 5 * p for p in random.Random(seed).sample(range(77), 8))}, f"far{seed}x"))
    rows = list(enumerate(texts))
    got = near_dedup.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r[0], r[1], r[2]) for r in got), key=repr) == plain_groups(rows, 5, 80)


@pytest.mark.parametrize("members", [2048, 300])
def test_large_group_of_near_copies(spark, monkeypatch, members):
    monkeypatch.setattr(near_dedup, "MEMBERS", members)
    rnd = random.Random(members)
    first, n = [f"w{i}" for i in range(120)], 2500
    # From nearly equal texts to such that are similar to a few others or to none.
    texts = [[f"new{rnd.randrange(10 ** 6)}" if rnd.random() < changed else w for w in first] for changed in (rnd.random() ** 2 * .25 for _ in range(n))]
    got = near_dedup.group_near_copies(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), 2).collect()
    sets, number = [set(zip(t, t[1:])) for t in texts], {}
    held = np.zeros((n, sum(map(len, sets))), np.float32)
    for i, own in enumerate(sets):
        held[i, [number.setdefault(s, len(number)) for s in own]] = 1
    shared, sizes = held[:, :len(number)] @ held[:, :len(number)].T, held.sum(axis=1)
    similar, group = 100 * shared >= 80 * (sizes[:, None] + sizes - shared), np.arange(n)
    while (new := np.where(similar, group, n).min(axis=1)).tolist() != group.tolist():
        group = new
    assert 100 < len(set(group.tolist())) < 1500
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group.tolist()))


def test_near_copies_of_tables(spark):
    rows = [tuple(r) for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text").collect()]
    got = queries.near_copies(spark, data_dir("sf0.01")).collect()
    assert sorted(((r[0], r[1], r[2]) for r in got), key=repr) == plain_groups(rows, 2, 80)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
