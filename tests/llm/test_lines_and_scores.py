"""Line removal against plain Python, and the classifier on held-out documents."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from molecula.llm import line_dedup, queries, rule_ensemble
from tests.conftest import data_dir

WHITE = " \t\n\v\f\r"
LAST = (1 << 63) - 1


def key(line):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(WHITE))


def plain_lines(rows):
    holders = defaultdict(set)
    rows = [(i, LAST if i is None else i, (t or "").split("\n")) for i, t in rows]
    for _, doc, lines in rows:
        for line in lines:
            holders[key(line)].add(doc)
    out = []
    for i, doc, lines in rows:
        kept = [x for x in lines if len(key(x)) < 10 or doc == min(holders[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


def test_lines_of_small_rows(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES", 2)
    rows = [(3, "A shared line here\nown line number 3\nshort\n"), (1, " a SHARED line here\t\nshort\na shared line here"),
            (2, None), (2, ""), (None, "a shared line here\nonly for null"), (None, "only for null"), (7, "É shared line"),
            (8, "é shared line"), (9, "É shared line"), (9, "É shared line"), (3, "own line number 3")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, hash string")
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert sorted(((r[0], r[2], r[3], hashlib.sha256(r[1].encode()).hexdigest()) for r in got), key=repr) == plain_lines(rows)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lines_of_tables(spark, name):
    rows = [tuple(r) for r in spark.read.parquet(data_dir(name) + "/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, queries.repeated_lines(spark, data_dir(name)).collect()), key=repr)
    assert got == plain_lines(rows)


def test_perfect_hash_numbers_without_gaps():
    hashes = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    index = line_dedup.PerfectHash.of(hashes)
    assert sorted(index.number(hashes).tolist()) == list(range(5000))
    assert line_dedup.PerfectHash.of(hashes[:0]).number(hashes).max() == -1


def test_scores_agree_with_held_out_labels(spark):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").select("doc_id", "quality")
    rows = queries.scored_documents(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out").collect()
    right = np.mean([r["predicted"] == r["quality"] for r in rows])
    assert len(rows) > 1000 and right > 0.97, right


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 1), (2, "word " * 9, 1), (2, "word " * 9, 1)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    rows = rule_ensemble.score_quality(docs, labels).collect()
    assert [r["score"] for r in rows] == [0.5] * 4
    assert rule_ensemble.score_quality(docs.limit(0), labels.limit(0)).collect() == []


def test_rules_are_the_paths_of_the_trees():
    text = "  Tree 0 (weight 1.0):\n    If (feature 0 <= 5.0)\n     If (feature 1 > 2.0)\n      Predict: 0.0\n     Else (feature 1 <= 2.0)\n      Predict: 1.0\n    Else (feature 0 > 5.0)\n     Predict: 1.0\n"
    first, second = rule_ensemble.STATS[:2]
    assert [r.tests for r in rule_ensemble.tree_rules(text)] == [
        ((first, False, 5.0),), ((first, False, 5.0), (second, True, 2.0)), ((first, False, 5.0), (second, False, 2.0)),
        ((first, True, 5.0),)]
