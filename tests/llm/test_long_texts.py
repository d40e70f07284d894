"""Texts of very many spaces, lines or secrets take time in proportion to their length."""

from __future__ import annotations

import time

from molecula.llm import line_dedup, quality_rules, secrets


def seconds(action):
    start = time.perf_counter()
    action()
    return time.perf_counter() - start


def test_spaces_inside_a_text(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    counted = docs.select(quality_rules.text_stats(docs.text).alias("s")).select("s.*")
    assert seconds(lambda: counted.collect()) < 20
    assert counted.first()["n_words"] == 2


def test_lines_that_other_documents_have(spark):
    text = "\n".join(f"this is line {k}" for k in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, text + "\nand one more line"), (3, "short\n" * 3)], "doc_id long, text string")
    found = []
    assert seconds(lambda: found.extend(line_dedup.drop_repeated_lines(docs).collect())) < 30
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in found} == {1: (100_000, 0), 2: (100_001, 100_000), 3: (4, 0)}
    assert [r.text for r in found if r.doc_id == 2] == ["and one more line"]


def test_many_secrets_in_a_text(spark):
    # Made-up credentials between letters of one to four bytes.
    text = "é😀x " + " ".join(f"password=abcdefghijkl{k} ü" for k in range(40_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = []
    assert seconds(lambda: found.extend(secrets.mask_secrets(docs, mask="#").collect())) < 60
    assert found[0].text == "é😀x " + " ".join(["# ü"] * 40_000)
