"""Glob and anchored-pattern matching against Python's reference semantics."""

from __future__ import annotations

import fnmatch
import re

from pyspark.sql import functions as F

from molecula.functions.globs import matches_any_glob, matches_prefix

NAMES = ["a.csv", "a.log", "ba.csv", "tmp", "tmp2", "_log", ".hidden", "x.pickle", "a]b", "[x",
         "A1", "b-c", "web_summary.html", "possorted.bam", "ü.txt", "a\nb", "", "c?d", "AB"]
GLOBS = ["*.csv", "tmp*", "?", "[ab]*", "[!a]*", "*.pickle", "_*", ".*", "[a-c]-c", "[x", "a]b",
         "c[?]d", "[]]", "[!]]*", "*"]


def test_globs_match_like_fnmatch(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    for g in GLOBS:
        got = {r.name for r in df.where(matches_any_glob(F.col("name"), [g])).collect()}
        want = {n for n in NAMES if fnmatch.fnmatchcase(n, g)}
        assert got == want, g


def test_prefix_patterns_match_like_re_match(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    for p in ["[A-Za-z]", "web_", "a", "possorted", "_", r"\."]:
        got = {r.name for r in df.where(matches_prefix(F.col("name"), p)).collect()}
        want = {n for n in NAMES if re.match(p, n)}
        assert got == want, p
