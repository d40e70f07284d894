"""Skew-safe order statistics against brute force, with one hot group."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from molecula.operators.ranking import exact_median, positions_within


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        group = "hot" if i % 10 else f"g{i % 7}"
        rows.append((group, rnd.randint(0, 40), f"b{i:05d}"))
    return rows


def test_positions_match_row_number_when_a_group_spans_partitions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, umis long, barcode string")
    got = positions_within(df, ["grp"], [F.desc("umis"), F.asc("barcode")], "rank", partitions=16)
    assert got.rdd.getNumPartitions() >= 1
    result = {(r.grp, r.barcode): r.rank for r in got.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(members, start=1):
            want[(g, r[2])] = pos
    assert result == want


def test_exact_median_matches_statistics_median(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "grp string, umis long, barcode string")
    got = {r.grp: r.median for r in exact_median(df, ["grp"], "umis").collect()}
    for g in {r[0] for r in rows}:
        assert got[g] == statistics.median([r[1] for r in rows if r[0] == g])
    even = spark.createDataFrame([("x", 1), ("x", 4)], "grp string, umis long")
    assert exact_median(even, ["grp"], "umis").collect()[0].median == 2.5
