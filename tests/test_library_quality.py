"""Spots of repeated reads against a comparison of all pairs of copies."""

import math
import random
import re
from collections import defaultdict

import pytest

from molecula.operators import library_quality
from molecula.operators.demux import assigned_reads
from molecula.operators.library_quality import optical_duplicates
from molecula.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir

READS = "run_id long, read_id string, lane string, sample_index string, barcode string, umi string, gene_id string"
SHEET = "run_id long, row_no long, lane string, sample string, sample_index string"


def _place(read_id: str):
    parts = read_id.split(":")
    if len(parts) == 7 and all(re.fullmatch("[0-9]{1,9}", p) for p in parts[5:]):
        return parts[3], parts[4], int(parts[5]), int(parts[6])
    return None


def _spots(reads: list[str]) -> int:
    places = [_place(r) for r in reads]
    left, spots = set(range(len(places))), 0
    while left:
        spots += 1
        reached = [left.pop()]
        while reached:
            a = places[reached.pop()]
            near = {i for i in left if a and (b := places[i]) and a[:2] == b[:2] and abs(a[2] - b[2]) <= 2500 and abs(a[3] - b[3]) <= 2500}
            left -= near
            reached += near
    return spots


def _size(spots: int, molecules: int) -> float | None:
    if spots == molecules:
        return None
    low, high = 1e-9, 1e15
    for _ in range(300):
        middle = math.sqrt(low * high)
        low, high = (middle, high) if -middle * math.expm1(-spots / middle) < molecules else (low, middle)
    return low


def _by_pairs(assigned) -> list[tuple]:
    molecules = defaultdict(set)
    for r in assigned.where("gene_id is not null").collect():
        molecules[r.run_id, r.sample, r.barcode, r.umi, r.gene_id].add(r.read_id)
    samples = defaultdict(lambda: [0, 0, 0])
    for key, reads in molecules.items():
        for i, n in enumerate((len(reads), _spots(sorted(reads)), 1)):
            samples[key[:2]][i] += n
    return [(*key, *n, (n[0] - n[1]) / n[0], _size(n[1], n[2])) for key, n in samples.items()]


def _check(reads, sheet):
    found = optical_duplicates(reads, sheet).collect()
    expected = _by_pairs(assigned_reads(reads, sheet))
    assert_same_rows([r[:6] for r in found], [r[:6] for r in expected])
    sizes = {tuple(r[:2]): r[6] for r in expected}
    for r in found:
        assert r.library_size == (sizes[r.run_id, r.sample] and pytest.approx(sizes[r.run_id, r.sample], rel=1e-6))
    return found


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_spots_equal_comparison_of_all_pairs(spark, dataset):
    t = Tables(spark, data_dir(dataset))
    assert _check(t.seq_reads, t.sheet_rows)


def test_crowded_molecules(spark):
    """Made-up reads of few molecules, close enough for chains, corners and exact distances to matter."""
    draw = random.Random(7)
    step = lambda: draw.choice([0, 1, 2499, 2500, 2501, 5000, 5001, 7502, draw.randrange(60_000)])
    names = [f"m:1:f:{draw.choice('12')}:{draw.choice(['7', '07'])}:{step() + step()}:{step() + step()}" for _ in range(900)]
    names += ["m:1:f:1:7:x:5", "m:1:f:1:7:-1:5", "m:1:f:1:7:1234567890:5", "1:7:0:0", "m:1:f:1:7:0:0:0", ""]
    reads = [(1, n, "1", "i", "ACGT", draw.choice("ABC"), "g") for n in sorted(set(names))]
    reads += reads[:50] + [(1, "m:1:f:1:7:9:9", "1", "i2", "ACGT", "A", "g")]
    sheet = spark.createDataFrame([(1, 1, "1", "s", "i"), (1, 2, "1", "single", "i2")], SHEET)
    found = {r["sample"]: r for r in _check(spark.createDataFrame(reads, READS), sheet)}
    assert 3 < found["s"].spots < found["s"].reads
    assert found["single"].library_size is None


def test_only_crowded_places_are_linked(spark, monkeypatch):
    """Made-up pairs of copies, near each other or far apart, need no links; a bent chain of three does."""
    linked = []
    link = library_quality._merged_squares
    monkeypatch.setattr(library_quality, "_merged_squares", lambda squares, places: linked.append(squares.count()) or link(squares, places))
    sheet = spark.createDataFrame([(1, 1, "1", "s", "i")], SHEET)
    read = lambda umi, x, y: (1, f"m:1:f:1:7:{x}:{y}", "1", "i", "ACGT", umi, "g")
    pairs = [read("A", 0, 0), read("A", 2500, 2501), read("B", 2400, 9), read("B", 2600, 9), read("C", 5, 5), read("C", 5, 2490)]
    _check(spark.createDataFrame(pairs, READS), sheet)
    _check(spark.createDataFrame(pairs + [read("D", 1, 1), read("D", 2499, 1), read("D", 4000, 2400)], READS), sheet)
    assert linked == [0, 2]
