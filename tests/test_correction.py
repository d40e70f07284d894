"""Barcode and UMI correction against an all-pairs brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from molecula.operators.correction import (barcode_correction, correct_barcodes, corrected_matrix, merge_umis, merged_umis,
                                           reads_per_umi, umi_correction)
from molecula.operators.demux import assigned_reads
from tests.conftest import data_dir


def _one_apart(a: str, b: str) -> bool:
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def _best_parent(item, weight, group, accept):
    best = None
    for other, w in group.items():
        if other != item and _one_apart(item, other) and accept(w, weight) and (w, other) > (weight, item):
            if best is None or (w, other) > best:
                best = (w, other)
    return best


def _tables(spark, dataset):
    reads = spark.read.parquet(data_dir(dataset) + "/seq_reads.parquet")
    sheet = spark.read.parquet(data_dir(dataset) + "/sheet_rows.parquet")
    return reads, sheet


def _settled(members):
    """Each barcode's target by the rule itself, from the heaviest barcode down."""
    target = {}
    for barcode, n in sorted(members.items(), key=lambda x: -x[1]):
        staying = [(-m, other) for other, m in members.items() if m >= 10 * n and _one_apart(barcode, other) and target[other] == other]
        target[barcode] = min(staying)[1] if staying else barcode
    return target


def _molecules(members):
    """The smallest number of UMIs that absorb all others, by following every absorption."""
    reached = {}
    for first in members:
        seen, todo = {first}, [first]
        while todo:
            umi = todo.pop()
            new = {u for u, n in members.items() if u not in seen and _one_apart(umi, u) and members[umi] >= 2 * n - 1}
            seen |= new
            todo += new
        reached[first] = frozenset(seen)
    # A group of UMIs that absorb each other counts once, if nothing outside absorbs it.
    return len({own for first, own in reached.items() if all(other in own for other, s in reached.items() if first in s)})


def _grouped(rows, n_keys):
    groups = {}
    for *key, item, n in rows:
        groups.setdefault(tuple(key[:n_keys]), {})[item] = n
    return groups


def _distinct_reads(spark, dataset):
    reads, sheet = _tables(spark, dataset)
    rows = assigned_reads(reads, sheet).select("run_id", "read_id", "sample", "barcode", "gene_id", "umi").distinct().collect()
    return reads, sheet, list({(r.run_id, r.read_id): r for r in rows}.values())


def test_barcodes_move_only_to_barcodes_that_stay(spark):
    rnd = random.Random(4)
    members = {"AAAA": 1, "AAAC": 10, "AACC": 100, "AANC": 9, "aaaa": 1000, "AAA": 50000, "GGGG": 10, "GGGT": 100, "GGGA": 100}
    for _ in range(300):
        members.setdefault("".join(rnd.choices("ACGT", k=5)), 10 ** rnd.randrange(7) * rnd.randint(1, 9))
    support = spark.createDataFrame([(run, "S", b, n) for run in (1, 2) for b, n in members.items()],
                                    "run_id long, sample string, barcode string, reads long")
    got = {(r.run_id, r.barcode): r.corrected_barcode for r in correct_barcodes(support).collect()}
    want = _settled(members)
    assert got == {(run, b): to for run in (1, 2) for b, to in want.items()}
    assert want["AAAA"] == "AAAA" and want["AAAC"] == "AACC" and want["GGGG"] == "GGGA"


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_corrections_of_tables(spark, dataset):
    reads, sheet, rows = _distinct_reads(spark, dataset)
    support = Counter((r.run_id, r.sample, r.barcode) for r in rows)
    target = {(*key, b): to for key, members in _grouped([(*k, n) for k, n in support.items()], 2).items()
              for b, to in _settled(members).items()}
    got = barcode_correction(reads, sheet).collect()
    assert {tuple(r)[:5] for r in got} == {(*k, support[k], to) for k, to in target.items()} and len(got) == len(support)
    assert all(r.corrected == (r.barcode != r.corrected_barcode) for r in got)

    mapped = [r for r in rows if r.gene_id is not None]
    umis = _grouped([(*k, n) for k, n in Counter((r.run_id, r.sample, r.barcode, r.gene_id, r.umi) for r in mapped).items()], 4)
    got = merged_umis(reads, sheet).collect()
    assert {tuple(r) for r in got} == {(*k, len(m), _molecules(m)) for k, m in umis.items()} and len(got) == len(umis)

    repaired = Counter((r.run_id, r.sample, target[r.run_id, r.sample, r.barcode], r.gene_id, r.umi) for r in mapped)
    molecule = Counter()
    for (run, _, *rest), n in repaired.items():
        molecule[(run, *rest)] += n
    kept = _grouped([(*k, n) for k, n in repaired.items() if 10 * n >= 8 * molecule[(k[0], *k[2:])]], 4)
    got = corrected_matrix(reads, sheet).collect()
    assert {tuple(r) for r in got} == {(*k, _molecules(m)) for k, m in kept.items()} and len(got) == len(kept)


def test_molecules_of_chains_and_circles(spark):
    rnd = random.Random(5)
    groups = {"ab": {"AA": 5, "AC": 3}, "two": {"AA": 4, "AC": 3}, "one": {"AA": 1, "AC": 1}, "chain": {"AAA": 7, "AAC": 4, "ACC": 2}, "alone": {"N": 3}}
    for k in range(60):
        groups[f"g{k}"] = {"".join(rnd.choices("ACGTN", k=rnd.choice([3, 4]))): rnd.choice([1, 1, 1, 2, 3, 5]) for _ in range(rnd.randint(1, 40))}
    umis = spark.createDataFrame([(1, "S", "B", g, u, n) for g, m in groups.items() for u, n in m.items()],
                                 "run_id long, sample string, barcode string, gene_id string, umi string, reads long")
    got = {r.gene_id: (r.raw_umis, r.umi_count) for r in merge_umis(umis).collect()}
    assert got == {g: (len(m), _molecules(m)) for g, m in groups.items()}
    assert [got[g][1] for g in ("ab", "two", "one", "chain", "alone")] == [1, 2, 1, 1, 1]


def test_leaked_molecules_stay_with_the_sample_that_holds_most(spark):
    sheet = spark.createDataFrame([(1, 1, "1", "A", "ia"), (1, 2, "1", "B", "ib")], "run_id long, row_no long, lane string, sample string, sample_index string")
    rows = [("ia", "u1")] * 4 + [("ib", "u1")] + [("ia", "u2")] * 3 + [("ib", "u2")] + [("ib", "u3")]
    reads = spark.createDataFrame([(1, f"r{k}", "1", i, "BC", u, "g") for k, (i, u) in enumerate(rows)] * 2,
                                  "run_id long, read_id string, lane string, sample_index string, barcode string, umi string, gene_id string")
    assert {tuple(r) for r in corrected_matrix(reads, sheet).collect()} == {(1, "A", "BC", "g", 1), (1, "B", "BC", "g", 1)}


def test_umis_merge_by_directional_rule(spark):
    reads, sheet = _tables(spark, "odd")
    per_umi = (assigned_reads(reads, sheet, mapped_only=True)
               .select("run_id", "sample", "barcode", "gene_id", "umi", "read_id").distinct()
               .groupBy("run_id", "sample", "barcode", "gene_id", "umi").agg(F.count(F.lit(1)).alias("n"))
               .collect())
    groups = {}
    for r in per_umi:
        groups.setdefault((r.run_id, r.sample, r.barcode, r.gene_id), {})[r.umi] = r.n
    got = {(r.run_id, r.sample, r.barcode, r.gene_id): (r.raw_umis, r.umi_count)
           for r in umi_correction(reads, sheet).collect()}
    assert set(got) == set(groups)
    for key, members in groups.items():
        roots = sum(1 for u, n in members.items()
                    if _best_parent(u, n, members, lambda p, own: p >= 2 * own - 1) is None)
        assert got[key] == (len(members), roots)


def test_reads_of_a_umi_are_counted_in_one_shuffle(spark, capsys):
    reads_per_umi(*_tables(spark, "sf0.001")).explain()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert [re.findall(r"(\w+)#", keys) for keys in shuffles if "barcode" in keys or "read_id" in keys] == [["run_id", "barcode"]]
