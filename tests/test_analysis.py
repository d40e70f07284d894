"""Secondary analysis against brute force: principal components and marker
statistics recomputed densely with numpy, and k-means recovering clusters
planted in a small matrix built here (expression programs are made up)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from molecula.functions.stats import t_two_sided_p
from molecula.operators import analysis

GROUP = ["run_id", "sample"]


def _planted(spark):
    """Three programs of five genes each in sample (1, 'A'), 12 cells per
    program, with a background gene in every cell; plus odd rows: a cell
    with a single gene and a sample of two cells."""
    rng = np.random.default_rng(7)
    rows = []
    for program in range(3):
        for c in range(12):
            cell = f"P{program}C{c:02d}"
            for g in range(15):
                high = program * 5 <= g < program * 5 + 5
                n = int(rng.poisson(30 if high else 1))
                if n:
                    rows.append((1, "A", cell, f"G{g:02d}", n))
            rows.append((1, "A", cell, "GBG", int(rng.integers(5, 9))))
    rows.append((1, "A", "LONE", "G00", 40))
    rows += [(2, "B", "X1", "G00", 3), (2, "B", "X2", "G01", 4)]
    df = spark.createDataFrame(rows, "run_id bigint, sample string, barcode string, gene_id string, umi_count bigint")
    return df, rows


def _dense(rows, run_id, sample):
    cells = sorted({r[2] for r in rows if r[:2] == (run_id, sample)})
    genes = sorted({r[3] for r in rows if r[:2] == (run_id, sample)})
    x = np.zeros((len(cells), len(genes)))
    for r in rows:
        if r[:2] == (run_id, sample):
            x[cells.index(r[2]), genes.index(r[3])] = r[4]
    cp10k = x * 1e4 / x.sum(axis=1, keepdims=True)
    return cells, genes, cp10k, np.log1p(cp10k)


def test_principal_components_match_dense_computation(spark):
    df, rows = _planted(spark)
    dims, n_comp, n_genes = 8, 3, 10
    _, pcs = analysis.analyze(df, GROUP, "barcode", n_genes=n_genes, dims=dims, n_components=n_comp)
    got = {(r.run_id, r.sample, r.barcode): np.array(r.pcs) for r in pcs.collect()}
    # Sample B has two cells: too few for components, so they lie at 0.
    small = [got.pop(k) for k in list(got) if k[:2] != (1, "A")]
    assert len(small) == 2 and not np.any(small)

    cells, genes, _, expr = _dense(rows, 1, "A")
    n = len(cells)
    var = expr.var(axis=0, ddof=1)
    order = sorted(range(len(genes)), key=lambda j: (-var[j], genes[j]))[:n_genes]
    hvg = [genes[j] for j in order]
    signs = {(r.gene_id, r.j): r.s for r in spark.createDataFrame([(g,) for g in hvg], "gene_id string")
             .select("gene_id", F.explode(F.sequence(F.lit(0), F.lit(dims - 1))).alias("j"))
             .select("gene_id", "j", F.when(F.xxhash64("gene_id", F.lit(analysis.SEED), "j")
                                            .bitwiseAND(1) == 0, 1.0).otherwise(-1.0).alias("s"))
             .collect()}
    r = np.array([[signs[(g, j)] for j in range(dims)] for g in hvg]) / math.sqrt(dims)
    y = (expr[:, order] / np.sqrt(var[order])) @ r
    cov = np.cov(y, rowvar=False, ddof=1)
    vals, vecs = np.linalg.eigh(cov)
    comps = vecs[:, np.argsort(vals)[::-1][:n_comp]].T
    comps *= np.sign(comps[np.arange(n_comp), np.abs(comps).argmax(axis=1)])[:, None]
    want = (y - y.mean(axis=0)) @ comps.T
    assert len(got) == n
    for i, c in enumerate(cells):
        np.testing.assert_allclose(got[(1, "A", c)], want[i], rtol=1e-7, atol=1e-7)


def test_kmeans_recovers_planted_programs(spark):
    df, _ = _planted(spark)
    clusters = analysis.cluster_cells(df, k=3, n_genes=16, dims=16, n_components=4).collect()
    a = {r.barcode: r.cluster for r in clusters if r.sample == "A" and r.barcode != "LONE"}
    by_program = {p: {a[c] for c in a if c.startswith(f"P{p}")} for p in range(3)}
    # Each program is one cluster and the three clusters differ.
    assert all(len(s) == 1 for s in by_program.values())
    assert len(set().union(*by_program.values())) == 3
    assert {r.cluster for r in clusters} <= {1, 2, 3}
    assert [r.cluster for r in clusters if r.sample == "B"] == [1, 1]


def test_marker_statistics_match_dense_welch_test(spark):
    df, rows = _planted(spark)
    labels = {c: int(c[1]) + 1 for c in {r[2] for r in rows if r[1] == "A"} if c.startswith("P")}
    labels["LONE"] = 1
    clusters = spark.createDataFrame([(1, "A", c, k) for c, k in labels.items()],
                                     "run_id bigint, sample string, barcode string, cluster int")
    expr = analysis.normalize(df.where("sample = 'A'"), GROUP, "barcode")
    got = {(r.cluster, r.gene_id): r for r in
           analysis.marker_table(expr, clusters, GROUP, "barcode", None, False).collect()}

    cells, genes, cp10k, logx = _dense(rows, 1, "A")
    lab = np.array([labels[c] for c in cells])
    for k in (1, 2, 3):
        pvals = []
        for j, g in enumerate(genes):
            a, b = logx[lab == k, j], logx[lab != k, j]
            va, vb = a.var(ddof=1), b.var(ddof=1)
            se2 = va / len(a) + vb / len(b)
            t = (a.mean() - b.mean()) / math.sqrt(se2)
            dof = se2 ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
            p = float(t_two_sided_p([t], [dof])[0])
            row = got[(k, g)]
            assert row.t_stat == pytest.approx(t, rel=1e-9)
            assert row.p_value == pytest.approx(p, rel=1e-9, abs=1e-300)
            assert row.pct_in == pytest.approx((a > 0).mean())
            lfc = math.log2((cp10k[lab == k, j].mean() + 1) / (cp10k[lab != k, j].mean() + 1))
            assert row.log2_fold_change == pytest.approx(lfc, rel=1e-9)
            pvals.append((p, g))
        # Benjamini–Hochberg over the cluster's genes.
        pvals.sort()
        m = len(pvals)
        adj, running = {}, 1.0
        for i in range(m - 1, -1, -1):
            running = min(running, pvals[i][0] * m / (i + 1))
            adj[pvals[i][1]] = running
        for g in genes:
            assert got[(k, g)].p_adj == pytest.approx(adj[g], rel=1e-9, abs=1e-300)
    # The planted program genes are the strongest markers of their cluster.
    best = min((r for r in got.values() if r.cluster == 2), key=lambda r: r.p_value)
    assert best.gene_id in {f"G{g:02d}" for g in range(5, 10)}


def test_t_distribution_p_values():
    got = t_two_sided_p([2.0, 2.228, 10.0, 0.0, float("nan")], [10, 10, 3, 5, 4])
    np.testing.assert_allclose(got[:4], [0.073388, 0.050012, 0.002128, 1.0], atol=2e-6)
    assert math.isnan(got[4])


def test_jobs_on_tables_with_nulls_and_repeats(spark):
    from molecula import catalog
    from molecula.operators import cells
    from molecula.sources.tables import Tables
    from tests.conftest import data_dir

    root = data_dir("odd")
    t = Tables(spark, root)
    filtered = cells.filtered_matrix(t.seq_reads, t.sheet_rows)
    per_sample = filtered.select("run_id", "sample", "barcode").distinct()
    eligible = {(r.run_id, r.sample, r.barcode) for r in per_sample.collect()}

    clusters = catalog.cluster_cells(spark, root).collect()
    assert {(r.run_id, r.sample, r.barcode) for r in clusters} == eligible
    assert len(clusters) == len(eligible)
    counts = {}
    for r in clusters:
        counts.setdefault((r.run_id, r.sample), {}).setdefault(r.cluster, 0)
        counts[(r.run_id, r.sample)][r.cluster] += 1
    for per_cluster in counts.values():
        labels = sorted(per_cluster)
        assert labels == list(range(1, len(labels) + 1)) and len(labels) <= analysis.K
        assert [per_cluster[k] for k in labels] == sorted(per_cluster.values(), reverse=True)

    emb = catalog.embed_cells(spark, root).collect()
    assert {(r.run_id, r.sample, r.barcode) for r in emb} == eligible
    assert all(math.isfinite(r.x) and math.isfinite(r.y) for r in emb)

    markers = catalog.marker_genes(spark, root).collect()
    assert all(0.0 <= r.p_adj <= 0.05 and r.log2_fold_change > 0 and r.p_value <= r.p_adj
               for r in markers)

    combined = catalog.reanalyze_combined(spark, root).collect()
    assert len({(r.run_id, r.cell_id) for r in combined}) == len(combined)
    assert all(1 <= r.cluster <= 8 for r in combined)


def test_components_do_not_depend_on_partitioning(spark):
    df, _ = _planted(spark)
    one = {r.barcode: r.pcs for r in analysis.analyze(df.coalesce(1), GROUP, "barcode", dims=8)[1].collect()}
    many = {r.barcode: r.pcs for r in analysis.analyze(df.repartition(7), GROUP, "barcode", dims=8)[1].collect()}
    assert one.keys() == many.keys()
    for c in one:
        np.testing.assert_allclose(one[c], many[c], rtol=1e-9, atol=1e-9)


def test_groups_converge_independently(spark):
    """A group's clusters are the same whether or not another group, which
    needs more rounds, is clustered alongside it (points made up here)."""
    rng = np.random.default_rng(3)
    rows = []
    for b, (cx, cy) in enumerate([(0, 0), (10, 0), (0, 10)]):
        rows += [(1, "A", f"a{b}{i}", [cx + float(rng.normal(0, .3)), cy + float(rng.normal(0, .3))])
                 for i in range(10)]
    for b, (cx, cy) in enumerate([(0, 0), (3, 2), (6, 0)]):
        rows += [(2, "B", f"b{b}{i}", [cx + float(rng.normal(0, 1.2)), cy + float(rng.normal(0, 1.2))])
                 for i in range(20)]
    schema = "run_id bigint, sample string, barcode string, pcs array<double>"
    both = analysis.kmeans(spark.createDataFrame(rows, schema), GROUP, k=3).collect()
    alone = analysis.kmeans(spark.createDataFrame([r for r in rows if r[1] == "A"], schema),
                            GROUP, k=3).collect()
    labels = {r.barcode: r.cluster for r in both if r.sample == "A"}
    assert labels == {r.barcode: r.cluster for r in alone}
    blobs = {b: {labels[c] for c in labels if c.startswith(f"a{b}")} for b in range(3)}
    assert all(len(s) == 1 for s in blobs.values())
    assert len(set().union(*blobs.values())) == 3
    assert {r.cluster for r in both if r.sample == "B"} <= {1, 2, 3}
    assert sum(1 for r in both if r.sample == "B") == 60


def test_seeding_finds_clusters_apart_on_a_later_component(spark):
    """Three bands that differ only in the second coordinate, spread evenly
    along the first (points made up here): every band is one cluster."""
    rng = np.random.default_rng(11)
    rows = [(1, "A", f"b{band}{i}", [float(rng.uniform(0, 3)), band * 6 + float(rng.normal(0, .4))])
            for band in range(3) for i in range(25)]
    df = spark.createDataFrame(rows, "run_id bigint, sample string, barcode string, pcs array<double>")
    labels = {r.barcode: r.cluster for r in analysis.kmeans(df, GROUP, k=3).collect()}
    bands = {band: {labels[c] for c in labels if c.startswith(f"b{band}")} for band in range(3)}
    assert all(len(s) == 1 for s in bands.values())
    assert len(set().union(*bands.values())) == 3


def test_seeding_gives_fewer_clusters_than_distinct_points_allow(spark):
    rows = [(1, "A", f"c{i}", [1.0, 2.0]) for i in range(4)] + [(1, "A", "d", [5.0, 5.0])]
    df = spark.createDataFrame(rows, "run_id bigint, sample string, barcode string, pcs array<double>")
    got = {r.barcode: r.cluster for r in analysis.kmeans(df, GROUP, k=4).collect()}
    assert got == {"c0": 1, "c1": 1, "c2": 1, "c3": 1, "d": 2}


def test_kmeans_does_not_depend_on_partitioning(spark):
    """The same points (made up here) in one partition and in seven give the
    same clusters: seeding draws come from hashes of the cells, not from
    their order."""
    rng = np.random.default_rng(5)
    rows = [(1, "A", f"p{c}{i}", [cx + float(rng.normal(0, .5)), cy + float(rng.normal(0, .5))])
            for c, (cx, cy) in enumerate([(0, 0), (6, 0), (0, 6), (6, 6)]) for i in range(15)]
    df = spark.createDataFrame(rows, "run_id bigint, sample string, barcode string, pcs array<double>")
    one = {r.barcode: r.cluster for r in analysis.kmeans(df.coalesce(1), GROUP, k=4).collect()}
    seven = {r.barcode: r.cluster for r in analysis.kmeans(df.repartition(7), GROUP, k=4).collect()}
    assert one == seven
    assert len(set(one.values())) == 4


def test_groups_clustered_in_one_task_equal_distributed_rounds(spark, monkeypatch):
    """Made-up points without clear clusters, which take many rounds, and groups of fewer points than clusters."""
    rng = np.random.default_rng(5)
    rows = [(1, s, f"{s}{i}", [float(v) for v in rng.normal(size=3)]) for s, n in (("A", 150), ("B", 90), ("C", 2)) for i in range(n)]
    rows += [(1, "D", f"D{i}", [1.0, 1.0, float(i % 2)]) for i in range(5)]
    df = spark.createDataFrame(rows, "run_id bigint, sample string, barcode string, pcs array<double>")
    spread = {(r.sample, r.barcode): r.cluster for r in analysis.kmeans(df, GROUP, k=4, task_points=100).collect()}
    monkeypatch.setattr(analysis, "_rounds", None)
    assert len(spread) == len(rows)
    assert {(r.sample, r.barcode): r.cluster for r in analysis.kmeans(df, GROUP, k=4).collect()} == spread


def test_components_of_a_group_in_one_task_equal_distributed_passes(spark, monkeypatch):
    df, _ = _planted(spark)
    genes = spark.createDataFrame([(f"G{g:02d}",) for g in range(1, 15)] * 2, "gene_id string")
    options = [{"dims": 70}, {"dims": 8, "n_genes": 6, "n_components": 3, "genes": genes}]

    def components(**params):
        rows = analysis.analyze(df, GROUP, "barcode", **params)[1].collect()
        return {(r.sample, r.barcode): r.pcs for r in rows}

    spread = [components(task_entries=100, **params) for params in options]
    monkeypatch.setattr(analysis, "_spread_components", None)
    for params, want in zip(options, spread):
        got = components(**params)
        assert got.keys() == want.keys() and len(got) == 39
        for cell in want:
            np.testing.assert_allclose(got[cell], want[cell], rtol=1e-9, atol=1e-9)


def test_adjustment_passes_over_a_family_once(spark, capsys):
    tested = spark.createDataFrame([("a", "g1", 0.01), ("a", "g2", 0.5), ("a", "g3", None), ("a", "g4", 0.02)],
                                   "family string, gene_id string, p_value double")
    adjusted = analysis.with_adjusted_p(tested, ["family"], "p_adj")
    adjusted.explain()
    assert "currentrow$(), unboundedfollowing$()" not in capsys.readouterr().out
    assert {r.gene_id: r.p_adj for r in adjusted.collect()} == pytest.approx({"g1": 0.03, "g2": 0.5, "g3": None, "g4": 0.03})
