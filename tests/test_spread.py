"""What one task gathers stays bounded, however many reads there are."""

from __future__ import annotations

import re

import pytest
from molecula.plans.projects import latest_project_matrices
from molecula.sources.tables import Tables
from tests.conftest import data_dir


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def _shuffle_keys(plan: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


@pytest.mark.parametrize("job", [latest_project_matrices])
def test_no_task_gathers_a_run_or_sample(spark, job, capsys):
    t = Tables(spark, data_dir("sf0.01"))
    plan = _plan(job(t.seq_runs, t.sheet_rows, t.seq_reads), capsys)
    with_reads = [k for k in _shuffle_keys(plan) if "gene_id" in k]
    assert with_reads and "SortMergeJoin" not in plan
    assert all(k & {"barcode", "cell_id", "_extract_cell_id"} for k in with_reads)
