"""Loading raw sheet files and holding back runs, with odd files and reruns."""

from __future__ import annotations

import csv
import io
import os

import pytest

from molecula import catalog
from molecula.plans.intake import load_sheets, run_hold_back_job
from tests.conftest import data_dir

FILES = "file_id long, content string"


def _plain(content):
    """A sheet's rows by Python's CSV reader; None without the required columns."""
    lines = list(csv.reader(io.StringIO(content, newline="")))
    names = lines[0] if lines else []
    if not {"Lane", "Sample"} <= set(names):
        return None
    rows = []
    for line in filter(None, lines[1:]):
        line = line[:len(names)] + [""] * (len(names) - len(line))
        last = dict(zip(names, line))
        rows.append((last["Lane"], last["Sample"], last.get("Index", ""), [x for x in zip(names, line) if x[0] not in ("Lane", "Sample", "Index")]))
    return [(k + 1, *row) for k, row in enumerate(rows)]


def _check(rows, aside, contents):
    got = {}
    for r in sorted(rows, key=lambda r: (r.file_id, r.row_no)):
        got.setdefault(r.file_id, []).append((r.row_no, r.lane, r["sample"], r.sample_index, [tuple(x) for x in r.extra]))
    want = {i: _plain(c or "") for i, c in contents.items()}
    assert got == {i: w for i, w in want.items() if w}
    assert aside is None or {r.file_id for r in aside} == {i for i, w in want.items() if w is None}


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_loads_all_sheet_files(spark, dataset):
    files = spark.read.parquet(os.path.join(data_dir(dataset), "sheet_files.parquet")).collect()
    _check(catalog.load_sheet_files(spark, data_dir(dataset)).collect(), None, {r.file_id: r.content for r in files})


def test_loads_odd_files(spark):
    wide = ",".join(f"c{k}" for k in range(3000))
    texts = [None, "", "\n", "Lane,Sample", "Lane,Sample\n", "Lane,Sample\n1,a", "Lane,Sample\r\n1,a\r\n\r\n\n2,b,c,d\n3\n", "lane,Sample\n1,a\n",
             'Sample,"Lane",Lane,Index\n"a ""b""\r\nc, d", 1 ,2,\n"",,,\n', 'Lane,Sample\n1,a"b"c\n""\n,\n', f"{wide},Lane,Sample\n{wide},7,s\n",
             "Lane,Sample,,x,x\n1,a,2,3,4\n", 'Lane,Sample\n1,"' + '""' * 500 + 'x\ny"\n']
    rows, aside = load_sheets(spark.createDataFrame(list(enumerate(texts)), FILES))
    _check(rows.collect(), aside.collect(), dict(enumerate(texts)))
    # Quotes that don't enclose a whole field are plain characters.
    rows, _ = load_sheets(spark.createDataFrame([(1, 'Lane,Sample\n"1"x,"a\n2,b\r')], FILES))
    assert sorted((r.lane, r["sample"]) for r in rows.collect()) == [('"1"x', '"a'), ("2", "b\r")]


def test_mended_sheets_are_passed_on(spark, tmp_path):
    runs = spark.createDataFrame([(1,), (2,), (3,)], "run_id long")
    sheet = lambda lane: spark.createDataFrame([(1, 1, "1", "a", "i"), (2, 1, lane, "b", "i"), (2, 2, "2", "c", "i")],
                                               "run_id long, row_no long, lane string, sample string, sample_index string")
    read = lambda name: sorted(tuple(r)[:2] for r in spark.read.parquet(f"{tmp_path}/{name}").select("run_id", "row_no").collect())
    checked = run_hold_back_job(spark, sheet(" x"), runs, str(tmp_path)).collect()
    assert sorted(map(tuple, checked)) == [(1, False, 0, []), (2, True, 1, ["lane_not_number", "lane_space"]), (3, False, 0, [])]
    assert read("held_rows") == [(2, 1), (2, 2)] and read("sheet_rows") == [(1, 1)]
    run_hold_back_job(spark, sheet("1"), runs, str(tmp_path))
    assert read("held_rows") == [] and read("sheet_rows") == [(1, 1), (2, 1), (2, 2)]
