"""CSV sample sheets: columns by header name, file order, quarantine."""

from __future__ import annotations

import os
import tempfile

from molecula.sources.sheets import read_sheets


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_sheets_read_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    files = [
        (1, _write(folder, "a.csv", b'Lane,Sample,Index\r\n2,S1,IX1\r\n1,"S,2",IX2\r\n,S3,\r\n2,S1,IX1\r\n')),
        (2, _write(folder, "b.csv", b'Index,Extra,Sample,Lane\n"I""9",e1,Q1,3\n')),
        (3, _write(folder, "c.csv", b'Lane,Index\n1,IX\n')),
        (4, _write(folder, "d.csv", b'')),
        (5, _write(folder, "e.csv", b'Sample,Lane\n')),
        (6, _write(folder, "my sheet+50%.csv", b','.join([b'x'] * 70) + b',Lane,Sample\n' + b','.join([b'v'] * 70) + b',4, W \n')),
    ]
    mapping = spark.createDataFrame(files, "run_id bigint, sheet_path string")
    rows, quarantine = read_sheets(spark, os.path.join(folder, "*.csv"), mapping)
    got = sorted((r.run_id, r.row_no, r.lane, r.sample, r.sample_index,
                  tuple((e.name, e.value) for e in r.extras)) for r in rows.collect())
    wide = got.pop()
    assert wide[:5] == (6, 1, "4", " W ", None) and len(wide[5]) == 70
    assert got == [
        (1, 1, "2", "S1", "IX1", ()),
        (1, 2, "1", "S,2", "IX2", ()),
        (1, 3, "", "S3", "", ()),
        (1, 4, "2", "S1", "IX1", ()),
        (2, 1, "3", "Q1", 'I"9', (("Extra", "e1"),)),
    ]
    reasons = sorted((r.run_id, r.reason) for r in quarantine.collect())
    assert reasons == [(3, "missing_column:Sample"), (4, "no_lines")]


def test_widest_record_has_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    path = _write(folder, "a.csv", b'Index,"Long\nname ""x""",Lane,Sample\nIX1,"v\r\nw",1,S1\n')
    rows, quarantine = read_sheets(spark, path, spark.createDataFrame([(1, path)], "run_id bigint, sheet_path string"))
    assert [(r.lane, r.sample, r.sample_index, len(r.extras)) for r in rows.collect()] == [("1", "S1", "IX1", 1)]
    assert quarantine.isEmpty()
