"""File listing keeps hidden, underscore and empty files, at any depth."""

from __future__ import annotations

import os
import tempfile

from molecula.sources import listing
from molecula.sources.listing import project_listing, scan_files


def test_lists_every_file_including_hidden_and_empty(spark):
    root = tempfile.mkdtemp(prefix="project-")
    layout = {"top.txt": b"x", ".hidden": b"", "_log": b"12", "counts/S1/outs/m.h5": b"abc",
              "counts/.lock": b"", "fastqs/FC_1/_finalstate": b"", "deep/a/b/c/d.csv": b"1,2"}
    for rel, data in layout.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    os.makedirs(os.path.join(root, "empty_dir"))
    roots = spark.createDataFrame([("p1", root), ("missing", os.path.join(root, "nope"))],
                                  "project string, root string")
    got = {(r.project, r.rel_path): r.size_bytes for r in scan_files(roots, partitions=3).collect()}
    assert got == {("p1", rel): len(data) for rel, data in layout.items()}


def _files(root, sizes):
    for rel, size in sizes.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(b"x" * size)


def test_lists_each_of_several_roots_once(spark):
    first, second = tempfile.mkdtemp(prefix="project-"), tempfile.mkdtemp(prefix="project 50%é-")
    _files(first, {"counts/a/m": 1, "counts/b": 2, "x y%20ü.txt": 3})
    _files(second, {"counts/a/m": 5, "fastqs/1": 7})
    os.utime(os.path.join(first, "counts/a/m"), (0, 0))
    os.symlink(second, os.path.join(second, "fastqs", "circle"))
    roots = spark.createDataFrame([("p", first), ("p", second), ("p", second), ("q", second)], "project string, root string")
    found = sorted((r.project, r.root, r.rel_path, r.size_bytes) for r in scan_files(roots).collect())
    assert found == sorted([("p", first, "counts/a/m", 1), ("p", first, "counts/b", 2), ("p", first, "x y%20ü.txt", 3),
                            *((p, second, *f) for p in "pq" for f in (("counts/a/m", 5), ("fastqs/1", 7)))])
    got = {(r.project, r.rel_path): r.size_bytes for r in project_listing(roots).collect()}
    assert got == {("p", "counts/a/m"): 5, ("p", "counts/b"): 2, ("p", "x y%20ü.txt"): 3, ("p", "fastqs/1"): 7,
                   ("q", "counts/a/m"): 5, ("q", "fastqs/1"): 7}


def test_hands_on_a_large_folder_in_pieces(spark):
    root = tempfile.mkdtemp(prefix="project-")
    _files(root, {f"wide/{k}": 0 for k in range(25)})
    batch = listing.pa.record_batch([["p"], [root], ["wide"]], ["project", "root", "folder"])
    whole, listing.ENTRIES = listing.ENTRIES, 10
    try:
        assert [b.num_rows for b in listing._list(iter([batch]))] == [10, 10, 5]
    finally:
        listing.ENTRIES = whole
