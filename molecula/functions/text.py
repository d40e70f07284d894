"""String expressions: lanes, run folders, project names and path parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lane written as a whole number, after trimming.
WHOLE_NUMBER = r"^[0-9]+\z"


def trimmed(col: str | Column) -> Column:
    """Spaces removed from both ends, as lanes and names are compared."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def lane_number(col: str | Column) -> Column:
    """The trimmed lane as a BIGINT, or null when it is not a whole number."""
    t = trimmed(col)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def run_folder(run_path: str | Column) -> Column:
    """Last '/' component of a run path.

    Trailing '/' characters are stripped first, then trailing '/.' segments.
    """
    p = F.col(run_path) if isinstance(run_path, str) else run_path
    p = F.regexp_replace(p, r"/+$", "")
    p = F.regexp_replace(p, r"(/\.)+$", "")
    return F.substring_index(p, "/", -1)


def flowcell(run_path: str | Column) -> Column:
    """Flowcell id: the run folder's last '_' token without its first character."""
    token = F.substring_index(run_folder(run_path), "_", -1)
    return F.substring(token, 2, 1 << 30)


def sheet_name(sheet_path: str | Column) -> Column:
    """Sheet file name without its last four characters, whatever the extension."""
    p = F.col(sheet_path) if isinstance(sheet_path, str) else sheet_path
    name = F.substring_index(p, "/", -1)
    return F.left(name, F.length(name) - 4)


def name_tokens(col: str | Column, start: int, count: int) -> Column:
    """Tokens `start` … `start + count - 1` (from 1) of a name split on '_'.

    Missing tokens are skipped, so short names give an empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.array_join(F.slice(F.split(c, "_"), start, count), "_")


def study_key(project: str | Column) -> Column:
    """Tokens 3 to 6 of a project name: the study a project belongs to."""
    return name_tokens(project, 3, 4)


def default_deliverable_name(project: str | Column) -> Column:
    """Tokens 3 to 7 of a project name: the default deliverable name."""
    return name_tokens(project, 3, 5)


def first_component(path: str | Column) -> Column:
    """First '/' component of a relative path ('' for none)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", 1)


def last_component(path: str | Column) -> Column:
    """Last '/' component of a relative path: the file's own name."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def folder_components(path: str | Column) -> Column:
    """Every '/' component of a path except the last, as an array."""
    c = F.col(path) if isinstance(path, str) else path
    parts = F.split(c, "/")
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
