"""Shell-style globs and anchored prefix patterns as Java regular expressions.

Globs follow the usual file-name rules: `*` any run of characters, `?` one
character, `[...]` a set and `[!...]` its complement; case matters. A `[`
without a closing `]` is literal. The translation is done once on the
driver, so matching runs inside Spark's `rlike`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANY = "[\\s\\S]"


def _literal(ch: str) -> str:
    return ch if ch.isalnum() else "\\" + ch


def _class_char(ch: str) -> str:
    return "\\" + ch if ch in "\\[]^-&" else ch


def _char_class(body: str) -> str:
    negate = body.startswith("!")
    if negate:
        body = body[1:]
    parts = []
    k = 0
    while k < len(body):
        if k + 2 < len(body) and body[k + 1] == "-":
            lo, hi = body[k], body[k + 2]
            if lo <= hi:
                parts.append(_class_char(lo) + "-" + _class_char(hi))
            k += 3
        else:
            parts.append(_class_char(body[k]))
            k += 1
    if not parts:
        return _ANY if negate else "(?!)"
    return "[" + ("^" if negate else "") + "".join(parts) + "]"


def glob_to_regex(glob: str) -> str:
    """Java regex that matches a whole name exactly when the glob does."""
    out = []
    i, n = 0, len(glob)
    while i < n:
        ch = glob[i]
        i += 1
        if ch == "*":
            out.append(_ANY + "*")
        elif ch == "?":
            out.append(_ANY)
        elif ch == "[":
            j = i
            if j < n and glob[j] == "!":
                j += 1
            if j < n and glob[j] == "]":
                j += 1
            while j < n and glob[j] != "]":
                j += 1
            if j >= n:
                out.append("\\[")
            else:
                out.append(_char_class(glob[i:j]))
                i = j + 1
        else:
            out.append(_literal(ch))
    return "\\A(?:" + "".join(out) + ")\\z"


def matches_any_glob(name: Column, globs) -> Column:
    """True when `name` matches at least one glob; false for none or a null name."""
    globs = list(globs)
    if not globs:
        return F.lit(False)
    return F.coalesce(name.rlike("|".join(glob_to_regex(g) for g in globs)), F.lit(False))


def matches_prefix(name: Column, pattern: str) -> Column:
    """True when the regex matches starting at the first character of `name`."""
    return F.coalesce(name.rlike("\\A(?:" + pattern + ")"), F.lit(False))
