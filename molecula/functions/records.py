"""Comma-separated text inside a column, as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field up to its comma or line end: in double quotes, where quotes are doubled, or as plain characters.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|(?:[^,\r\n]++|\r(?!\n))*+)(?:,|\r?\n)'


def _value(field: Column) -> Column:
    """What a field says, without its end and quotes."""
    body = F.regexp_replace(field, r"(?:,|\r?\n)\z", "")
    inner = F.substring(body, F.lit(2), F.length(body) - 2)
    return F.when(body.rlike(rf"\A{_QUOTED}\z"), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(body)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used, also inside of lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(fields: Column, ends: Column) -> Column:
    """`fields` cut into lines after each place in `ends`."""
    start = lambda k: F.when(k == 0, 0).otherwise(F.get(ends, k - 1))
    return F.transform(ends, lambda end, k: F.slice(fields, start(k) + 1, end - start(k)))


def csv_records(text: Column) -> Column:
    """The lines of a CSV text as arrays of fields; an empty line is an empty array.

    Lines end in LF or CRLF, the last one also without. Fields in double
    quotes may hold commas, line breaks and doubled quotes; elsewhere quotes
    are plain characters. Takes time in proportion to the text.
    """
    none = F.array().cast("array<string>")
    ended = F.when(F.endswith(text, F.lit("\n")) | (text == ""), text).otherwise(F.concat(text, F.lit("\r\n")))
    last = lambda fields: F.array_compact(F.transform(fields, lambda field, k: F.when(F.endswith(field, F.lit("\n")), k + 1)))
    lines = _with(F.regexp_extract_all(ended, F.lit(_FIELD), F.lit(0)), lambda fields: _with(last(fields), lambda ends: _lines(fields, ends)))
    empty = lambda line: (F.size(line) == 1) & F.get(line, F.lit(0)).isin("\n", "\r\n")
    return F.transform(lines, lambda line: F.when(empty(line), none).otherwise(F.transform(line, _value)))
