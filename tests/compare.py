"""Comparing a Spark result with rows from another engine as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _value(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, other_rows, columns=None):
    left = sorted((tuple(_value(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_value(v) for v in r) for r in other_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if not all(_same(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"rows differ ({columns}):\n  spark: {a}\n  other: {b}")
