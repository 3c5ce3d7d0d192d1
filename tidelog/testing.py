"""Helpers to compare a Spark result with a reference result, ignoring row order.

Timestamps are compared as epoch microseconds and floats with a tolerance,
so results from different engines (or time zones) compare by value.
"""

from __future__ import annotations

import datetime as _dt
import math

import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=_dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise_rows(rows) -> list[tuple]:
    """Rows (tuples) with engine-neutral values, sorted; None sorts first."""
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is not None, str(type(x).__name__), x) for x in r))


def spark_rows(df, tz_utc: bool = True) -> list[tuple]:
    """Collect a Spark DataFrame as plain tuples (timestamps become aware UTC datetimes)."""
    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, _dt.datetime) and v.tzinfo is None and tz_utc:
                v = v.replace(tzinfo=_dt.timezone.utc)
            vals.append(v)
        out.append(tuple(vals))
    return out


def diff_rows(actual: list[tuple], expected: list[tuple], float_tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    a, e = normalise_rows(actual), normalise_rows(expected)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for x, y in zip(a, e):
        if x == y:
            continue
        same = len(x) == len(y) and all(
            (p == q) or (isinstance(p, float) and isinstance(q, (float, int)) and abs(p - q) <= float_tol * max(1, abs(q)))
            for p, q in zip(x, y))
        if not same:
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
