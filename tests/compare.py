"""Row-set comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, duck_rows, digits=6, ordered=False):
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            close = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float)
                             and abs(p - q) <= 1e-6 * max(1.0, abs(q)))
                for p, q in zip(x, y))
            if not close:
                return False, f"row {i} differs: spark {x} vs oracle {y}"
    return True, ""
