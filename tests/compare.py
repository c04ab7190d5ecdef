"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if f != f:
            return "nan"
        return float(f"{f:.9g}") + 0.0
    if isinstance(v, int):
        return float(f"{float(v):.9g}") + 0.0 if abs(v) > 2**53 else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _raw(v):
    """Like ``norm`` but keeps full float precision, for tolerant matching."""
    if isinstance(v, (float, decimal.Decimal)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return norm(v)


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff(actual, expected, limit: int = 5) -> str:
    a, e = as_bag(actual), as_bag(expected)
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return f"{sum(a.values())} rows vs {sum(e.values())} expected; extra {extra}; missing {missing}"


def same_bag(actual, expected, rel: float = 1e-9) -> bool:
    """Equal as multisets. Floating-point sums depend on the order rows are
    added in, so when the exact comparison fails, rows are paired after
    sorting by their non-float fields and floats compared with a relative
    tolerance."""
    if as_bag(actual) == as_bag(expected):
        return True
    a, e = [tuple(_raw(v) for v in r) for r in actual], [tuple(_raw(v) for v in r) for r in expected]
    if len(a) != len(e):
        return False

    def key(row):
        return tuple((0, "") if isinstance(v, float) else (1, repr(v)) for v in row) + tuple(
            (round(v, 3) if isinstance(v, float) else 0) for v in row)

    for x, y in zip(sorted(a, key=key), sorted(e, key=key)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True
