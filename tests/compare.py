"""Order-insensitive comparison of query results, tolerant to float rounding."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import numpy as np


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(rel_rows, names, columns):
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel_rows]


def diff(a, b, limit: int = 5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def close_multiset(a, b, rel: float = 1e-6) -> bool:
    """Exact multiset equality after rounding, or else pairwise closeness after sorting."""
    if Counter(a) == Counter(b):
        return True
    if len(a) != len(b):
        return False

    def key(r):
        return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, float) else (2, "") for x in r)

    sa = sorted(a, key=lambda r: (key(r), tuple(x if isinstance(x, float) else 0.0 for x in r)))
    sb = sorted(b, key=lambda r: (key(r), tuple(x if isinstance(x, float) else 0.0 for x in r)))
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
