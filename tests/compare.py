"""Row-set comparison that tolerates float rounding and ignores row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalized(actual), normalized(expected)
    missing = [r for r in e if r not in a][:5]
    extra = [r for r in a if r not in e][:5]
    assert len(a) == len(e) and a == e, f"{label}: {len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}"
