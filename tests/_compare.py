"""Row normalisation for comparing Spark results with DuckDB results."""

from __future__ import annotations

import collections
import datetime
import decimal


def norm(v):
    """A comparable form: decimals by value, timestamps as epoch ms, floats rounded."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return "0" if v == 0 else str(v.normalize())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(v.timestamp() * 1000)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def as_bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def bag_diff(left, right, limit: int = 3) -> str:
    a, b = as_bag(left), as_bag(right)
    return (f"only left: {list((a - b).elements())[:limit]}; "
            f"only right: {list((b - a).elements())[:limit]}")
