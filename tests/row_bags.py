"""Rows as multisets of plain values, for comparisons across engines."""

from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal


def norm_value(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, date):
        return v
    return v


def bag(rows):
    return Counter(tuple(norm_value(v) for v in row) for row in rows)
