"""Compare a Spark result with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def normal(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in records)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, b = rows_of(actual), rows_of(expected)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows; "
                             f"only actual {only_a}; only expected {only_b}")
