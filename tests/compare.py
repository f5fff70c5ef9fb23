"""Row-set comparison with a tolerance for doubles, used by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

REL = 1e-9
ABS = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(ABS, REL * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _sort_key(row: tuple, idx: Sequence[int]):
    return tuple((row[i] is None, row[i] if row[i] is not None else 0) for i in idx)


def assert_same_rows(left: Iterable[tuple], right: Iterable[tuple], key_idx: Sequence[int], what: str = "") -> None:
    a = sorted(left, key=lambda r: _sort_key(r, key_idx))
    b = sorted(right, key=lambda r: _sort_key(r, key_idx))
    assert len(a) == len(b), f"{what}: {len(a)} rows vs {len(b)} rows"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{what}: {len(bad)} rows differ, first: {bad[0]}"
