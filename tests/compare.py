"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x)))
                 for x in row)


def same(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected_rows, keys=None, rel=1e-7, abs_=1e-9, ordered=False):
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        if keys:
            idx = [cols.index(k) for k in keys]
            got.sort(key=lambda r: _key([r[i] for i in idx]))
            exp.sort(key=lambda r: _key([r[i] for i in idx]))
        else:
            got.sort(key=_key)
            exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for c, x, y in zip(cols, g, e):
            assert same(x, y, rel, abs_), f"column {c}: {x!r} != {y!r} in {g} vs {e}"
