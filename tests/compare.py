"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_py"):
        return v.as_py()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        elif isinstance(v, int):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, rel: float = 1e-9):
    """Assert the Spark DataFrame equals the DuckDB query, ignoring row order."""
    got_cols = df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"rows differ:\n spark {g}\n duck  {w}"


def assert_same_formatted(df, con, sql: str, tolerance: float = 0.1):
    """Like ``assert_same`` for display strings: words and symbols exactly, digits as numbers.

    Sums of doubles taken in different orders can straddle a rounding
    boundary, so printed numbers may differ by one unit in their last digit.
    """
    import re
    want = sorted(tuple(str(v) for v in r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(str(v) for v in r) for r in df.collect())
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    number = re.compile(r"-?[0-9][0-9,]*\.?[0-9]*")
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert number.sub("#", a) == number.sub("#", b), (a, b)
            for x, y in zip(number.findall(a), number.findall(b)):
                assert abs(float(x.replace(",", "")) - float(y.replace(",", ""))) <= tolerance + 1e-9, (a, b)
