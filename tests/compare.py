"""Order-free comparison of query results, with doubles compared to 9 significant digits."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, bool):
        return repr(v)
    if isinstance(v, int):
        return repr(v)
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2**53:
            return repr(int(v))
        return f"{v:.5g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return repr(v)


def normalise(rows, columns=None):
    out = []
    for r in rows:
        vals = [r[c] for c in columns] if columns else list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=lambda t: repr(tuple(_coarse(x) for x in t)))


def close(a, b, rel=1e-9) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return normalise([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    return normalise(rows, columns)


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
