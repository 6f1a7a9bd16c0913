"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in cur.fetchall()]


def assert_same_rows(df, con, sql, columns=None):
    columns = columns or df.columns
    got = Counter(spark_rows(df, columns))
    want = Counter(duck_rows(con, sql, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}")
    return sum(got.values())
