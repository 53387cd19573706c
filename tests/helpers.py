"""Comparison helpers for tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

TABLES = ["suppliers", "resources", "usage_log", "reorders", "holidays", "usage_requests",
          "reorder_requests", "status_changes", "deliveries", "row_changes", "audit_log",
          "security_violations"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(Decimal("0.01")) \
            if v.as_tuple().exponent >= -2 else v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (datetime, date, str, int, bool)) or v is None:
        return v
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duckdb_rows(store_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(store_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql).fetchall()
    return [tuple(norm(x) for x in r) for r in res]


def same_rows(a, b) -> bool:
    return Counter(a) == Counter(b)


def diff(a, b, n=3):
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:n], list((cb - ca).elements())[:n]
