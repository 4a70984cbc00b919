"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["merchant_months", "category_groups", "segment_assignments", "ledger_deliveries", "account_closures"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, con, sql, rel=1e-9, abs_tol=1e-6):
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert [n.lower() for n in names] == [c.lower() for c in cols], (names, cols)
    ref = [tuple(_norm(v) for v in r) for r in ref]
    assert len(got) == len(ref), f"row count {len(got)} != reference {len(ref)}"
    got.sort(key=_sort_key)
    ref.sort(key=_sort_key)
    for g, r in zip(got, ref):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, r)), f"\n got {g}\n ref {r}"
