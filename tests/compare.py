"""Compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

LANDED_TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_order_lines", "landing_files")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, bool) or v is None:
        return ("v", v)
    if isinstance(v, Decimal):
        return ("n", v)
    if isinstance(v, (int,)):
        return ("n", Decimal(v))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _sort_key(row):
    return tuple((k, "" if x is None else repr(x)) for k, x in row)


def _same(a, b, rel=1e-9) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if "f" in (ka, kb):
        fa, fb = float(va), float(vb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return va == vb


def assert_same_rows(spark_df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()):
    cols, expected = duck_rows(data_dir, sql)
    got_cols = [c for c in spark_df.columns if c not in ignore]
    assert got_cols == [c for c in cols if c not in ignore], (got_cols, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(_norm(r[c]) for c in got_cols) for r in spark_df.collect()]
    exp = [tuple(_norm(r[i]) for i in keep) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        # float cells may sort differently in their last digits; compare by position
        assert all(_same(x, y) for x, y in zip(g, e)), f"\n spark  {g}\n duckdb {e}"
