"""Compare a Spark result with DuckDB running the reference SQL on the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tests.conftest import TABLES


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, decimal.Decimal):
        return (2, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, format(decimal.Decimal(repr(v)).quantize(decimal.Decimal("1e-6")).normalize(), "f"))
    if isinstance(v, int):
        return (2, format(decimal.Decimal(v).normalize(), "f"))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = duck_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    want = sorted(tuple(_norm(v) for v in r) for r in expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
