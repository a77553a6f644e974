"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("tx_lines", "block_lines", "contract_lines", "scam_registry", "receipt_lines", "watched_tx_lines",
          "scam_file_lines", "scam_status_changes")


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal(1))) if v == v.to_integral_value() else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", v)
    if isinstance(v, int):
        return ("dec", str(v))
    if isinstance(v, datetime.datetime):
        return ("date", v.date().isoformat()) if v.time() == datetime.time(0) else ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def _close(a, b, rel=1e-9):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "float":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "float" and b[0] == "dec":
        return math.isclose(a[1], float(b[1]), rel_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "dec" and b[0] == "float":
        return math.isclose(float(a[1]), b[1], rel_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def _sort_key(row):
    return tuple(repr(x) for x in row)


def assert_same(df, sql: str, tables_dir: str, ordered: bool = True, rel: float = 1e-9):
    """The Spark DataFrame and the SQL statement give the same rows and
    column names; row order is compared when ``ordered``."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row {i}: {g} != {w}"
    return len(got)
