"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import duckdb

from supportlens.sources.schemas import TABLE_NAMES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return (1, 0.0 if f == 0 else f)
    if isinstance(v, datetime):
        return (2, v.isoformat())
    return (3, str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 1:
        x, y = a[1], b[1]
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(expected: list[tuple], actual: list[tuple], rel: float = 1e-9) -> None:
    assert len(expected) == len(actual), f"row count {len(actual)} != expected {len(expected)}"
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=repr)
    bad = [(x, y) for x, y in zip(e, a) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: expected {bad[0][0]} got {bad[0][1]}"
