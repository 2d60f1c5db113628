"""Result comparison for tests: bags of rows, floats within a tolerance, NaN equal to NaN."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

PROJECT_TABLES = ["edge_list", "adjacency", "points", "centroid_sets", "employees", "departments", "readings",
                  "raw_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET enable_progress_bar = false")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", v)
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp(), 6))
    if isinstance(v, dict):
        return ("list", tuple(norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    return ("str", v)


def _key(row):
    def coarse(n):
        if n[0] == "num":
            return ("num", n[1] if float(n[1]).is_integer() else float(f"{n[1]:.6g}"))
        if n[0] == "list":
            return ("list", tuple(coarse(x) for x in n[1]))
        return n
    return repr(tuple(coarse(n) for n in row))


def _close(a, b, rel=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_bag(actual, expected, rel: float = 1e-9) -> None:
    a = sorted((tuple(norm(v) for v in r) for r in actual), key=_key)
    b = sorted((tuple(norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
