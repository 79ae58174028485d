"""Row comparison helpers: order-insensitive, floats compared with a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(data_dir):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, file)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def same_value(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], cols: list[str], rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            assert same_value(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n got {a}\nwant {b}"
