"""Compare Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("weather_records", "device_profiles", "window_writes", "stream_progress", "events")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", round(v.timestamp() * 1_000_000))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, 0 if math.isnan(v) else round(v, 6)))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or abs(a - b) < 1e-12
    return a == b


def assert_same_rows(spark_rows, sql_rows, rel: float = 1e-9, columns=None) -> None:
    """Multiset equality of two row lists, floats within relative ``rel``."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row widths differ at {i}: {a} vs {b}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _close(x, y, rel), f"row {i} column {name}: spark {x!r} vs sql {y!r}\n{a}\n{b}"


def compare_query(spark, fn, sql: str, folder: str, rel: float = 1e-9) -> int:
    df = fn(spark, folder)
    spark_rows = df.collect()
    cols, sql_rows = duckdb_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(spark_rows, sql_rows, rel, df.columns)
    return len(spark_rows)
