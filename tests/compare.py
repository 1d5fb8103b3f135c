"""Helpers to compare Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["movies", "ratings", "title_fixes", "movie_csv_lines", "rating_arrivals"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalize(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = normalize(a), normalize(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    out = []
    for v in row:
        v = normalize(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, f"{float(v):+.6e}"))
        else:
            out.append((2, str(v)))
    return out


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if not ordered:
        spark_rows = sorted(spark_rows, key=sort_key)
        duck_rows = sorted(duck_rows, key=sort_key)
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            assert close(x, y), f"row {i} col {j}: spark {a} vs duckdb {b}"
