"""Row comparison between a Spark result and a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW = ("customers", "order_headers", "order_details", "products", "suppliers", "employees",
       "employee_territories", "territories", "categories", "shippers", "country_facts")


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
        return False
    return a == b


def assert_rows_match(spark_rows, duck_rows, columns, rel=1e-9):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        for name, x, y in zip(columns, a, b):
            assert _close(x, y, rel), f"column {name}: spark {x!r} vs sql {y!r} in {a} / {b}"


def compare_with_sql(df, sql: str, sf_dir: str, rel: float = 1e-9):
    con = duck(sf_dir)
    expected = con.sql(sql)
    assert [c.lower() for c in expected.columns] == [c.lower() for c in df.columns], (
        f"columns differ: {df.columns} vs {expected.columns}")
    assert_rows_match([tuple(r) for r in df.collect()], expected.fetchall(), df.columns, rel)
