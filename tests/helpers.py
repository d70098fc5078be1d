"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def normalise(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 6)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows(values) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in values), key=_key)


def same_rows(got, expected) -> bool:
    g, e = rows(got), rows(expected)
    if len(g) != len(e):
        return False
    for x, y in zip(g, e):
        for a, b in zip(x, y):
            if a == b:
                continue
            if isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6):
                continue
            return False
    return True


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name).replace("'", "''")
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con
