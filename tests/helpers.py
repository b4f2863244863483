"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

SERVICE_VIEWS = ["delivery_orders", "app_users", "restaurants", "ab_assignments", "order_exports"]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SERVICE_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_frames(con: duckdb.DuckDBPyConnection, frames: dict) -> duckdb.DuckDBPyConnection:
    """Register pandas frames as views (for tests that build their own rows)."""
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def same_rows(expected: list[tuple], actual: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on floats."""
    if len(expected) != len(actual):
        return False, f"row counts differ: {len(expected)} != {len(actual)}"
    for a, b in zip(expected, actual):
        if len(a) != len(b):
            return False, f"widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > rel * max(1.0, abs(x)):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    return [c[0] for c in res.description], rows(res.fetchall())
