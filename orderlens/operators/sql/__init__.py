"""Reference SQL (DuckDB dialect) stating what each query returns.

One file per query, named after it. The SQL reads views named after the
service's tables (``delivery_orders``, ``app_users``, ``restaurants``,
``ab_assignments``) and computes every rounded figure with integer
arithmetic, so it is an independent statement of each result that the tests
compare the Spark operators with.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
