"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "shop_orders", "order_lines", "products", "aisles", "departments", "shelf_prices", "cart_requests",
    "rule_exports", "segment_rule_exports", "scenarios", "segment_strategies",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_match(spark_rows, duck_rows, columns, rel: float = 1e-6) -> tuple[bool, str]:
    """Multiset comparison after rounding nothing: rows are sorted, then compared cell by cell
    with a relative tolerance on numbers."""
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=lambda r: _sortable(r))
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=lambda r: _sortable(r))
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel):
            return False, f"row {i}: spark {x} != sql {y}"
    return True, ""


def _sortable(row):
    def one(x):
        if x is None:
            return (1, 0)
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (0, round(float(x), 6))
        if isinstance(x, tuple):
            return (0, repr(x))
        return (0, x)

    return tuple(one(x) for x in row)


def check(spark_df, con, sql: str, rel: float = 1e-6):
    columns = spark_df.columns
    spark_rows = spark_df.collect()
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert names == columns, f"columns {columns} != sql {names}"
    ok, msg = rows_match(spark_rows, duck_rows, columns, rel)
    assert ok, msg
    return len(spark_rows)
