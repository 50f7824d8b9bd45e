"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "sale_records", "fact_sales", "dim_date", "dim_customer", "dim_product", "dim_seller",
    "dim_store", "dim_supplier",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = [tuple(r) for r in df.collect()]
    return cols, rows


def diff(spark_result, expected, limit: int = 5) -> list[str]:
    """Differences between two (columns, rows) results compared as multisets."""
    scols, srows = spark_result
    ecols, erows = expected
    problems = []
    if list(scols) != list(ecols):
        problems.append(f"columns differ: {scols} vs {ecols}")
        return problems
    s = sorted([tuple(_norm(v) for v in r) for r in srows], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in erows], key=_key)
    if len(s) != len(e):
        problems.append(f"row counts differ: {len(s)} vs {len(e)}")
    for a, b in zip(s, e):
        if len(problems) >= limit:
            break
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark {a}\n  sql   {b}")
    return problems
