"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

``reference_sql(name)`` returns the text of ``<name>.sql`` in this folder, or
for the pipelines that report row counts, SQL composed from those files. The
SQL reads the tables under their own names (``sale_records``, ``fact_sales``,
``dim_*``) registered as views.
"""

from __future__ import annotations

import re
from pathlib import Path

from starmart.schemas import MART_TABLES, STAR_TABLES

_HERE = Path(__file__).resolve().parent


def _file_sql(name: str) -> str:
    """A file's SQL; ``{other}`` in it stands for the query ``other``."""
    return re.sub(r"\{([a-z_]+)\}", lambda m: f"(\n{_file_sql(m[1])}\n)", (_HERE / f"{name}.sql").read_text())


def row_counts_sql(tables: list[str], star_from_records: bool = False) -> str:
    """(table_name, row_count) of each listed query's result. With
    ``star_from_records`` the star tables are first rebuilt from
    sale_records, so marts count over that star instead of the stored one."""
    parts = []
    for name in tables:
        body = "SELECT * FROM sale_records" if name == "flat_sales" else _file_sql(name)
        parts.append(f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (\n{body}\n)")
    union = "\nUNION ALL\n".join(parts)
    if not star_from_records:
        return union
    ctes = ",\n".join(f"{t} AS (\n{_file_sql(t)}\n)" for t in STAR_TABLES)
    return f"WITH {ctes}\n{union}"


_COMPOSED = {
    "build_star_schema": lambda: row_counts_sql(STAR_TABLES),
    "publish_sales_marts": lambda: row_counts_sql(MART_TABLES),
    "run_sales_etl": lambda: row_counts_sql(["flat_sales"] + STAR_TABLES + MART_TABLES, star_from_records=True),
}


def reference_sql(name: str) -> str:
    if name in _COMPOSED:
        return _COMPOSED[name]()
    return _file_sql(name)


def available() -> list[str]:
    return sorted({p.stem for p in _HERE.glob("*.sql")} | set(_COMPOSED))
