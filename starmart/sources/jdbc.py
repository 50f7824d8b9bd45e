"""Relational databases over JDBC: parallel reads by key range, and star loads
that keep the target tables' declared definitions.

A connection is a ``Connection`` (URL plus driver properties such as user,
password and driver class). Reads are split into ``WHERE`` ranges that each
executor runs against the database on its own; writes insert from the
executors in batches. Only a few DDL statements (restoring foreign keys) run
on the driver, through the same JDBC driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import DIMENSION_TABLES, FOREIGN_KEYS, STAR_KEYS


@dataclass(frozen=True)
class Connection:
    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def options(self, **extra: str) -> dict[str, str]:
        return {**self.properties, **{k: str(v) for k, v in extra.items()}}


def key_range_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """``WHERE`` clauses that split ``column`` into ``slices`` contiguous ranges
    covering every value (values outside [lower, upper] fall in the first or
    last range) plus one clause for NULL, so each row matches exactly one."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    span = max(upper - lower + 1, 1)
    n = min(slices, span)
    bounds = [lower + (span * i) // n for i in range(1, n)]
    preds = []
    for i in range(n):
        lo = f"{column} >= {bounds[i - 1]}" if i > 0 else None
        hi = f"{column} < {bounds[i]}" if i < n - 1 else None
        parts = [p for p in (lo, hi) if p]
        preds.append(" AND ".join(parts) if parts else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_table(spark: SparkSession, conn: Connection, table: str, fetch_size: int = 10_000) -> DataFrame:
    """A whole table in one slice (for small dimension tables)."""
    return spark.read.format("jdbc").options(**conn.options(url=conn.url, dbtable=table, fetchsize=fetch_size)).load()


def read_by_key_ranges(
    spark: SparkSession, conn: Connection, table: str, key: str, slices: int, fetch_size: int = 10_000
) -> DataFrame:
    """Read ``table`` in parallel: one task per range of ``key``, plus one for
    rows whose key is NULL. The bounds come from one ``min``/``max`` query; the
    result holds every row once whatever ``slices`` is."""
    bounds = (
        spark.read.format("jdbc")
        .options(**conn.options(url=conn.url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"))
        .load()
        .first()
    )
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        preds = [f"{key} IS NULL"]
    else:
        preds = key_range_predicates(key, int(lo), int(hi), slices)
    return spark.read.jdbc(conn.url, table, predicates=preds, properties=conn.options(fetchsize=fetch_size))


def read_fact_sales(spark: SparkSession, conn: Connection, slices: int = 64) -> DataFrame:
    """The sales fact read in ``slices`` parallel ranges of ``sale_id``, rows
    with a NULL or repeated sale id included."""
    return read_by_key_ranges(spark, conn, "fact_sales", "sale_id", slices)


def truncate_statement(table: str, cascade: bool = False) -> str:
    """Removes every row of ``table`` and keeps its definition. ``cascade`` is for
    databases that ask for it where other tables refer to this one."""
    return f"TRUNCATE TABLE {table}{' CASCADE' if cascade else ''}"


def append_table(df: DataFrame, conn: Connection, table: str, batch_size: int = 10_000) -> int:
    """Insert ``df`` into an existing table, keeping its declared columns,
    widths and keys. Returns the rows inserted."""
    seen = Observation(f"rows_{table}")
    (
        df.observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.format("jdbc")
        .options(**conn.options(url=conn.url, dbtable=table, batchsize=batch_size))
        .mode("append")
        .save()
    )
    return int(seen.get["rows"])


def replace_table(df: DataFrame, conn: Connection, table: str, batch_size: int = 10_000) -> int:
    """Replace the rows of the existing ``table`` with ``df``. The table is
    truncated by a statement of its own and then appended to: Spark's overwrite
    mode drops and recreates tables of databases for which it knows no truncation."""
    run_statements(df.sparkSession, conn, [truncate_statement(table)])
    return append_table(df, conn, table, batch_size)


def run_statements(spark: SparkSession, conn: Connection, statements: list[str]) -> None:
    """Run DDL statements on the database from the driver (no data moves)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in conn.properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in conn.properties:
        jvm.java.lang.Class.forName(conn.properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        statement = connection.createStatement()
        for sql in statements:
            statement.execute(sql)
        statement.close()
    finally:
        connection.close()


def foreign_key_statements(table: str = "fact_sales") -> list[str]:
    """DDL that puts the fact's six foreign keys back, dropping any of the same
    name first so a rerun does not fail."""
    out = []
    for name, (column, dim) in FOREIGN_KEYS.items():
        out.append(f"ALTER TABLE {table} DROP CONSTRAINT IF EXISTS {name}")
        out.append(
            f"ALTER TABLE {table} ADD CONSTRAINT {name} FOREIGN KEY ({column}) REFERENCES {dim} ({STAR_KEYS[dim]})"
        )
    return out


def count_rows(spark: SparkSession, conn: Connection, table: str) -> int:
    found = (
        spark.read.format("jdbc")
        .options(**conn.options(url=conn.url, query=f"SELECT COUNT(*) AS n FROM {table}"))
        .load()
        .first()
    )
    return int(found["n"])


def write_star(spark: SparkSession, star: dict[str, DataFrame], conn: Connection) -> DataFrame:
    """Load the seven star tables into the database.

    All seven are emptied first (fact first, as it refers to the others), the
    six dimensions are appended under their declared definitions, the fact is
    loaded last and its foreign keys restored. Returns (table_name, row_count)
    with the counts read back from the database.
    """
    dims = DIMENSION_TABLES
    run_statements(spark, conn, [truncate_statement(name, cascade=True) for name in ["fact_sales", *dims]])
    for name in [*dims, "fact_sales"]:
        append_table(star[name], conn, name)
    run_statements(spark, conn, foreign_key_statements())
    counts = [(name, count_rows(spark, conn, name)) for name in [*dims, "fact_sales"]]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_mart(df: DataFrame, conn: Connection, table: str, batch_size: int = 1000, skip_empty: bool = True) -> int:
    """Replace a mart's rows in the database in insert batches of
    ``batch_size``. With ``skip_empty`` an empty input leaves the table as it
    is. Returns the rows written."""
    if skip_empty and df.isEmpty():
        return 0
    return replace_table(df, conn, table, batch_size)
