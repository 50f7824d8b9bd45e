"""Batch pipelines: sale CSV files -> typed flat table -> star schema -> marts.

Every step reads its input from storage, writes whole tables to staging
folders and renames them into place, so a table under its real name is always
complete. Steps report the rows they wrote as (table_name, row_count).

``run_sales_etl`` chains the three steps into one output folder. After each
step it records a marker naming the input it was built from; with
``resume=True`` a later run skips the steps whose marker matches the current
input, so a run stopped part-way is finished without redoing completed work.
Each step's tables are a pure function of its input, so a redone step writes
the same tables again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.audits import StarIntegrityError, assert_dimension_keys, assert_foreign_keys
from starmart.plans import marts, star
from starmart.schemas import DIMENSION_TABLES, MART_SORT_KEYS, MART_TABLES, STAR_TABLES
from starmart.sources.csv import read_sale_csv
from starmart.sources.tables import (
    discard_staging,
    files_fingerprint,
    path_exists,
    read_table,
    read_text,
    stage_table,
    swap_in,
    table_path,
    write_table_counted,
    write_text,
)

COUNTS_SCHEMA = "table_name string, row_count bigint"
FLAT_TABLE = "flat_sales"
RAW_COPY_TABLE = "sale_records"


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], COUNTS_SCHEMA)


# --- ingest -----------------------------------------------------------------

def convert_sale_files(spark: SparkSession, source: str | list[str], target: str) -> dict[str, int]:
    """Copy the multi-line CSV files once into a Parquet table of raw text
    records (``sale_records``) that later jobs read in parallel splits."""
    _, rows = write_table_counted(read_sale_csv(spark, source), target, RAW_COPY_TABLE)
    return {RAW_COPY_TABLE: rows}


def ingest_sale_files(spark: SparkSession, source: str | list[str], target: str) -> dict[str, int]:
    """Read the CSV files under ``source``, type them and replace the flat
    table in ``target``; returns {'flat_sales': rows loaded}."""
    flat = star.typed_sale_records(read_sale_csv(spark, source))
    _, rows = write_table_counted(flat, target, FLAT_TABLE)
    return {FLAT_TABLE: rows}


def ingest_raw_table(spark: SparkSession, raw: DataFrame, target: str) -> dict[str, int]:
    """``ingest_sale_files`` for raw records already in a table (for example
    the Parquet copy made by ``convert_sale_files``)."""
    _, rows = write_table_counted(star.typed_sale_records(raw), target, FLAT_TABLE)
    return {FLAT_TABLE: rows}


# --- star -------------------------------------------------------------------

def build_star_schema(spark: SparkSession, flat_folder: str, star_folder: str) -> dict[str, int]:
    """Build the six dimensions and the fact from the stored flat table.

    All seven tables are staged first; the dimension keys (unique, not NULL)
    and the fact's foreign keys are checked on the staged copies, and only
    then are the tables switched in. A failed check leaves every earlier table
    as it was.
    """
    flat = read_table(spark, flat_folder, FLAT_TABLE)
    builders = {
        "dim_date": star.dim_date,
        "dim_customer": star.dim_customer,
        "dim_product": star.dim_product,
        "dim_seller": star.dim_seller,
        "dim_store": star.dim_store,
        "dim_supplier": star.dim_supplier,
    }
    staged: dict[str, str] = {}
    counts: dict[str, int] = {}
    try:
        for name in DIMENSION_TABLES:
            staged[name], counts[name] = stage_table(builders[name](flat), star_folder, name)
        dims = {name: spark.read.parquet(staged[name]) for name in DIMENSION_TABLES}
        assert_dimension_keys(dims)
        # The fact looks its surrogate keys up in the staged dimensions, which
        # are small Parquet scans, instead of recomputing them.
        fact = star.fact_sales(flat, dims["dim_date"], dims["dim_store"], dims["dim_supplier"])
        staged["fact_sales"], counts["fact_sales"] = stage_table(fact, star_folder, "fact_sales")
        assert_foreign_keys(spark.read.parquet(staged["fact_sales"]), dims)
    except BaseException:
        for path in staged.values():
            discard_staging(spark, path)
        raise
    for name in STAR_TABLES:
        swap_in(spark, staged[name], table_path(star_folder, name))
    return {name: counts[name] for name in STAR_TABLES}


# --- marts ------------------------------------------------------------------

def publishable(df: DataFrame) -> DataFrame:
    """The published copy of a mart: NULL text as '' and NULL numbers as 0."""
    return df.na.fill("").na.fill(0)


def publish_sales_marts(spark: SparkSession, star_folder: str, mart_folder: str) -> dict[str, int]:
    """Build the six marts from the stored star and publish each, sorted by
    its key. A mart that comes out empty is not published and its earlier
    table stays; its count is reported as 0. The fact is read once: its sums
    are stored while the marts are built, and removed afterwards."""
    tables = {name: read_table(spark, star_folder, name) for name in STAR_TABLES}
    with all_marts(tables, mart_folder) as built:
        return {name: publish_mart(built[name], mart_folder, name) for name in MART_TABLES}


@contextmanager
def all_marts(star_tables: dict[str, DataFrame], folder: str) -> Iterator[dict[str, DataFrame]]:
    """The six marts, from sums of the fact that lie in ``folder`` for as long as
    the block runs."""
    fact = star_tables["fact_sales"]
    sums, _ = stage_table(marts.fact_totals(fact), folder, "fact_totals", ["grain"])
    try:
        yield marts.build_marts(fact.sparkSession.read.parquet(sums), star_tables)
    finally:
        discard_staging(fact.sparkSession, sums)


def publish_mart(mart: DataFrame, mart_folder: str, name: str) -> int:
    """Replace the published table of one mart, unless the new one is empty;
    returns the number of its rows."""
    spark = mart.sparkSession
    staging, rows = stage_table(publishable(mart), mart_folder, name, MART_SORT_KEYS[name])
    if rows == 0:
        discard_staging(spark, staging)
    else:
        swap_in(spark, staging, table_path(mart_folder, name))
    return rows


# --- the whole chain --------------------------------------------------------

STEPS = ("ingest", "star", "marts")
STEP_TABLES = {"ingest": [FLAT_TABLE], "star": STAR_TABLES, "marts": []}


def _held(target: str) -> str:
    """Where the flat table waits until the star built from it has passed its checks."""
    return f"{target.rstrip('/')}/_etl_state"


def _marker_path(target: str, step: str) -> str:
    return f"{_held(target)}/{step}.json"


def _completed(spark: SparkSession, target: str, step: str, fingerprint: str) -> dict[str, int] | None:
    text = read_text(spark, _marker_path(target, step))
    if text is None:
        return None
    marker = json.loads(text)
    if marker.get("input") != fingerprint:
        return None
    counts = marker["counts"]
    for name in STEP_TABLES[step] or [n for n, c in counts.items() if c]:
        held = step == "ingest" and path_exists(spark, table_path(_held(target), name))
        if not held and not path_exists(spark, table_path(target, name)):
            return None
    return {k: int(v) for k, v in counts.items()}


def _build_checked_star(spark: SparkSession, target: str) -> dict[str, int]:
    """Build the star from the waiting flat table, then publish that table too.
    A stopped run may have published it already."""
    held = table_path(_held(target), FLAT_TABLE)
    if not path_exists(spark, held):
        return build_star_schema(spark, target, target)
    counts = build_star_schema(spark, _held(target), target)
    swap_in(spark, held, table_path(target, FLAT_TABLE))
    return counts


def run_sales_etl(spark: SparkSession, source: str | list[str], target: str, resume: bool = False) -> dict[str, int]:
    """CSV files of ``source`` (a folder, a glob or a list of them) -> flat
    table, star and marts in ``target``.

    Returns the rows written per table: the flat table, the seven star tables
    and the six marts (an empty mart is listed with 0). Key checks run before
    any table is replaced. With ``resume`` completed steps of an earlier
    run on the same input are kept instead of redone.
    """
    fingerprint = files_fingerprint(spark, source)
    runners = {
        "ingest": lambda: ingest_sale_files(spark, source, _held(target)),
        "star": lambda: _build_checked_star(spark, target),
        "marts": lambda: publish_sales_marts(spark, target, target),
    }
    counts: dict[str, int] = {}
    redo = not resume
    for i, step in enumerate(STEPS):
        done = None if redo else _completed(spark, target, step, fingerprint)
        if done is None:
            # A redone step may change what later steps read, so they are
            # redone too; their markers are voided before any table changes.
            redo = True
            for later in STEPS[i:]:
                write_text(spark, _marker_path(target, later), json.dumps({"input": None}))
            done = runners[step]()
            write_text(spark, _marker_path(target, step), json.dumps({"input": fingerprint, "counts": done}))
        counts.update(done)
    return counts


def resume_sales_etl(spark: SparkSession, source: str | list[str], target: str) -> dict[str, int]:
    """Finish a run of ``run_sales_etl`` that stopped part-way.

    Tables left missing, stale or half-written by the stopped run are
    rebuilt; staging folders it left behind are never read. The result equals
    one uninterrupted run on the same input.
    """
    return run_sales_etl(spark, source, target, resume=True)


__all__ = [
    "StarIntegrityError",
    "build_star_schema",
    "convert_sale_files",
    "counts_frame",
    "ingest_raw_table",
    "ingest_sale_files",
    "publish_sales_marts",
    "publishable",
    "resume_sales_etl",
    "run_sales_etl",
]
