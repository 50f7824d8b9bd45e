"""Key-range slicing and DDL of the JDBC connector.

No database runs in the tests: the slice clauses are plain SQL predicates, so
they are checked by evaluating them with Spark over the fact table itself.
"""

import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from starmart.sources import jdbc


def _slice_counts(df, preds):
    hits = sum(F.when(F.expr(p), 1).otherwise(0) for p in preds)
    return df.select(hits.alias("hits")).groupBy("hits").count().collect()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("slices", [1, 2, 7, 64])
def test_every_row_in_exactly_one_slice(spark, scale, slices):
    fact = spark.read.parquet(os.path.join(data_dir(scale), "fact_sales.parquet"))
    lo, hi = fact.agg(F.min("sale_id"), F.max("sale_id")).first()
    preds = jdbc.key_range_predicates("sale_id", lo, hi, slices)
    assert preds[-1] == "sale_id IS NULL"
    assert [r.asDict() for r in _slice_counts(fact, preds)] == [{"hits": 1, "count": fact.count()}]
    if slices > 7:
        return
    # Each slice's rows, added up, are the table: the split loses and repeats nothing.
    parts = [fact.where(F.expr(p)) for p in preds]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert union.exceptAll(fact).isEmpty() and fact.exceptAll(union).isEmpty()


def test_values_outside_bounds_still_land_in_a_slice(spark):
    df = spark.createDataFrame([(v,) for v in [-5, 0, 1, 5, 9, 10, 50, None, None]], "k long")
    preds = jdbc.key_range_predicates("k", 1, 10, 3)
    assert len(preds) == 4
    assert [r.asDict() for r in _slice_counts(df, preds)] == [{"hits": 1, "count": 9}]


def test_more_slices_than_keys(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 2, 3, 10, None]], "k long")
    preds = jdbc.key_range_predicates("k", 1, 10, 100_000)
    assert len(preds) == 11
    assert [r.asDict() for r in _slice_counts(df, preds)] == [{"hits": 1, "count": 6}]


def test_single_value_range():
    assert jdbc.key_range_predicates("k", 4, 4, 8) == ["k IS NOT NULL", "k IS NULL"]
    with pytest.raises(ValueError):
        jdbc.key_range_predicates("k", 1, 2, 0)


def test_foreign_key_statements_cover_six_keys():
    stmts = jdbc.foreign_key_statements()
    adds = [s for s in stmts if " ADD CONSTRAINT " in s]
    assert len(adds) == 6
    for column, dim in [("date_id", "dim_date"), ("customer_id", "dim_customer"), ("product_id", "dim_product"),
                        ("store_id", "dim_store"), ("supplier_id", "dim_supplier"), ("seller_id", "dim_seller")]:
        assert any(f"FOREIGN KEY ({column}) REFERENCES {dim} ({column})" in s for s in adds)
    # Each constraint is dropped before it is added, so a rerun succeeds.
    assert all(" DROP CONSTRAINT IF EXISTS " in a for a in stmts[0::2])


def test_replacing_a_table_truncates_and_appends(spark, monkeypatch):
    """No path uses Spark's overwrite mode, which may drop the table."""
    done = []
    monkeypatch.setattr(jdbc, "run_statements", lambda spark, conn, statements: done.extend(statements))
    monkeypatch.setattr(jdbc, "append_table", lambda df, conn, table, batch_size=0: done.append(f"append {table}") or df.count())
    mart = spark.range(3)
    assert jdbc.publish_mart(mart, None, "report") == 3 and jdbc.publish_mart(mart.limit(0), None, "report") == 0
    assert done == ["TRUNCATE TABLE report", "append report"]
