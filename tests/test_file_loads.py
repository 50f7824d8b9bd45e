"""Loading sale files: headers, file identity, appending loads and resumed runs.
All sale records here are made up for the tests."""

import csv
import glob
import os

import pytest

from starmart import etl, jobs
from starmart.plans.star import typed_sale_records
from starmart.schemas import MART_SORT_KEYS, MART_TABLES, RAW_FIELDS, STAR_TABLES
from starmart.sources.tables import  read_table, write_table


def sale(number, **fields):
    base = {
        "id": number, "sale_date": "5/17/2021", "sale_customer_id": number, "sale_seller_id": 1, "sale_product_id": 1,
        "sale_quantity": 2, "product_price": "1.50", "sale_total_price": "3.00", "store_name": "North",
        "supplier_name": "Acme", "customer_first_name": "Ann", "product_description": 'two\nlines, "quoted"',
    }
    return {**base, **fields}


def write_csv(path, sales, header=RAW_FIELDS):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        writer = csv.writer(out)
        writer.writerow(header)
        writer.writerows([[s.get(c, "") for c in RAW_FIELDS] for s in sales])
    return path


def ids(df, column="sale_id"):
    return sorted(r[0] for r in df.select(column).collect())


def test_resume_notices_a_rewritten_file(spark, scratch):
    path = write_csv(f"{scratch}/in/sales.csv", [sale(1), sale(2)])
    etl.run_sales_etl(spark, f"{scratch}/in/*.csv", f"{scratch}/out")
    size = os.path.getsize(path)
    write_csv(path, [sale(7), sale(8)])
    os.utime(path, (1_600_000_000, 1_600_000_000))
    assert os.path.getsize(path) == size
    etl.resume_sales_etl(spark, f"{scratch}/in/*.csv", f"{scratch}/out")
    assert ids(read_table(spark, f"{scratch}/out", "fact_sales")) == [7, 8]
    assert ids(read_table(spark, f"{scratch}/out", "flat_sales"), "id") == [7, 8]
    assert ids(read_table(spark, f"{scratch}/out", "report_customer_sales"), "customer_id") == [7, 8]


def test_published_marts_are_filled_and_sorted(spark, scratch):
    out = f"{scratch}/out"
    sales = [sale(n, sale_total_price=f"{n}.00", customer_first_name="") for n in (2, 3, 1)]
    etl.run_sales_etl(spark, write_csv(f"{scratch}/a/sales.csv", sales), out)
    for name in MART_TABLES:
        mart = read_table(spark, out, name)
        rows = mart.collect()
        assert rows and all(v is not None for r in rows for v in r), name
        keys = [tuple(r[k] for k in MART_SORT_KEYS[name]) for r in rows]
        assert keys == sorted(keys), name

    for name in STAR_TABLES:
        write_table(read_table(spark, out, name).limit(0), f"{scratch}/empty", name)
    counts = etl.publish_sales_marts(spark, f"{scratch}/empty", out)
    assert counts["report_customer_sales"] == 0
    assert ids(read_table(spark, out, "report_customer_sales"), "customer_id") == [1, 2, 3]


def test_validation_keeps_what_was_read(spark, scratch):
    write_csv(f"{scratch}/in/sales.csv", [sale(1), sale(2, sale_customer_id="n/a")])
    etl.convert_sale_files(spark, f"{scratch}/in", scratch)
    counts = dict(jobs.validate_sale_records(spark, scratch, f"{scratch}/checked").collect())
    assert (counts["missing_customer_id"], counts["unparsed_value"]) == (1, 1)
    bad = read_table(spark, f"{scratch}/checked", "quarantined_sale_records").collect()
    assert [(r["id"], r["sale_customer_id"], r["broken_rules"]) for r in bad] == [
        ("2", "n/a", ["missing_customer_id", "unparsed_value"])
    ]
    good = read_table(spark, f"{scratch}/checked", "accepted_sale_records")
    assert good.collect() == typed_sale_records(read_table(spark, scratch, "sale_records").where("id = '1'")).collect()
