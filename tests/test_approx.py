"""Approximate answers stay within their stated error bounds of exact answers
computed by brute force in DuckDB."""

import math

import pytest

import compare
from conftest import data_dir
from starmart import jobs

TYPED_CUSTOMER_ID = (
    "CASE WHEN regexp_full_match(regexp_replace(regexp_replace(sale_customer_id, '^\\s+|\\s+$', '', 'g'), "
    "'[.][0-9]*$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(sale_customer_id, "
    "'^\\s+|\\s+$', '', 'g'), '[.][0-9]*$', '') AS BIGINT) END"
)


def _within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_customers_per_country(spark, scale):
    folder = data_dir(scale)
    got = {r[0]: r[1] for r in jobs.approx_customers_per_country(spark, folder).collect()}
    _, exact = compare.duckdb_rows(
        folder,
        f"SELECT customer_country, count(DISTINCT {TYPED_CUSTOMER_ID}) FROM sale_records GROUP BY 1",
    )
    assert set(got) == {r[0] for r in exact}
    for country, n in exact:
        assert _within(got[country], n), (country, got[country], n)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_buyers_per_product(spark, scale):
    folder = data_dir(scale)
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_buyers_per_product(spark, folder).collect()}
    _, exact = compare.duckdb_rows(
        folder,
        "SELECT product_id, count(DISTINCT customer_id), count(*) FROM fact_sales "
        "WHERE product_id IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {r[0] for r in exact}
    for pid, buyers, facts in exact:
        assert got[pid][1] == facts
        assert _within(got[pid][0], buyers)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_price_quantiles(spark, scale):
    folder = data_dir(scale)
    got = {r[0]: r for r in jobs.approx_price_quantiles(spark, folder).collect()}
    _, rows = compare.duckdb_rows(
        folder,
        "SELECT p.category, CAST(f.total_price AS DOUBLE) FROM fact_sales f JOIN dim_product p USING (product_id) "
        "WHERE f.total_price IS NOT NULL",
    )
    by_cat = {}
    for cat, v in rows:
        by_cat.setdefault(cat, []).append(v)
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            lo, hi = max(1, target - math.floor(0.01 * n)), min(n, target + math.floor(0.01 * n))
            allowed = set(values[lo - 1:hi])
            assert got[cat][col] in allowed, (cat, col)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_heavy_products(spark, scale):
    folder = data_dir(scale)
    got = {r[0]: r[1] for r in jobs.approx_heavy_products(spark, folder).collect()}
    _, rows = compare.duckdb_rows(
        folder, "SELECT product_id, sum(quantity) FROM fact_sales WHERE product_id IS NOT NULL GROUP BY 1"
    )
    _, total = compare.duckdb_rows(folder, "SELECT sum(quantity) FROM fact_sales")
    u = total[0][0]
    for pid, units in rows:
        if units is None:
            continue
        if units >= 0.01 * u:
            assert pid in got
        if units < 0.009 * u:
            assert pid not in got
        if pid in got:
            assert abs(got[pid] - units) <= 0.001 * u
