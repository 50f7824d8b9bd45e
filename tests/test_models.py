"""Customer segments and revenue forecast against brute-force versions."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir

from starmart.plans import models

SEASONAL_MIN = models.SEASONAL_MIN_MONTHS


def _read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _forecast_by_hand(fact: pd.DataFrame, products: pd.DataFrame, dates: pd.DataFrame, horizon: int) -> dict:
    f = fact.dropna(subset=["product_id", "date_id"])
    f = f.merge(products[["product_id", "category"]], on="product_id").merge(
        dates[["date_id", "year", "month"]], on="date_id"
    )
    f["m"] = f["year"] * 12 + f["month"] - 1
    f["rev"] = f["total_price"].astype(float)
    monthly = f.groupby(["category", "m"], dropna=False)["rev"].sum(min_count=1).fillna(0.0)
    last = int(f["m"].max())
    out = {}
    for cat, grp in monthly.groupby(level=0, dropna=False):
        series = grp.droplevel(0)
        first = int(series.index.min())
        ms = np.arange(first, last + 1)
        y = np.array([series.get(m, 0.0) for m in ms], dtype=float)
        t = (ms - first).astype(float)
        n = len(y)
        if n > 1:
            slope, intercept = np.polyfit(t, y, 1)
        else:
            slope, intercept = 0.0, y[0]
        index = {}
        if n >= SEASONAL_MIN:
            fitted = intercept + slope * t
            raw = {}
            for cm in range(1, 13):
                sel = (ms % 12 + 1) == cm
                if sel.any():
                    tr = fitted[sel].sum()
                    raw[cm] = y[sel].sum() / tr if tr > 0 else None
            vals = [v for v in raw.values() if v is not None]
            mean = sum(vals) / len(vals) if vals else None
            index = {cm: (v / mean if (v is not None and mean and mean > 0) else None) for cm, v in raw.items()}
        for h in range(1, horizon + 1):
            m = last + h
            trend = intercept + slope * (t[-1] + h)
            si = index.get(m % 12 + 1)
            si = 1.0 if si is None else si
            key = (None if pd.isna(cat) else cat, h)
            out[key] = (m // 12, m % 12 + 1, max(trend * si, 0.0), trend, si, n)
    return out


def _check_forecast(spark, fact, products, dates, horizon=3):
    got = models.revenue_forecast(fact, products, dates, horizon).collect()
    want = _forecast_by_hand(fact.toPandas(), products.toPandas(), dates.toPandas(), horizon)
    assert len(got) == len(want)
    for r in got:
        year, month, forecast, trend, si, n = want[(r.product_category, r.horizon)]
        assert (r.year, r.month, r.history_months) == (year, month, n)
        assert r.seasonal_index == pytest.approx(si, rel=1e-9, abs=1e-9)
        assert r.trend_revenue == pytest.approx(trend, abs=0.011)
        assert r.forecast_revenue == pytest.approx(forecast, abs=0.011)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_matches_brute_force_on_tables(spark, folder):
    base = data_dir(folder)
    _check_forecast(spark, _read(spark, base, "fact_sales"), _read(spark, base, "dim_product"), _read(spark, base, "dim_date"))


def test_forecast_small_odd_input(spark):
    # Made up for the test: a NULL category, a category with one month of sales,
    # a gap month, a NULL price and a sale whose product is unknown.
    dates = [(i + 1, dt.date(2021 + i // 12, i % 12 + 1, 1), 1, i % 12 + 1, 2021 + i // 12, 1) for i in range(30)]
    dates_df = spark.createDataFrame(dates, "date_id long, full_date date, day int, month int, year int, quarter int")
    products_df = spark.createDataFrame(
        [(1, "A"), (2, None), (3, "B")], "product_id long, category string"
    )
    rows = []
    sid = 0
    for d in range(1, 31):
        if d == 5:
            continue
        sid += 1
        rows.append((sid, d, 1, 100.0 + 10 * d + (d % 12) * 3))
        sid += 1
        rows.append((sid, d, 2, 50.0 if d % 3 else None))
    rows.append((sid + 1, 30, 3, 75.0))
    rows.append((sid + 2, 30, 99, 10.0))
    rows.append((sid + 3, None, 1, 10.0))
    fact_df = spark.createDataFrame(rows, "sale_id long, date_id long, product_id long, total_price double").selectExpr(
        "sale_id", "date_id", "product_id", "cast(total_price as decimal(10,2)) as total_price"
    )
    _check_forecast(spark, fact_df, products_df, dates_df, horizon=4)


def test_segments_recover_separated_groups(spark):
    # Made-up customers in three well separated groups: rare small buyers long
    # ago, regular mid buyers, and frequent big buyers on the last date.
    dates = spark.createDataFrame(
        [(i, dt.date(2023, 1, 1) + dt.timedelta(days=i)) for i in range(1, 366)], "date_id long, full_date date"
    )
    rows, sid = [], 0
    for c in range(30):
        group = c % 3
        n, price, day = [(1, 5.0, 10), (5, 50.0, 200), (25, 500.0, 365)][group]
        for j in range(n):
            sid += 1
            rows.append((sid, c, day - (j % 3), price + c % 2))
    fact = spark.createDataFrame(rows, "sale_id long, customer_id long, date_id long, total_price double").selectExpr(
        "sale_id", "customer_id", "date_id", "cast(total_price as decimal(10,2)) as total_price"
    )
    got = models.customer_segments_kmeans(fact, dates, k=3).toPandas()
    by_group = got.assign(group=got["customer_id"] % 3).groupby("group")["segment"].agg(["nunique", "first"])
    assert (by_group["nunique"] == 1).all()
    assert list(by_group["first"]) == [1, 2, 3]
