"""Ranks and running totals equal one plain window over all rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.ranking import global_rank, running_total

SHARED = "A long prefix that every one of these names shares, number "


@pytest.fixture(scope="module")
def rows(spark, many_partitions):
    """A third of all rows share one value; some values are NULL."""
    def row(n):
        v = None if n % 50 == 0 else 7 if n % 3 == 0 else n * 7919 % 1000
        return (n, v, None if v is None else f"{SHARED}{v}", None if v is None else Decimal(v) / 4,
                None if v is None else dt.date(2020, 1, 1) + dt.timedelta(v), None if n % 11 == 0 else Decimal(n) / 100)

    data = [row(n) for n in range(3000)]
    return spark.createDataFrame(data, "id int, n int, name string, money decimal(18,2), day date, amount decimal(12,2)").repartition(6)


def same(got, expected):
    return sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("value", ["n", "name", "money", "day"])
@pytest.mark.parametrize("descending, nulls_first, dense", [(True, None, False), (False, None, True), (False, False, False), (True, True, True)])
def test_rank_equals_the_plain_window(rows, value, descending, nulls_first, dense):
    first = not descending if nulls_first is None else nulls_first
    direction = f"{'desc' if descending else 'asc'}_nulls_{'first' if first else 'last'}"
    plain = (F.dense_rank() if dense else F.rank()).over(Window.orderBy(getattr(F.col(value), direction)()))
    got = global_rank(rows, value, "place", descending, nulls_first, dense)
    assert dict(got.dtypes)["place"] == "bigint"
    assert same(got.select("id", "place"), rows.select("id", plain.alias("place")))


@pytest.mark.parametrize("order", ["n", "name", "money"])
@pytest.mark.parametrize("descending", [True, False])
def test_running_total_equals_the_plain_window(rows, order, descending):
    o = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    plain = F.sum("amount").over(Window.orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    got = running_total(rows, order, "amount", "total", descending)
    assert same(got.select("id", "total"), rows.select("id", plain.alias("total")))


def test_no_rows_give_no_ranks(rows):
    assert global_rank(rows.limit(0), "n", "place").collect() == []
