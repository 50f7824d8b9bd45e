from decimal import Decimal

import pytest

from starmart.functions.money import safe_ratio


def test_mean_rounds_the_exact_value(spark):
    # 10,000 sales at 1.01 and 10,001 at 1.00 average 1.00499975.
    rows = [(Decimal("20101.00"), 20001), (Decimal("-0.05"), 10), (Decimal("0.05"), 10), (Decimal("1.00"), 3), (Decimal("1.00"), 0), (None, 2), (Decimal("1.00"), None)]
    got = spark.createDataFrame(rows, "total decimal(28,2), n long").select(safe_ratio("total", "n").alias("m")).collect()
    assert [r.m for r in got] == [Decimal("1.00"), Decimal("-0.01"), Decimal("0.01"), Decimal("0.33"), None, None, None]
