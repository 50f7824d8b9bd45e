"""Customer versions equal a plain walk through each customer's records."""

import datetime as dt
from itertools import groupby

import pytest

from starmart.plans.history import customer_versions
from starmart.schemas import CUSTOMER_ATTRS


@pytest.mark.parametrize("changes_every", [1, 40, 10_000])
def test_versions_of_a_customer_with_most_records(spark, many_partitions, changes_every):
    start = dt.datetime(2024, 1, 1)
    # Customer 5 holds most records, spread over several partitions.
    records = [
        (None if n % 97 == 0 else 5 if n % 10 else n % 30, [None, "Ann", "Bo"][n // changes_every % 3], start + dt.timedelta(hours=n // 10), "a.csv", n)
        for n in range(4000)
    ]
    flat = spark.createDataFrame(records, "sale_customer_id long, customer_first_name string, src_mtime timestamp, src_file string, src_row long")
    missing = [src for src in CUSTOMER_ATTRS.values() if src != "customer_first_name"]
    flat = flat.selectExpr("*", *[f"cast(null as {'int' if src == 'customer_age' else 'string'}) {src}" for src in missing])

    expected = []
    known = sorted((r for r in records if r[0] is not None), key=lambda r: (r[0], r[4]))
    for customer, own in groupby(known, key=lambda r: r[0]):
        firsts = [next(run) for _, run in groupby(own, key=lambda r: r[1])]
        for i, first in enumerate(firsts):
            later = firsts[i + 1][2] if i + 1 < len(firsts) else None
            expected.append((customer, i + 1, first[1], first[2], later, later is None))
    got = customer_versions(flat).select("customer_id", "version", "first_name", "valid_from", "valid_to", "is_current")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == expected
