"""Joining the lookup tables back restores every dimension."""

import pytest

from conftest import data_dir
from starmart import jobs
from starmart.sources.tables import read_table


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_lookup_tables_restore_the_dimensions(spark, scratch, scale):
    folder = data_dir(scale)
    jobs.build_snowflake_schema(spark, folder, scratch)
    names = {t: {r.id: r for r in read_table(spark, scratch, t).collect()} for t in ("country", "city", "category", "brand")}

    def restored(row):
        row = row.asDict()
        for lookup in ("city", "country", "category", "brand"):
            if f"{lookup}_id" in row:
                found = names[lookup].get(row.pop(f"{lookup}_id"))
                row[lookup] = found and found.name
                if lookup == "city":
                    row["country_id"] = found and found.parent_id
        return row

    for table in ("dim_customer", "dim_product", "dim_seller", "dim_store", "dim_supplier"):
        got = [restored(r) for r in read_table(spark, scratch, table).collect()]
        expected = [r.asDict() for r in read_table(spark, folder, table).collect()]
        assert sorted(map(lambda r: sorted(r.items()), got), key=str) == sorted(map(lambda r: sorted(r.items()), expected), key=str)
