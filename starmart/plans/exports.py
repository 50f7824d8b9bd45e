"""Report marts in the forms that other stores load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import MART_SORT_KEYS


def _text(mart: DataFrame, column: str) -> Column:
    """Numbers as plain digits, doubles with exactly two decimals, text as it is."""
    value = F.col(column)
    return (value.cast("decimal(38,2)") if mart.schema[column].dataType.typeName() == "double" else value).cast("string")


def key_value_records(marts: dict[str, DataFrame]) -> DataFrame:
    """(record_key, field, value) for every filled field of the marts. A record's
    key is its mart's name, a colon and its id, or year and month
    (``2023-04``), where an unknown year or month is written as zeros."""

    def records(name: str, mart: DataFrame) -> DataFrame:
        keys = MART_SORT_KEYS[name]
        widths = {"year": 4, "month": 2}
        parts = [F.lpad(F.coalesce(F.col(k), F.lit(0)).cast("string"), widths[k], "0") if k in widths else F.col(k).cast("string") for k in keys]
        fields = F.create_map(*[x for c in mart.columns if c not in keys for x in (F.lit(c), _text(mart, c))])
        key = F.concat(F.lit(f"{name}:"), F.concat_ws("-", *parts))
        return mart.select(key.alias("record_key"), F.explode(fields).alias("field", "value")).where("value is not null")

    return reduce(DataFrame.unionAll, [records(name, mart) for name, mart in marts.items()])
