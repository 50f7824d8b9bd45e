"""Star-schema builders: typed flat sales -> six dimensions and the sales fact.

Every builder is a lazy DataFrame transformation over the typed flat table
(see ``typed_sale_records``). Dimensions are one aggregation each: the
attribute row of a key's first record in source order wins as a whole row.
Store and supplier are keyed by their exact name and get gapless ids in name
order; the date dimension numbers the distinct valid sale dates. The fact
keeps every record and looks up date, store and supplier ids in small stored
tables, which Spark broadcasts if their size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_field, us_date
from starmart.operators.dedup import first_by_order
from starmart.operators.materialize import materialize
from starmart.operators.ranking import global_rank
from starmart.schemas import (
    CUSTOMER_ATTRS,
    DIM_DATE_COLUMNS,
    FACT_COLUMNS,
    FLAT_NUMERIC_TYPES,
    PRODUCT_ATTRS,
    RAW_FIELDS,
    SELLER_ATTRS,
    SOURCE_FIELDS,
    STORE_ATTRS,
    SUPPLIER_ATTRS,
)


def typed_sale_records(raw: DataFrame, *more: Column, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """The flat sales table, or some ``fields`` of it: numeric fields parsed leniently,
    text and dates as read, source columns and any ``more`` columns kept. One output
    row per input record."""
    cols: list[Column] = []
    for c in fields:
        dtype = FLAT_NUMERIC_TYPES.get(c)
        cols.append(parse_field(c, dtype).alias(c) if dtype is not None else F.col(c))
    cols += [F.col(c) for c in SOURCE_FIELDS]
    return raw.select(*cols, *more)


def dim_date(flat: DataFrame) -> DataFrame:
    """One row per distinct valid sale date, ``date_id`` 1.. in date order."""
    dates = (
        flat.select(us_date("sale_date").alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    ranked = global_rank(dates, "full_date", "date_id", descending=False, dense=True)
    return ranked.select(
        "date_id",
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
    ).select(*DIM_DATE_COLUMNS)


def _natural_dimension(flat: DataFrame, id_col: str, key: str, attrs: dict[str, str | Column]) -> DataFrame:
    present = flat.where(F.col(id_col).isNotNull())
    one = first_by_order(present, [id_col], attrs)
    return one.withColumnRenamed(id_col, key).select(key, *attrs.keys())


def dim_customer(flat: DataFrame) -> DataFrame:
    """One row per non-NULL customer id, attributes from its first record."""
    return _natural_dimension(flat, "sale_customer_id", "customer_id", CUSTOMER_ATTRS)


def dim_product(flat: DataFrame) -> DataFrame:
    """One row per non-NULL product id; release and expiry dates parsed."""
    attrs: dict[str, str | Column] = dict(PRODUCT_ATTRS)
    attrs["release_date"] = us_date("product_release_date")
    attrs["expiry_date"] = us_date("product_expiry_date")
    return _natural_dimension(flat, "sale_product_id", "product_id", attrs)


def dim_seller(flat: DataFrame) -> DataFrame:
    """One row per non-NULL seller id."""
    return _natural_dimension(flat, "sale_seller_id", "seller_id", SELLER_ATTRS)


def _named_dimension(flat: DataFrame, name_col: str, key: str, attrs: dict[str, str]) -> DataFrame:
    """One row per exact name (NULL is one entity), id = 1 + names before it,
    NULL first, then by code point."""
    one = first_by_order(flat, [name_col], attrs).withColumnRenamed(name_col, "name")
    ranked = global_rank(one, "name", key, descending=False, nulls_first=True, dense=True)
    return ranked.select(key, "name", *attrs.keys())


def dim_store(flat: DataFrame) -> DataFrame:
    return _named_dimension(flat, "store_name", "store_id", STORE_ATTRS)


def dim_supplier(flat: DataFrame) -> DataFrame:
    return _named_dimension(flat, "supplier_name", "supplier_id", SUPPLIER_ATTRS)


def lookup_keys(flat: DataFrame) -> DataFrame:
    """(kind, value, id) of every sale date, store name and supplier name,
    numbered exactly as their dimensions number them. ``kind`` is ``date``,
    ``store`` or ``supplier``; dates are written year first.

    All three are found in one scan and numbered in one ranking: a kind's ids
    are its places in the common order, less those of the kinds before it.
    """
    day = us_date("sale_date").cast("string")
    found = F.explode(F.create_map(F.lit("date"), day, F.lit("store"), F.col("store_name"), F.lit("supplier"), F.col("supplier_name")))
    values = flat.select(found.alias("kind", "value")).distinct().where("kind <> 'date' or value is not null")
    ranked = materialize(global_rank(values.withColumn("_place", F.struct("kind", "value")), "_place", "_rank", descending=False, dense=True))
    first = ranked.groupBy(F.col("kind").alias("_kind")).agg(F.min("_rank").alias("_first"))
    return ranked.join(first, F.col("kind") == F.col("_kind")).select("kind", "value", (F.col("_rank") - F.col("_first") + 1).alias("id"))


def fact_sales(flat: DataFrame, dates: DataFrame, stores: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every record with its six keys and three measures; nothing dropped or merged.

    Date, store and supplier ids come from left joins on the parsed date and the
    exact names (``dates`` needs full_date and date_id, ``stores`` and
    ``suppliers`` name and their id). A NULL date or name never matches, so it
    gives a NULL key.
    """
    date_keys = dates.select(F.col("full_date").alias("_sale_day"), "date_id")
    store_keys = stores.select(F.col("name").alias("store_name"), "store_id")
    supplier_keys = suppliers.select(F.col("name").alias("supplier_name"), "supplier_id")
    records = flat.select(
        F.col("id").alias("sale_id"),
        us_date("sale_date").alias("_sale_day"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_name",
        "supplier_name",
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_quantity").alias("quantity"),
        F.col("product_price").alias("unit_price"),
        F.col("sale_total_price").alias("total_price"),
    )
    return (
        records.join(date_keys, "_sale_day", "left")
        .join(store_keys, "store_name", "left")
        .join(supplier_keys, "supplier_name", "left")
        .select(*FACT_COLUMNS)
    )


def fact_from_flat(flat: DataFrame, keys: DataFrame) -> DataFrame:
    """The fact alone, looking ids up in ``keys``: the stored ``lookup_keys``.
    Read from a table, their size is known, and Spark sends them to the facts
    instead of shuffling the facts by date and name."""
    stores, suppliers = (keys.where(F.col("kind") == k).select(F.col("value").alias("name"), F.col("id").alias(f"{k}_id")) for k in ("store", "supplier"))
    dates = keys.where("kind = 'date'").select(F.col("value").cast("date").alias("full_date"), F.col("id").alias("date_id"))
    return fact_sales(flat, dates, stores, suppliers)
