"""The star as a snowflake: repeated texts of the dimensions in lookup tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import global_rank

LOOKUPS = ["country", "city", "category", "brand"]


def _texts(*columns: tuple[DataFrame, str]) -> DataFrame:
    named = [table.select(F.col(column).alias("name")) for table, column in columns]
    return reduce(DataFrame.unionAll, named).where("name is not null").distinct()


def _numbered(texts: DataFrame) -> DataFrame:
    ranked = global_rank(texts, "name", "id", descending=False, dense=True)
    return ranked.select("id", "name", F.lit(None).cast("long").alias("parent_id"))


def build_snowflake(star: dict[str, DataFrame], stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Write four lookup tables (id, name, parent_id) and the five dimensions
    with ids in place of the texts; return the rows of all lookup tables with
    their table's name.

    ``stored`` writes a table under a name, replacing an earlier one, and reads
    it back. Countries are shared by customers, sellers, stores and suppliers,
    cities belong to a country (``parent_id``). Ids run from 1 in code point
    order, those of cities by country first. A city without a name, or without
    a country, is kept; a place with neither has no id.
    """
    customers, products, sellers, stores, suppliers = (star[f"dim_{n}"] for n in ("customer", "product", "seller", "store", "supplier"))
    country = stored(_numbered(_texts(*[(t, "country") for t in (customers, sellers, stores, suppliers)])), "country")
    category = stored(_numbered(_texts((products, "category"))), "category")
    brand = stored(_numbered(_texts((products, "brand"))), "brand")

    def with_id(table: DataFrame, column: str, lookup: DataFrame, key: str) -> DataFrame:
        """``table`` with ``key`` in the place of ``column``."""
        ids = lookup.select(F.col("name").alias("_name"), F.col("id").alias(key))
        return table.join(ids, F.col(column) == F.col("_name"), "left").select(*[key if c == column else table[c] for c in table.columns])

    places = stores.select("country", "city").unionAll(suppliers.select("country", "city")).distinct().where("country is not null or city is not null")
    of_country = with_id(places, "country", country, "parent_id").withColumn("_place", F.struct("parent_id", "city"))
    city = stored(global_rank(of_country, "_place", "id", descending=False, dense=True).select("id", F.col("city").alias("name"), "parent_id"), "city")

    def with_city(table: DataFrame) -> DataFrame:
        ids = city.select(F.col("id").alias("city_id"), F.col("name").alias("_city"), F.col("parent_id").alias("_parent"))
        placed = with_id(table, "country", country, "_country")
        same = F.col("city").eqNullSafe(F.col("_city")) & F.col("_country").eqNullSafe(F.col("_parent"))
        return placed.join(ids, same, "left").select(*["city_id" if c == "city" else c for c in table.columns if c != "country"])

    stored(with_id(customers, "country", country, "country_id"), "dim_customer")
    stored(with_id(sellers, "country", country, "country_id"), "dim_seller")
    stored(with_city(stores), "dim_store")
    stored(with_city(suppliers), "dim_supplier")
    stored(with_id(with_id(products, "category", category, "category_id"), "brand", brand, "brand_id"), "dim_product")
    tables = zip(LOOKUPS, (country, city, category, brand))
    return reduce(DataFrame.unionAll, [t.select(F.lit(name).alias("table_name"), "id", "name", "parent_id") for name, t in tables])
