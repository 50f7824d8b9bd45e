"""Recognising records of one real customer, store or supplier under several
ids or spellings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.materialize import materialize
from starmart.plans import star


def _comparable(name: str) -> Column:
    """Lower-case text without blanks at either end; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def link_customers(flat: DataFrame) -> DataFrame:
    """(customer_id, person_id, ids_of_person) for every customer id.

    Ids are linked when records of both carry the same e-mail address, or the
    same first name, last name and postal code; links chain. ``person_id`` is
    the person's smallest id.

    All ids that share an address or name are linked with the smallest of them
    only, so the links grow with the ids and not with their pairs. The ids that
    share something are stored per shared text before joining, so Spark can
    split a text that very many customers share.
    """
    name = [_comparable(c) for c in ("customer_first_name", "customer_last_name", "customer_postal_code")]
    whole_name = F.when(name[0].isNotNull() & name[1].isNotNull() & name[2].isNotNull(), F.to_json(F.array(*name)))
    by_kind = F.create_map(F.lit("mail"), _comparable("customer_email"), F.lit("name"), whole_name)
    known = flat.where("sale_customer_id is not null").select(F.col("sale_customer_id").alias("customer_id"), F.explode(by_kind).alias("kind", "text"))
    marks = materialize(known.distinct())
    shared = materialize(
        marks.where("text is not null").groupBy("kind", "text").agg(F.min("customer_id").alias("root"), F.max("customer_id").alias("_last")).where("root < _last").drop("_last")
    )
    edges = marks.join(shared, ["kind", "text"]).select(F.col("customer_id").alias("node"), "root")
    roots = connected_components(edges)
    ids = marks.select("customer_id").distinct()
    people = materialize(ids.join(roots, F.col("customer_id") == F.col("node"), "left").select("customer_id", F.coalesce("root", "customer_id").alias("person_id")))
    return people.join(materialize(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids_of_person"))), "person_id").select(
        "customer_id", "person_id", "ids_of_person"
    )


def name_variants(records: DataFrame, names: dict[str, str]) -> DataFrame:
    """(entity, name, merged_name, records) for every spelling in the columns
    ``names`` (entity -> column). Spellings that differ only in letter case or
    white space belong together; the one with the most records stands for all,
    on a tie the first in code point order."""
    spellings = records.select(F.explode(F.array(*[F.struct(F.lit(e).alias("entity"), F.col(c).alias("name")) for e, c in names.items()])).alias("_s"))
    counted = spellings.select("_s.*").where("name is not null").groupBy("entity", "name").agg(F.count(F.lit(1)).alias("records"))
    plain = F.lower(F.trim(F.regexp_replace("name", "[ \t\r\n]+", " ")))
    # One row per spelling, so a window holds the spellings of one name only.
    of_one = Window.partitionBy("entity", plain).orderBy(F.col("records").desc(), "name")
    return counted.select("entity", "name", F.first("name").over(of_one).alias("merged_name"), "records")


def merged_star(flat: DataFrame, variants: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The fact with the ids of merged stores and suppliers; every record is kept.

    ``variants`` is the stored table of ``name_variants``. ``stored`` writes a
    table under a name and reads it back: the dimensions go there before the
    fact looks their keys up. Each has one row per merged name, with the
    attributes of the first record under any spelling.
    """

    def keys(entity: str, column: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        of = variants.where(F.col("entity") == entity).select(F.col("name").alias("_spelling"), "merged_name")
        renamed = flat.join(of, F.col(column) == F.col("_spelling"), "left").withColumn(column, F.col("merged_name"))
        dimension = stored(build(renamed), f"dim_{entity}")
        return of.join(dimension, F.col("merged_name") == F.col("name")).select(F.col("_spelling").alias("name"), f"{entity}_id")

    return star.fact_sales(
        flat, stored(star.dim_date(flat), "dim_date"), keys("store", "store_name", star.dim_store), keys("supplier", "supplier_name", star.dim_supplier)
    )
