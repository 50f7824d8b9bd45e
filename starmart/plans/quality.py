"""Checks on the raw sale records before they enter the star.

* ``validate_records``: counts load-rule violations and splits off records
  that cannot enter the star (no customer, product or seller id).
* ``dimension_conflicts``: natural keys whose records disagree on attributes.
* ``duplicate_sale_ids``: ids used by several records, resends told apart from
  different sales sharing an id.

Distinct attribute tuples are counted in two aggregation levels (key and tuple,
then key), so the shuffle carries one row per distinct tuple per partition and
a hot key is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import us_date
from starmart.functions.text import record_digest
from starmart.plans.star import typed_sale_records
from starmart.schemas import (
    CUSTOMER_ATTRS,
    FLAT_NUMERIC_TYPES,
    PRODUCT_ATTRS,
    RAW_FIELDS,
    SELLER_ATTRS,
    SOURCE_FIELDS,
    STORE_ATTRS,
    SUPPLIER_ATTRS,
)

# Rules that make a record unusable for the star: it would get a NULL key.
FATAL_RULES = ["missing_customer_id", "missing_product_id", "missing_seller_id"]
RULES = [
    "missing_sale_id", "missing_customer_id", "missing_product_id", "missing_seller_id",
    "bad_sale_date", "bad_quantity", "bad_total_price", "unparsed_value",
]


@dataclass
class Validation:
    counts: DataFrame       # (rule, violations), all rules present
    quarantined: DataFrame  # fatal records as read, with the names of the rules they break
    accepted: DataFrame     # typed records that pass on unchanged


def _rule_checks() -> dict[str, Column]:
    """Rule name -> boolean column over typed columns plus the fields as read in
    the struct ``_raw``."""
    unparsed = reduce(
        lambda a, b: a | b,
        [F.col(f"_raw.{c}").isNotNull() & F.col(c).isNull() for c in FLAT_NUMERIC_TYPES],
    )
    return {
        "missing_sale_id": F.col("id").isNull(),
        "missing_customer_id": F.col("sale_customer_id").isNull(),
        "missing_product_id": F.col("sale_product_id").isNull(),
        "missing_seller_id": F.col("sale_seller_id").isNull(),
        "bad_sale_date": us_date("sale_date").isNull(),
        "bad_quantity": F.col("sale_quantity").isNull(),
        "bad_total_price": F.col("sale_total_price").isNull(),
        "unparsed_value": unparsed,
    }


def validate_records(raw: DataFrame) -> Validation:
    """Type the raw records once, flag every rule per record, and split them."""
    checks = _rule_checks()
    flagged = typed_sale_records(raw, F.struct(*RAW_FIELDS).alias("_raw")).select(
        "*", *[checks[n].alias(f"_rule_{n}") for n in RULES]
    )
    counts = flagged.agg(*[F.count_if(F.col(f"_rule_{n}")).alias(n) for n in RULES])
    counts = counts.unpivot([], RULES, "rule", "violations").select("rule", F.col("violations").cast("long"))
    broken = F.filter(
        F.array(*[F.when(F.col(f"_rule_{n}"), F.lit(n)) for n in RULES]), lambda x: x.isNotNull()
    )
    fatal = reduce(lambda a, b: a | b, [F.col(f"_rule_{n}") for n in FATAL_RULES])
    quarantined = flagged.where(fatal).select("_raw.*", *SOURCE_FIELDS, broken.alias("broken_rules"))
    accepted = flagged.where(~fatal).select(*RAW_FIELDS, *SOURCE_FIELDS)
    return Validation(counts, quarantined, accepted)


# --- dimension conflicts ---------------------------------------------------

def _dimension_specs() -> dict[str, tuple[str, dict[str, Column | str]]]:
    product: dict[str, Column | str] = dict(PRODUCT_ATTRS)
    product["release_date"] = us_date("product_release_date")
    product["expiry_date"] = us_date("product_expiry_date")
    return {
        "customer": ("sale_customer_id", dict(CUSTOMER_ATTRS)),
        "product": ("sale_product_id", product),
        "seller": ("sale_seller_id", dict(SELLER_ATTRS)),
        "store": ("store_name", dict(STORE_ATTRS)),
        "supplier": ("supplier_name", dict(SUPPLIER_ATTRS)),
    }


def dimension_conflicts(flat: DataFrame) -> DataFrame:
    """(dimension, natural_key, versions, records) for every non-NULL natural key
    whose records carry more than one distinct attribute tuple."""
    parts = []
    for dimension, (key, attrs) in _dimension_specs().items():
        tuple_cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in attrs.items()]
        per_tuple = (
            flat.where(F.col(key).isNotNull())
            .select(F.col(key).cast("string").alias("natural_key"), *tuple_cols)
            .groupBy("natural_key", *attrs.keys())
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        per_key = per_tuple.groupBy("natural_key").agg(
            F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("long").alias("records")
        )
        parts.append(
            per_key.where(F.col("versions") > 1).select(
                F.lit(dimension).alias("dimension"), "natural_key", "versions", "records"
            )
        )
    return reduce(DataFrame.unionByName, parts)


# --- duplicate ids ---------------------------------------------------------

def duplicate_sale_ids(raw: DataFrame, typed_id: Column) -> DataFrame:
    """(sale_id, records, distinct_contents, resent) for parsed ids used by two
    or more records; contents compare all 50 raw fields exactly via a SHA-256
    digest of the record, so the shuffle carries a digest, not the record."""
    per_content = (
        raw.select(typed_id.alias("sale_id"), record_digest(RAW_FIELDS).alias("_digest"))
        .where(F.col("sale_id").isNotNull())
        .groupBy("sale_id", "_digest")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_id = per_content.groupBy("sale_id").agg(
        F.sum("_n").cast("long").alias("records"), F.count(F.lit(1)).alias("distinct_contents")
    )
    return per_id.where(F.col("records") >= 2).select(
        "sale_id", "records", "distinct_contents", (F.col("distinct_contents") == 1).alias("resent")
    )
