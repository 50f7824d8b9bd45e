"""Looking at raw sale records before modelling them: what each column holds,
and which columns describe which entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import us_date
from starmart.schemas import RAW_FIELDS

# An optional sign, digits, and optionally a point with more digits.
NUMBER_PATTERN = r"\A[+-]?[0-9]+([.][0-9]+)?\z"
ENTITY_KEYS = ["sale_customer_id", "sale_product_id", "sale_seller_id", "store_name", "supplier_name"]


def profile_columns(raw: DataFrame, columns: list[str] = RAW_FIELDS) -> DataFrame:
    """One row per text column: NULLs, distinct texts, shortest and longest
    text, texts that are numbers or valid dates, and the commonest text (on a
    tie the first in code point order) with its number of records.

    All columns are profiled in one pass. Equal texts are counted before the
    shuffle and described once each, however often they occur.
    """
    texts = raw.select(*columns).unpivot([], columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present, n = F.col("value").isNotNull(), F.col("n")

    def records(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0).cast("long"))

    commonest = F.min_by(F.struct("value", "n"), F.when(present, F.struct(-n, "value")))
    found = texts.groupBy("column_name").agg(
        records(~present).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        records(F.trim("value").rlike(NUMBER_PATTERN)).alias("number_values"),
        records(us_date("value").isNotNull()).alias("date_values"),
        commonest.alias("_top"),
    )
    names = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = ["nulls", "distinct_values", "number_values", "date_values", "top_count"]
    return (
        names.join(found, "column_name", "left")
        .select("column_name", "nulls", "distinct_values", "min_length", "max_length", "number_values", "date_values", F.col("_top.value").alias("top_value"), F.col("_top.n").alias("top_count"))
        .fillna(0, counts)
    )


def entity_columns(flat: DataFrame, keys: list[str] = ENTITY_KEYS, columns: list[str] = RAW_FIELDS) -> DataFrame:
    """How consistently each column follows each key: one row per key and other column.

    ``repeated_keys`` counts the key's values with two or more non-NULL entries
    in the column, ``conflicting_keys`` those of them whose entries differ.

    Every record is dealt to its key values once and all columns are judged
    there together. Entries are compared by the lowest and highest 64-bit hash
    of a key value's entries, which Spark combines before the shuffle.
    """
    value_of = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("key")) for k in keys])
    # Decimals of one column share a scale, so equal numbers have equal hashes.
    hashes = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(f"_{i}") for i, c in enumerate(columns)]
    dealt = flat.select(F.explode(value_of).alias("_k"), *hashes).where("_k.key is not null")
    judged = dealt.groupBy("_k.key_column", "_k.key").agg(
        *[f(f"_{i}").alias(f"{name}{i}") for i in range(len(columns)) for name, f in (("n", F.count), ("low", F.min), ("high", F.max))]
    )

    def counted(i: int, *also: Column) -> Column:
        condition = F.col(f"n{i}") > 1
        for other in also:
            condition &= other
        return F.count(F.when(condition, 1))

    summed = judged.groupBy("key_column").agg(
        *[counted(i).alias(f"r{i}") for i in range(len(columns))],
        *[counted(i, F.col(f"low{i}") < F.col(f"high{i}")).alias(f"c{i}") for i in range(len(columns))],
    )
    per_column = summed.select("key_column", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("repeated_keys"), F.col(f"c{i}").alias("conflicting_keys")) for i, c in enumerate(columns)
    ])).alias("_c")).select("key_column", "_c.*")
    pairs = flat.sparkSession.createDataFrame([(k, c) for k in keys for c in columns if c != k], "key_column string, column_name string")
    return (
        pairs.join(per_column, ["key_column", "column_name"], "left").fillna(0, ["repeated_keys", "conflicting_keys"])
        .withColumn("consistency", 1 - F.col("conflicting_keys") / F.nullif("repeated_keys", F.lit(0)))
    )
