"""Customer attribute history as dated versions (slowly changing dimension, type 2).

Walking each customer's records in source order, a version starts at the first
record and whenever the attribute tuple differs from the previous record's
(returning to an earlier tuple starts a new version too). Each version is valid
from its first record's file time until the next version's.

Records are range-partitioned by customer and source order, so a customer with
a third of all records is spread over many tasks. What has to cross from one
partition to the next is little: the last record of each partition, and the
version counts of the customers that reach over a border.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize
from starmart.schemas import CUSTOMER_ATTRS, SOURCE_ORDER


def customer_versions(flat: DataFrame) -> DataFrame:
    attrs = list(CUSTOMER_ATTRS)
    records = flat.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").alias("customer_id"),
        *[F.col(src).alias(dst) for dst, src in CUSTOMER_ATTRS.items()],
        *SOURCE_ORDER,
    )
    ranged = records.repartitionByRange("customer_id", *SOURCE_ORDER)
    placed = materialize(ranged.withColumn("_part", F.spark_partition_id()))
    # JSON names every non-NULL field and omits NULLs: equal text <=> equal tuple.
    placed = placed.withColumn("_tuple", F.to_json(F.struct(*attrs)))

    # The last record of the partition before: one row per partition.
    last = F.max_by(F.struct("customer_id", "_tuple"), F.struct("customer_id", *SOURCE_ORDER))
    borders = placed.groupBy("_part").agg(last.alias("_last")).select(
        "_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before")
    )
    in_order = Window.partitionBy("_part", "customer_id").orderBy(*SOURCE_ORDER)
    carried = F.when(F.col("_before.customer_id") == F.col("customer_id"), F.col("_before._tuple"))
    starts = (
        placed.join(F.broadcast(borders), "_part")
        .withColumn("_previous", F.coalesce(F.lag("_tuple").over(in_order), carried))
        .where(~F.col("_previous").eqNullSafe(F.col("_tuple")))
        .select("customer_id", *attrs, *SOURCE_ORDER, "_part")
    )

    # Customers that reach over a border, at most one for each: their versions per partition.
    reaching = borders.select(F.col("_before.customer_id").alias("customer_id")).dropna().distinct()
    from_first = F.min_by(F.struct("src_mtime"), F.struct(*SOURCE_ORDER))
    per_part = starts.join(F.broadcast(reaching), "customer_id").groupBy("customer_id", "_part").agg(
        F.count(F.lit(1)).alias("_n"), from_first.alias("_first")
    )
    parts = Window.partitionBy("customer_id").orderBy("_part")
    across = per_part.select(
        "customer_id",
        "_part",
        F.sum("_n").over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lead("_first").over(parts).alias("_later"),
    )
    following = F.coalesce(F.lead(F.struct("src_mtime")).over(in_order), F.col("_later"))
    return (
        starts.join(F.broadcast(across), ["customer_id", "_part"], "left")
        .withColumn("_next", following)
        .select(
            "customer_id",
            (F.row_number().over(in_order) + F.coalesce("_earlier", F.lit(0))).cast("int").alias("version"),
            *attrs,
            F.col("src_mtime").alias("valid_from"),
            F.col("_next.src_mtime").alias("valid_to"),
            F.col("_next").isNull().alias("is_current"),
        )
    )
