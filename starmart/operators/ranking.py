"""Global ranking, gapless ids and running totals without a one-task window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here
the rows are first reduced to one row per distinct value, so a value shared by
a third of all rows is one row. The distinct values are range-partitioned in
sort order and stored with their partition's number. Running sums inside each
partition, plus the totals of the partitions before it, then give every value
its place, and a join brings that back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize


def _sorted_by(value: str, descending: bool, nulls_first: bool) -> Column:
    v = F.col(value)
    if descending:
        return v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    return v.asc_nulls_first() if nulls_first else v.asc_nulls_last()


def _with_running_sum(df: DataFrame, value: str, order: Column, amount: Column, name: str, inclusive: bool) -> DataFrame:
    """Add ``name``: ``amount`` (an aggregate of the rows that share a value)
    summed over all values before a row's own in ``order``, its own included if
    ``inclusive``."""
    df = materialize(df)
    per_value = df.groupBy(value).agg(amount.alias("_amount"))
    placed = materialize(per_value.repartitionByRange(order).withColumn("_part", F.spark_partition_id()))

    # One row per partition, so this window and the broadcast stay small.
    parts = placed.groupBy("_part").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.sum("_sum").over(earlier).alias("_offset"))

    so_far = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    zero = F.lit(0)
    sums = (
        placed.withColumn("_local", F.sum("_amount").over(so_far))
        .join(F.broadcast(offsets), "_part")
        .select(
            F.col(value).alias("_value"),
            F.when(F.col("_local").isNull(), F.col("_offset")).otherwise(F.col("_local") + F.coalesce("_offset", zero)).alias(name),
        )
    )
    return df.join(sums, df[value].eqNullSafe(sums["_value"])).drop("_value")


def global_rank(
    df: DataFrame, value: str, name: str, descending: bool = True, nulls_first: bool | None = None, dense: bool = False
) -> DataFrame:
    """Add ``name``: ``rank()`` (or ``dense_rank()``) of ``value`` over the whole
    DataFrame, ties sharing a rank. NULLs go last unless ``nulls_first``; by
    default they are last for a descending and first for an ascending rank, as
    in SQL. The result equals ``rank().over(Window.orderBy(...))``."""
    order = _sorted_by(value, descending, not descending if nulls_first is None else nulls_first)
    size = F.max(F.lit(1)) if dense else F.count(F.lit(1))
    before = _with_running_sum(df, value, order, size.cast("long"), name, inclusive=False)
    return before.withColumn(name, F.coalesce(name, F.lit(0)) + F.lit(1).cast("long"))


def top_k(df: DataFrame, value: str, name: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose rank by ``value`` is at most ``k`` (ties at the cut kept); NULL
    values never qualify. Spark applies the rank limit in every partition before
    the single final window, so only about k rows per partition move."""
    v = F.col(value)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    ranked = df.where(v.isNotNull()).withColumn(name, F.rank().over(Window.orderBy(order)).cast("long"))
    return ranked.where(F.col(name) <= k)


def running_total(df: DataFrame, order: str, value: str, name: str, descending: bool = True) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows whose ``order`` is at
    least as far along (ties included together, a RANGE frame), e.g. the
    revenue of all products earning at least as much. NULL orders come last."""
    return _with_running_sum(df, order, _sorted_by(order, descending, False), F.sum(value), name, inclusive=True)
