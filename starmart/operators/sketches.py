"""Approximate distinct counts, quantiles and heavy hitters.

All of them are mergeable aggregates that Spark combines map-side, so a hot
group costs one small sketch per partition, never a collected set of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize
from starmart.operators.totals import with_totals


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def distinct_estimate(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    name: str,
    relative_sd: float = 0.01,
    exact_below: int = 200,
    row_count: str | None = None,
) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per group (NULL group keys
    form groups of their own).

    A HyperLogLog++ sketch (``approx_count_distinct``, 1% standard error) gives
    every group's estimate in one pass. Groups estimated below ``exact_below``
    are then recounted exactly, over only their own rows, so small counts are
    exact while large ones cost a fixed-size sketch. ``row_count`` adds the
    exact number of rows per group.
    """
    aggs = [F.approx_count_distinct(value, relative_sd).alias("_estimate")]
    if row_count:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    estimates = materialize(df.groupBy(*groups).agg(*aggs))
    small = estimates.where(F.col("_estimate") < exact_below).select(*groups)
    candidates = df.where(F.col(value).isNotNull()).select(*groups, value)
    in_small = candidates.join(small, _null_safe_on(candidates, small, groups), "left_semi")
    exact = in_small.distinct().groupBy(*groups).agg(F.count(F.lit(1)).alias("_exact"))
    exact = exact.select(*[F.col(g).alias(f"_x_{g}") for g in groups], "_exact")
    cond = [estimates[g].eqNullSafe(exact[f"_x_{g}"]) for g in groups]
    out = estimates.join(exact, cond, "left")
    cols = [*groups, F.coalesce("_exact", "_estimate").cast("long").alias(name)]
    if row_count:
        cols.append(row_count)
    return out.select(*cols)


def quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probabilities: Sequence[float], names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per-group approximate quantiles (values taken from the data, rank error
    at most n/accuracy) and the exact row count ``rows``."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    per_group = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return per_group.select(
        *groups, "rows", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, key: str, weight: str, share: float, name: str) -> DataFrame:
    """Keys whose summed ``weight`` is at least ``share`` of the total.

    The per-key sums are one map-side-combined aggregation (one partial row per
    key and partition), and are exact, which is within any error bound; the
    total is a sum over those per-key rows. Rows without a key count towards
    the total only.
    """
    per_key = materialize(df.groupBy(key).agg(F.sum(weight).alias("_w")))
    total = per_key.agg(F.sum("_w").alias("_total"))
    return (
        with_totals(per_key, total)
        .where(F.col(key).isNotNull() & (F.col("_w") >= F.col("_total") * F.lit(share)))
        .select(key, F.col("_w").cast("long").alias(name))
    )
