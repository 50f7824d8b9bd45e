"""Attaching whole-table totals to every row without pairing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append each column of the one-row aggregate ``totals`` to every row of ``df``.

    Each column becomes an uncorrelated scalar subquery: Spark computes the
    aggregate once (subqueries over the same plan are merged into one) and
    inlines the values, so nothing is joined, broadcast or shuffled for it.
    """
    return df.select("*", *[totals.select(c).scalar().alias(c) for c in totals.columns])
