"""Deterministic one-row-per-key selection.

``first_by_order`` keeps, for every key, the whole attribute row of the record
that is least in a given order. It is a hash-partitioned ``groupBy`` with
``min_by``/``max_by``, so Spark combines map-side before the shuffle: a hot key
(a product on a tenth of all sales) reaches the reducer as one partial row per
input partition instead of millions of records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import SOURCE_ORDER


def _named(attrs: Mapping[str, Column | str] | Sequence[str]) -> list[Column]:
    if isinstance(attrs, Mapping):
        return [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in attrs.items()]
    return [F.col(a) for a in attrs]


def first_by_order(
    df: DataFrame,
    keys: Sequence[str],
    attrs: Mapping[str, Column | str] | Sequence[str],
    order: Sequence[str] = SOURCE_ORDER,
    last: bool = False,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a key value of its own) with the
    attributes of the first (or last) record in ``order``, taken as a whole row.

    Records that tie on the whole order must be identical copies for the
    result to be deterministic; sale records guarantee that for their source
    order (file, row number).
    """
    value = F.struct(*_named(attrs))
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(value, ordering) if last else F.min_by(value, ordering)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, "_row.*")
