"""Bitmaps of fixed size that tell most keys absent from a table of any size.

A key that is in the table always passes. The fuller the bitmap, the more
others pass too, so it may only spare work, never decide a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, PART_BITS = 8, 19


def _bit(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - PARTS - PART_BITS)).astype(np.int64)


def bitmap(keys: DataFrame) -> np.ndarray:
    """The bitmap of the one column of ``keys``, 64-bit hashes."""
    name = keys.columns[0]

    def fill(part: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, bool)
        bits[_bit(part["key"].to_numpy().view(np.uint64)) & ((1 << PART_BITS) - 1)] = True
        return pa.table({"part": part["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    out = np.zeros((1 << PARTS, 1 << PART_BITS - 3), np.uint8)
    parts = keys.select(F.shiftrightunsigned(name, 64 - PARTS).cast("int").alias("part"), F.col(name).alias("key"))
    for row in parts.groupBy("part").applyInArrow(fill, "part int, bits binary").collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = _bit(keys)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
