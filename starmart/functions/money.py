"""Exact money arithmetic.

Money stays decimal through every sum and division and is rounded half away
from zero (Spark's HALF_UP on decimals) to two places; reports cast to double
only as the last step, so results do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round a decimal half away from zero."""
    return F.round(_col(c), places)


def money_double(c: Column | str, places: int = 2) -> Column:
    """Round a decimal half away from zero, then expose it as double."""
    return F.round(_col(c), places).cast("double")


def safe_ratio(total: Column | str, n: Column | str, places: int = 2) -> Column:
    """``total / n`` rounded half away from zero; NULL when either side is NULL or n is 0.

    ``total`` may have at most ``places`` fractional digits. It is divided as a
    whole number of the last place, so no digit is lost before rounding.
    """
    units = F.abs(_col(total)) * F.lit(10 ** places)
    n = F.nullif(_col(n), F.lit(0)).cast("decimal(18,0)")
    whole = F.call_function("div", units * 2 + n, n * 2)
    return F.round(F.sign(_col(total)).cast("decimal(1,0)") * whole / F.lit(10 ** places).cast(f"decimal({places + 1},0)"), places)
