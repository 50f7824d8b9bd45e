"""Lenient parsing of the text fields of sale records.

Every parser is a Column expression built from Spark built-ins, so it runs
inside whole-stage codegen and gives the same answer with ANSI mode on or off:
a value that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field that is a valid US sale date: 1- or 2-digit month and day, 4-digit year.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A plain signed decimal: no currency sign, no thousands separator, no exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A signed whole number, optionally followed by a point and digits ("3.7", "3.").
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]*)?$"
# The characters a regular expression's \s matches: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (blanks, tabs, line breaks).

    ``btrim`` with a character set is a plain scan, about twice as fast as a
    regular-expression replace on the widest step of ingest."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_whole(c: Column | str, dtype: T.DataType = T.LongType()) -> Column:
    """Whole number: trim, drop a trailing point and digits ('3.7' -> 3), then read
    a signed integer; junk or a value outside ``dtype``'s range gives NULL."""
    s = trim_space(c)
    whole = F.substring_index(s, ".", 1)
    return F.when(s.rlike(WHOLE_NUMBER_PATTERN), whole.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def parse_decimal(c: Column | str, dtype: T.DecimalType) -> Column:
    """Plain signed decimal rounded half away from zero to ``dtype``'s scale;
    junk or a value too large for ``dtype`` gives NULL."""
    s = trim_space(c)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def us_date(c: Column | str) -> Column:
    """A month/day/4-digit-year text naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy")).otherwise(
        F.lit(None).cast(T.DateType())
    )


def parse_field(c: Column | str, dtype: T.DataType) -> Column:
    """Parse one raw field into ``dtype`` with the rules above; text passes through."""
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(c, dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return parse_whole(c, dtype)
    if isinstance(dtype, T.StringType):
        return _col(c)
    raise TypeError(f"no parser for {dtype}")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
