"""The lenient field parsers against plain Python versions of their rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import types as T

from starmart.functions.parsing import parse_decimal, parse_whole, trim_space, us_date

# Field texts as they occur in dirty exports: padding of every kind, fractions,
# junk, signs, currency and separators, overflow, and non-breaking spaces
# (which are not white space to the parsers).
SAMPLES = [
    None, "", " ", "42", " 42 ", "\t42\n", "\r\n 7 \u000b", "\f8\f", "3.0", "3.7", "3.", "-3.9", "+12",
    ".5", "1.2.3", "n/a", "?", "$9.50", "1,234.50", "12.999", "12.995", "-0.005", "0", "00017",
    "9223372036854775807", "9223372036854775808", "2147483648", " 5", "5 ", "1e3", "--1",
    "  -  1", "100017", "99999999.995", "4.25 ", " .25", "\u00a042", "42\u00a0",
]

JAVA_SPACE = " \t\n\u000b\f\r"


def whole_rule(text, bits):
    if text is None:
        return None
    s = text.strip(JAVA_SPACE)
    s = re.sub(r"[.][0-9]*$", "", s)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def decimal_rule(text, precision, scale):
    if text is None:
        return None
    s = text.strip(JAVA_SPACE)
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", s):
        return None
    try:
        v = Decimal(s).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if len(v.as_tuple().digits) - (-v.as_tuple().exponent) <= precision - scale else None


def test_parsers_follow_their_rules(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "i int, s string")
    rows = df.select(
        "i",
        trim_space("s").alias("trimmed"),
        parse_whole("s", T.LongType()).alias("long"),
        parse_whole("s", T.IntegerType()).alias("int"),
        parse_decimal("s", T.DecimalType(10, 2)).alias("money"),
        parse_decimal("s", T.DecimalType(3, 1)).alias("rating"),
    ).orderBy("i").collect()
    for row in rows:
        text = SAMPLES[row["i"]]
        assert row["trimmed"] == (None if text is None else text.strip(JAVA_SPACE)), repr(text)
        assert row["long"] == whole_rule(text, 64), repr(text)
        assert row["int"] == whole_rule(text, 32), repr(text)
        assert row["money"] == decimal_rule(text, 10, 2), repr(text)
        assert row["rating"] == decimal_rule(text, 3, 1), repr(text)


def test_us_date_accepts_only_real_month_day_year(spark):
    texts = ["3/5/2024", "03/05/2024", "2/29/2024", "2/30/2024", "2024-03-05", "3/5/24", "13/1/2024", None, " 3/5/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(us_date("s")).collect()]
    want = [
        dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 2, 29), None, None, None, None, None, None,
    ]
    assert got == want
