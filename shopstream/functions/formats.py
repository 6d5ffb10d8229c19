"""Text formats of timestamps, money and log lines.

Money is rounded the way Python's ``round(x, 2)`` and ``'%.2f' % x`` do: from the exact binary
value of the double, exact ties to even. Spark's ``bround``, decimal casts and Java's formatter
all start from the shortest decimal text of the double instead (1.005 would become 1.01, while its
binary value, 1.00499999999999989..., rounds to 1.00). ``round_cents`` splits the double into an
integer mantissa ``M`` and a power of two ``2**E`` and rounds ``100 * M / 2**-E`` with integer
arithmetic inside the JVM; ``money_text`` needs every exact digit, also of huge values, and uses
Python's formatter in a pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Naive UTC ISO text with exactly six fraction digits, e.g. 2026-03-02T00:07:35.835795.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_TWO_53 = float(2 ** 53)


def _call(name: str, *cols: Column) -> Column:
    return F.call_function(name, *cols)


def iso_micros(ts: Column) -> Column:
    """A timestamp as naive UTC ISO text with microseconds (the session zone is UTC)."""
    return F.date_format(ts, ISO_MICROS)


def _exponent(a: Column) -> Column:
    """``floor(log2(a))`` made exact for a positive double ``a``."""
    e = F.floor(F.log2(a))
    p = F.pow(F.lit(2.0), e.cast("double"))
    return (F.when(a < p, e - 1).when(a >= p * 2, e + 1).otherwise(e)).cast("int")


def _cents_integer(a: Column) -> Column:
    """``round_half_even(100 * a)`` as bigint, for ``0 <= a < 2**53``, exact."""
    e = _exponent(a)
    shift = (F.lit(52) - e)                       # a = M / 2**shift with M < 2**53
    mant = (a * F.pow(F.lit(2.0), shift.cast("double"))).cast("long")
    hundred = mant * F.lit(100)                   # < 2**60
    q0 = _call("shiftright", hundred, shift)
    rem = hundred - _call("shiftleft", q0, shift)
    half = _call("shiftleft", F.lit(1).cast("long"), shift - 1)
    up = (rem > half) | ((rem == half) & (q0 % 2 == 1))
    rounded = q0 + F.when(up, 1).otherwise(0)
    whole = (a.cast("long") * 100)
    return (F.when(a == 0, F.lit(0).cast("long"))
            .when(a < F.lit(2.0 ** -20), F.lit(0).cast("long"))
            .when(shift <= 0, whole)
            .when(shift > 61, F.lit(0).cast("long"))
            .otherwise(rounded))


def _negative(x: Column) -> Column:
    """True for negative numbers and for -0.0."""
    return (x < 0) | ((x == 0) & x.cast("string").startswith("-"))


def round_cents(x: Column) -> Column:
    """Python's ``round(x, 2)`` of a double: exact binary value, exact ties to even."""
    a = F.abs(x)
    q = _cents_integer(a)
    r = q.cast("double") / F.lit(100.0)
    r = F.when(_negative(x), -r).otherwise(r)
    # From 2**46 on, doubles are at least 1/64 apart, so the nearest double to the rounded
    # decimal is the value itself.
    return F.when(x.isNull() | F.isnan(x) | (a >= F.lit(float(2 ** 46))), x).otherwise(r)


@F.pandas_udf(T.StringType())
def _percent_two(x: pd.Series, missing: pd.Series) -> pd.Series:
    # Arrow hands NULL doubles over as NaN, so NULLs travel in their own flag column.
    return pd.Series([None if m else "%.2f" % v for v, m in zip(x.tolist(), missing.tolist())], dtype=object)


def money_text(x: Column) -> Column:
    """Python's ``'%.2f' % x`` of a double: two places from the exact binary value, ties to even.

    The JVM has no exact decimal expansion of large doubles (a 1e300 total has some 300 exact
    digits), and building one from big-integer steps in SQL cost milliseconds per huge value, so
    the text is made by Python's own formatter in an Arrow-batched pandas UDF, about a
    microsecond per value whatever its size.
    """
    d = x.cast("double")
    return _percent_two(d, d.isNull())


def pad_right(s: Column, width: int) -> Column:
    """Left-justify in ``width`` code points without ever cutting (Python's ``{:12s}``)."""
    n = F.char_length(s)
    return F.when(n >= width, s).otherwise(F.concat(s, F.repeat(F.lit(" "), F.lit(width) - n)))


def none_text(s: Column) -> Column:
    """Python's text of an optional string: ``None`` for NULL."""
    return F.coalesce(s, F.lit("None"))
