"""Exact sums of doubles, rounded once to the nearest double.

A plain double ``SUM`` depends on the order in which partial sums meet, so totals would change
with partitioning and batching. Here every finite double is split exactly into signed integer
*limbs*: ``x = sum(p_k * 2**(24*k))`` with ``|p_k| < 2**24``. Limb sums are ordinary ``bigint``
sums, so they aggregate exactly, in any order, with Spark's partial (map-side) aggregation. Only
the final per-group combination, at most a few dozen rows per group, runs as a small vectorised
Python helper that adds them as big integers and divides once, which Python rounds correctly.

A value's 53 significant bits touch at most four consecutive limbs; five are taken, side by side in
one row, from a base derived from ``log2``, so that a one-off error in the estimate is harmless. Sums
are kept per base. Amounts of similar size share one, so a group usually needs a single row. Scaling
by a power of two, ``%`` and ``floor`` on these magnitudes are exact.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIMB_BITS = 24
LIMB_LOW = -48  # no double has bits below this limb
SPAN = 5

BASE = "_limb"
LIMBS = [f"_limb_{j}" for j in range(SPAN)]
VALUES, NANS, HIGHS, LOWS = "_values", "_nans", "_highs", "_lows"  # non-NULL values; NaN and infinities among them
SUMMED = [*LIMBS, VALUES, NANS, HIGHS, LOWS]

_SHIFT = -LIMB_LOW * LIMB_BITS  # makes every limb weight a whole power of two


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _base_limb(a: Column) -> Column:
    return (F.floor(F.log2(a) / LIMB_BITS) - 3).cast("int")


def _piece(a: Column, k: Column) -> Column:
    """Limb ``k`` (unsigned) of the non-negative finite double ``a``."""
    half = F.pow(F.lit(2.0), (k * (-LIMB_BITS // 2)).cast("double"))
    scaled = a * half * half
    return F.floor(scaled % F.lit(float(2 ** LIMB_BITS))).cast("long")


def exact_parts(x: Column) -> list[Column]:
    """The columns that an exact sum of ``x`` adds up (``SUMMED``) and the base limb that they belong to."""
    a, base = F.abs(x), _base_limb(F.abs(x))
    sign = F.when(x < 0, F.lit(-1)).otherwise(F.lit(1)).cast("long")
    split = F.coalesce(_finite(x) & (x != 0), F.lit(False))

    def one_if(cond: Column, name: str) -> Column:
        return F.when(cond, 1).otherwise(0).cast("long").alias(name)

    return [F.when(split, base).alias(BASE),
            *[F.when(split, sign * _piece(a, base + j)).otherwise(F.lit(0).cast("long")).alias(c) for j, c in enumerate(LIMBS)],
            one_if(x.isNotNull(), VALUES), one_if(F.isnan(x), NANS),
            one_if(x == F.lit(float("inf")), HIGHS), one_if(x == F.lit(float("-inf")), LOWS)]


def part_sums() -> list[Column]:
    """Aggregates over rows with ``exact_parts``; group by ``BASE`` besides the keys."""
    return [F.sum(c).alias(c) for c in SUMMED]


def collected_parts() -> Column:
    """Aggregate that brings a key's sums per base together, at most a few dozen, for ``parts_to_double``."""
    return F.collect_list(F.array(F.coalesce(BASE, F.lit(0)).cast("long"), *SUMMED))


def _combine(sums) -> float | None:
    total = values = nans = highs = lows = 0
    for row in sums:
        base, *limbs, n, nan, high, low = row.tolist()
        values, nans, highs, lows = values + n, nans + nan, highs + high, lows + low
        for k, limb in enumerate(limbs, base):
            if limb:
                total += limb << (k * LIMB_BITS + _SHIFT)
    if values == 0:
        return None
    if nans or (highs and lows):
        return float("nan")
    if highs:
        return float("inf")
    if lows:
        return float("-inf")
    try:
        return total / (1 << _SHIFT)
    except OverflowError:
        return float("inf") if total > 0 else float("-inf")


@F.pandas_udf(T.DoubleType())
def parts_to_double(sums: pd.Series) -> pd.Series:
    """Nearest double to the exact value of collected sums."""
    return pd.Series([_combine(s) for s in sums], dtype="float64")


def exact_sum(df: DataFrame, keys: list[str], value: str, out: str, counts: list[str] | None = None) -> DataFrame:
    """``SELECT keys, SUM(value) AS out GROUP BY keys`` with the sum exact, then rounded once.

    NULL values are skipped and a group of only NULLs gives NULL; NaN, or infinities of both
    signs, give NaN; an infinity of one sign gives that infinity. Hot keys are harmless: the
    first aggregate is partial per task and its rows are one per key and base. ``counts`` are integer
    columns to add up in the same pass.
    """
    counts = counts or []
    add_up = [F.sum(c).alias(c) for c in counts]
    per_base = df.select(*keys, *counts, *exact_parts(F.col(value).cast("double"))) \
        .groupBy(*keys, BASE).agg(*part_sums(), *add_up)
    per_key = per_base.groupBy(*keys).agg(collected_parts().alias("_sums"), *add_up)
    return per_key.select(*keys, *counts, parts_to_double("_sums").alias(out))


class ExactTotal:
    """An exact sum that grows value by value, for running totals inside a task.

    Finite values are kept as a whole number of ``2**-1152``, which every double is. Its text form drops trailing
    zero bits, so totals of money take a few dozen characters and travel between tasks as strings.
    """

    __slots__ = ("bits", "other", "n")

    def __init__(self, text: str | None = None):
        self.bits, self.other, self.n = 0, 0.0, 0
        if text:
            self.merge(text)

    def add(self, x: float | None) -> None:
        if x is None:
            return
        self.n += 1
        if math.isfinite(x):
            num, den = x.as_integer_ratio()
            self.bits += num << (_SHIFT + 1 - den.bit_length())
        else:
            self.other += x  # infinities of both signs make NaN, as does NaN

    def merge(self, text: str) -> None:
        odd, zeros, other, n = text.split("|")
        self.bits += int(odd) << int(zeros)
        self.other += float(other)
        self.n += int(n)

    def text(self) -> str:
        zeros = max(0, (self.bits & -self.bits).bit_length() - 1)
        return f"{self.bits >> zeros}|{zeros}|{self.other}|{self.n}"

    def value(self) -> float | None:
        """The nearest double, or None without any value."""
        if self.n == 0:
            return None
        if self.other != 0:
            return self.other
        try:
            return self.bits / (1 << _SHIFT)
        except OverflowError:
            return math.copysign(math.inf, self.bits)
