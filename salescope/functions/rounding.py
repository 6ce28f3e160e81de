"""Exact money arithmetic and rounding half away from zero.

Money is summed as decimals, which is exact and independent of the order rows
arrive in. Means and ratios are rounded from the exact sums in integer units
(cents, hundredths of a percent) with ``div``, so no intermediate decimal
rounding can move a value across a half-way point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _half_away_quotient(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, for integral decimal columns, den != 0."""
    a = F.abs(num)
    b = F.abs(den)
    q = _div(a * 2 + b, b * 2)
    return q * F.when((num < 0) != (den < 0), -1).otherwise(1)


def money(total: Column) -> Column:
    """A decimal money sum (already exact at 2 places) as a double."""
    return total.cast("double")


def rounded_mean(c: str | Column, scale: int = 2) -> Column:
    """Aggregate: mean of a decimal column, rounded half away from zero to ``scale``.

    NULLs are skipped; the result is NULL when there are no values. The mean is
    taken from the exact decimal sum and the non-NULL count.
    """
    col = F.col(c) if isinstance(c, str) else c
    return mean_of_sums(F.sum(col), F.count(col), scale)


def mean_of_sums(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact decimal ``total`` over ``count`` values, rounded half away from zero to ``scale``.

    Lets a mean be finished from partial sums and counts, e.g. after pre-aggregation.
    """
    units = 10**scale
    total_u = (total * units).cast(_WIDE)
    n = count.cast(_WIDE)
    q = _half_away_quotient(total_u, n).cast(_WIDE)
    return F.when(n > 0, (q / F.lit(units)).cast("double"))


def exact_mean(c: str | Column) -> Column:
    """Aggregate: unrounded mean of a decimal column as a double, from the exact sum."""
    col = F.col(c) if isinstance(c, str) else c
    n = F.count(col)
    return F.when(n > 0, F.sum(col).cast("double") / n)


def _wide_quotient(num: Column, den: Column, factor: int) -> Column:
    """round(factor * num / den) half away from zero, for money of any size, den != 0."""
    return _half_away_quotient((num * 100).cast(_WIDE) * factor, (den * 100).cast(_WIDE))


# Below this many cents, per-row ratios are computed in 64-bit integers without overflow.
_LONG_SAFE_CENTS = 10**12


def half_away_ratio(num: Column, den: Column, factor: int = 100, scale: int = 2) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, as decimal.

    ``num`` and ``den`` are decimals with at most two decimal places (money). The
    result is NULL when either is NULL or ``den`` is zero.

    Money of realistic size takes a 64-bit integer path; larger amounts fall back to
    38-digit decimals. Both are exact.
    """
    units = 10**scale
    num_l = (num * 100).try_cast("bigint")
    den_l = (den * 100).try_cast("bigint")
    small = (F.abs(num_l) < _LONG_SAFE_CENTS) & (F.abs(den_l) < _LONG_SAFE_CENTS)
    fast = _half_away_quotient(num_l * (factor * units), den_l)
    q = F.when(small, fast).otherwise(_wide_quotient(num, den, factor * units)).cast(_WIDE)
    return F.when(den != 0, (q / F.lit(units)).cast(f"decimal(18,{scale})"))


def money_cents(c: Column) -> Column:
    """A 2-place money decimal as integer cents, through a double.

    Exact while the amount is below 2^52 cents; callers check the size before
    relying on it.
    """
    return F.rint(c.cast("double") * 100).cast("bigint")


def percent_change(new: Column, base: Column, scale: int = 2) -> Column:
    """100 x (new - base) / base, half away from zero to ``scale`` places, as decimal.

    Per-row form for 2-place money of any size. It takes few steps, since cleaning a line is one
    generated method, and Java never compiles methods of more than 8,000 bytes.
    NULL when either is NULL or ``base`` is zero.
    """
    units = 10**scale
    q = _half_away_quotient((new - base) * (100 * units), base).cast(_WIDE)
    return F.when(base != 0, (q / F.lit(units)).cast(f"decimal(18,{scale})"))
