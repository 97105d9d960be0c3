"""Exact decimal arithmetic: rounded ratios, percentages, threshold tests and years.

Rounded ratios drive filters and cut-offs, so they must be exact. Spark's decimal division
rounds the quotient to six places before any later ``round``, which can round twice
(1.004999.6 % becomes 1.01). Here a ratio is computed on integers instead: with
``N = n * 10**s`` and ``D = d * 10**s`` exact integers, the ratio in units of the last kept
digit, rounded half away from zero, is ``sign(N*D) * floor((2*f*10**k*|N| + |D|) / (2*|D|))``.
Every step is an exact ``decimal(38,0)`` operation inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c: Column | str, scale: int) -> Column:
    """``c * 10**scale`` as an exact ``decimal(38,0)``; ``c`` has at most ``scale`` decimals.

    The product is integral, so it stays exact whatever scale Spark gives it, and products
    of such integers keep every digit, where a product of two wide decimals with scales
    would have its scale cut to 6.
    """
    c = _col(c)
    return (c * F.lit(10**scale) if scale else c).cast(WIDE)


def round_ratio(
    n: Column | str, d: Column | str, *, digits: int = 2, factor: int = 1, input_scale: int = 2
) -> Column:
    """``round(factor * n / d, digits)`` exactly, halves away from zero.

    NULL when ``d`` is zero or NULL, so one empty group never aborts a large job.
    ``input_scale`` must be at least the number of decimals of ``n`` and ``d``.
    """
    num, den = unscaled(n, input_scale), unscaled(d, input_scale)
    top = F.abs(num) * F.lit(2 * factor * 10**digits) + F.abs(den)
    bottom = F.abs(den) * F.lit(2)
    # floor(top / bottom): top minus its remainder divides exactly; a zero bottom gives NULL.
    units = F.try_divide(top - F.try_mod(top, bottom), bottom).cast(WIDE)
    signed = F.when((num < 0) != (den < 0), -units).otherwise(units)
    step = F.lit(Decimal(1).scaleb(-digits))
    return (signed * step).cast(DecimalType(38, digits))


def pct(n: Column | str, d: Column | str, *, input_scale: int = 2) -> Column:
    """``100 * n / d`` rounded half away from zero to 2 places, exact; NULL for d = 0."""
    return round_ratio(n, d, digits=2, factor=100, input_scale=input_scale)


def ratio_exceeds(n: Column | str, d: Column | str, threshold: int | Decimal) -> Column:
    """Whether the unrounded ``100 * n / d`` is strictly above ``threshold``.

    Compared by cross-multiplying, so no quotient is ever rounded: a negative ``d``
    flips the comparison and a zero or NULL ``d`` gives NULL, which a filter drops.
    """
    n, d = _col(n), _col(d)
    scaled_n, scaled_t = n * F.lit(100), d * F.lit(threshold)
    return F.when(d > 0, scaled_n > scaled_t).when(d < 0, scaled_n < scaled_t)


def exceeds_multiple(value: Column | str, total: Column | str, count: Column | str,
                     factor: Decimal) -> Column:
    """Whether ``value > factor * total / count`` (``value`` above a multiple of a mean),
    compared exactly by cross-multiplying; NULL when the mean is undefined."""
    value, total, count = _col(value), _col(total), _col(count)
    return F.when(count > 0, value * count > F.lit(factor) * total)


def below_mean(value: Column | str, total: Column | str, count: Column | str) -> Column:
    """Whether ``value < total / count``, exactly; NULL when the mean is undefined."""
    value, total, count = _col(value), _col(total), _col(count)
    return F.when(count > 0, value * count < total)


def above_mean(value: Column | str, total: Column | str, count: Column | str) -> Column:
    """Whether ``value > total / count``, exactly; NULL when the mean is undefined."""
    value, total, count = _col(value), _col(total), _col(count)
    return F.when(count > 0, value * count > total)


def in_years(ts: Column | str, first: int, last: int | None = None) -> Column:
    """``first <= year(ts) <= last`` as a half-open timestamp range.

    A range reaches the Parquet reader as pushed filters and row-group pruning,
    whereas ``year(ts) = y`` is evaluated only after every row has been read.
    """
    last = first if last is None else last
    ts = _col(ts)
    return (ts >= _year_start(first)) & (ts < _year_start(last + 1))


def _year_start(year: int) -> Column:
    # A timestamp_ntz literal: no session time zone is involved, and it folds to a constant.
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def calendar_year(ts: Column | str) -> Column:
    return F.year(_col(ts))
