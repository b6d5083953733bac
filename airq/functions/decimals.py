"""Exact fixed-point arithmetic on columns.

Spark's decimal division keeps only six fractional digits before a later ``round`` sees the
value, so a quotient lying within a millionth of a rounding tie can round twice. The helpers
here do the division on whole numbers instead: values are scaled to integers, and the quotient
is rounded half away from zero with integer floor division, which is exact for any group size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def unscaled(value: Column, scale: int) -> Column:
    """A decimal column with ``scale`` fractional digits as a whole number of its last unit."""
    return (value * F.lit(10**scale)).cast("long")


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for whole numbers with b > 0, computed exactly in 38-digit decimals."""
    a38, b38 = a.cast(_WIDE), b.cast(_WIDE)
    return ((a38 - F.pmod(a38, b38)) / b38).cast(_WIDE)


def rounded_quotient(numerator: Column, denominator: Column, scale: int, precision: int = 12) -> Column:
    """round(numerator / denominator) half away from zero, as ``decimal(precision, scale)``.

    Both arguments are whole numbers; the result counts units of 10**-scale, so callers scale
    the numerator accordingly (for example a sum of thousandths divided by ten times a count
    gives hundredths). NULL when the denominator is NULL or zero.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    magnitude = _floor_div(F.lit(2) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    negative = (n < 0) != (d < 0)
    units = F.when(negative, -magnitude).otherwise(magnitude)
    value = units * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))


def rounded_whole(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero of whole numbers as a long; NULL when the
    denominator is NULL or zero. Several times faster than decimals, for work on every reading;
    twice either number must fit in a long."""
    n, d = F.abs(numerator), F.nullif(F.abs(denominator), F.lit(0))
    magnitude = F.call_function("div", F.lit(2) * n + d, F.lit(2) * d)
    return F.when((numerator < 0) != (denominator < 0), -magnitude).otherwise(magnitude)


def rounded_mean(values_unscaled_sum: Column, count: Column, in_scale: int, out_scale: int) -> Column:
    """Mean of fixed-point values from the sum of their unscaled integers and their count."""
    shift = in_scale - out_scale
    if shift >= 0:
        return rounded_quotient(values_unscaled_sum, count * F.lit(10**shift), out_scale)
    return rounded_quotient(values_unscaled_sum * F.lit(10**-shift), count, out_scale)


def rounded_percent(part: Column, whole: Column, scale: int = 1) -> Column:
    """part * 100 / whole rounded half away from zero to ``scale`` places, as decimal(5, scale)."""
    return rounded_quotient(part * F.lit(100 * 10**scale), whole, scale, precision=5)


def mean_of(col: Column, scale: int, out_scale: int) -> Column:
    """Aggregate: exact mean of the non-NULL values of a fixed-point column, rounded half away
    from zero to ``out_scale`` places; NULL when there are none. The decimal sum is exact (Spark
    adds the unscaled longs) and is scaled to a whole number once per group."""
    return rounded_mean(unscaled(F.sum(col), scale), F.count(col), scale, out_scale)
