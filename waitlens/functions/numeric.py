"""Exact means and the rounding rules used across the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(col: Column | str) -> Column:
    """Mean of a decimal column as a high-scale decimal (sum over count, no early rounding)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))


def mean_double(col: Column | str) -> Column:
    """Mean of a decimal column as a double, computed from the exact sum."""
    return exact_mean(col).cast("double")


def half_even(col: Column, digits: int) -> Column:
    """Round halves to even (the rule of Python and NumPy rounding)."""
    return F.bround(col, digits)


def half_away(col: Column, digits: int) -> Column:
    """Round halves away from zero (the rule of SQL ROUND on decimals)."""
    return F.round(col, digits)


def to_whole(col: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero, as bigint."""
    return F.round(col, 0).cast("bigint")



def exact_percentile(col: Column | str, p: float, scale: int = 2) -> Column:
    """Interpolated percentile of a decimal column, exact up to the interpolation weight.

    The values are scaled to whole numbers first, so Spark's interpolation works
    on integers that a double holds exactly; for p = 0.5 the result is the exact
    mean of the two middle values. Returned as decimal(38, scale + 2).
    """
    c = F.col(col) if isinstance(col, str) else col
    factor = 10 ** scale
    whole = (c * F.lit(factor)).cast("bigint")
    return (F.percentile(whole, F.lit(p)).cast(f"decimal(38,{2})") / F.lit(factor)).cast(f"decimal(38,{scale + 2})")


def exact_median(col: Column | str, scale: int = 2) -> Column:
    """Median (mean of the two middle values for an even count) as an exact decimal."""
    return exact_percentile(col, 0.5, scale)
