"""Column expressions shared by the jobs: exact means, rounding, units and calendar fields.

Every helper returns a ``Column`` so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c: str | Column, scale: int) -> Column:
    """A value with at most ``scale`` decimals as its exact integer count of units (e.g. tenths).

    Works for decimals and for doubles that hold rounded values such as 12.3.
    """
    return F.round(col_(c) * F.lit(10**scale), 0).cast("long")


def unscaled_ratio(unscaled_sum: Column, count: Column, scale: int) -> Column:
    """Exact integer sum over count x 10^scale: one correctly rounded double division."""
    return unscaled_sum.cast("double") / (count * F.lit(10**scale)).cast("double")


def exact_mean(c: str | Column, scale: int | None = None) -> Column:
    """Mean of a numeric column as a double, nulls skipped, null when all are null.

    For a decimal column of known ``scale`` the mean is the correctly rounded double of
    the exact decimal mean: the integer sum of units is divided once. Without a scale
    the decimal sum is converted to double first.
    """
    c = col_(c)
    if scale is None:
        return F.sum(c).cast("double") / F.count(c)
    return unscaled_ratio(F.sum(unscaled(c, scale)), F.count(c), scale)


def decimal_scale(df, name: str) -> int | None:
    """Scale of a decimal column of ``df``, or None for other types."""
    dt = df.schema[name].dataType
    return dt.scale if isinstance(dt, T.DecimalType) else None


def decimal_quotient(numerator: Column, denominator: Column) -> Column:
    """Decimal division keeping 18 fractional digits, null when the denominator is 0."""
    num = numerator.cast(T.DecimalType(28, 8))
    den = denominator.cast(T.DecimalType(20, 0))
    return F.try_divide(num, den)


def round_half_away(c: Column, digits: int) -> Column:
    """Round a decimal half away from zero (Spark's HALF_UP on decimals), then to double."""
    return F.round(c, digits).cast("double")


def fahrenheit_to_celsius(c: Column) -> Column:
    return (c - F.lit(32)) * F.lit(5) / F.lit(9)


def calendar_weekday(date_col: str | Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(col_(date_col)).cast("int")


def calendar_month(date_col: str | Column) -> Column:
    return F.month(col_(date_col)).cast("int")


def calendar_year(date_col: str | Column) -> Column:
    return F.year(col_(date_col)).cast("int")


def year_month(date_col: str | Column) -> Column:
    """``yyyy-MM`` text used as the storage partition of daily tables."""
    return F.date_format(col_(date_col), "yyyy-MM")


def char_length_over(c: str | Column, limit: int) -> Column:
    """True when a text value is longer than ``limit`` Unicode characters (false for null)."""
    c = col_(c)
    return F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))
