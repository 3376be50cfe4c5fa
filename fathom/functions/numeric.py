"""Null-safe arithmetic helpers (ANSI mode is on by default in Spark 4)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column, zero=0.0) -> Column:
    """num / den, or ``zero`` when the denominator is 0 (or null)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(zero))


def is_finite(x: Column) -> Column:
    """True when x is a number that is neither NaN nor infinite (null is not finite)."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def finite_or_null(x: Column) -> Column:
    """NaN and infinities become null; Spark orders NaN above every number otherwise."""
    return F.when(is_finite(x), x)


def all_finite(arr: Column) -> Column:
    """True when an array is non-null and every element is finite."""
    return arr.isNotNull() & F.forall(arr, lambda v: F.coalesce(is_finite(v), F.lit(False)))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; null (not an error) when n < 2 or a variance is 0."""
    den = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(den > 0, F.try_divide(F.covar_pop(x, y), den))
