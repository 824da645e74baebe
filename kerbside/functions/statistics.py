"""Statistical aggregates that return null when undefined, rather than an error or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: return whether the group has more than one distinct value."""
    return F.min(value) < F.max(value)


def sketched_median(value: Column | str) -> Column:
    """Aggregate function: approximate the lower median with a bounded-size sketch. Exact for small groups."""
    return percentile_approx(value, 0.5).cast("double")


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if x or y is constant."""
    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    coefficient = try_divide(regr_sxy(y, x), denominator)
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    return when(has_multiple_values(x) & has_multiple_values(y), clamped)
