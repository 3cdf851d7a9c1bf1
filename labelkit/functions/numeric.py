"""Numeric column expressions for scores, losses and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_FLOOR = -100.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sigmoid(z) -> Column:
    """Logistic function 1 / (1 + exp(-z))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def clamped_ln(x) -> Column:
    """Natural log floored at -100, with ln(0) counted as -100 (the convention of
    common deep-learning cross-entropy losses)."""
    c = _col(x)
    return F.when(c > 0, F.greatest(F.log(c), F.lit(LOG_FLOOR))).otherwise(F.lit(LOG_FLOOR))


def bce(y, s) -> Column:
    """Binary cross-entropy of score ``s`` against a possibly soft target ``y``."""
    y, s = _col(y), _col(s)
    return -(y * clamped_ln(s) + (F.lit(1.0) - y) * clamped_ln(F.lit(1.0) - s))


def is_finite(x) -> Column:
    """True for a value that is neither NULL nor NaN."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c)


def has_nan(arr) -> Column:
    """True when an array holds at least one NaN (NULL for a NULL array)."""
    return F.exists(_col(arr), lambda v: F.isnan(v))


def safe_ratio(num, den, zero=0.0) -> Column:
    """num / den, or ``zero`` when den is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(zero))


def exact_sum(value: Column) -> Column:
    """Sum of doubles to 16 decimals, the same in whatever order the rows come."""
    return F.sum(value.cast("decimal(38,16)")).cast("double")


def exact_mean(value: Column) -> Column:
    """Mean of the non-NULL values, independent of row order."""
    return F.try_divide(exact_sum(value), F.count(value))
