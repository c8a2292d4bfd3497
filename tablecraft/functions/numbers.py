"""Means and percentages computed from exact sums and counts.

Averages are written as ``sum / count`` on an exact integer or decimal sum, so
the result does not depend on the order in which partial sums are combined.
Rounding is done on the exact ratio with integer arithmetic (half up), never
on an already rounded binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double; NULL when ``count`` is 0 or ``total`` is NULL."""
    return F.try_divide(total.cast("double"), count)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, as a double.

    Both inputs are non-negative whole numbers (counts, sums of counts or of
    whole scores). The quotient ``floor((2 * n * 10^p + d) / (2 * d))`` is exact
    in integer arithmetic; only the final scaling by ``10^p`` is a division of
    doubles. NULL when the denominator is 0 or either input is NULL.
    """
    scale = 10**places
    n = numerator.cast("long")
    d = denominator.cast("long")
    top = n * (2 * scale) + d
    bottom = d * 2
    quotient = F.try_divide((top - F.pmod(top, bottom)).cast("double"), bottom)
    return F.when(d > 0, quotient / F.lit(float(scale)))
