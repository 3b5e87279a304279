"""Percentages with the rounding and zero-denominator rules of each report.

Operand order matters for the last digit (23/80 gives 28.7 one way and 28.8
the other), so each helper states its formula.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_even(n: Column, d: Column) -> Column:
    """``n / d * 100`` to one decimal, half to even; null when ``d`` is 0."""
    return F.when(d != 0, F.bround(n.cast("double") / d * F.lit(100.0), 1))


def pct_half_up(n: Column, d: Column, when_zero=None) -> Column:
    """``n / d * 100`` to one decimal, half up; ``when_zero`` when ``d`` is 0."""
    rate = F.round(n.cast("double") / d * F.lit(100.0), 1)
    return F.when(d != 0, rate).otherwise(F.lit(when_zero).cast("double"))


def pct_times_hundred_first(n: Column, d: Column) -> Column:
    """``n * 100 / d`` to one decimal, half up; null when ``d`` is 0."""
    return F.when(d != 0, F.round(n.cast("double") * F.lit(100.0) / d, 1))
