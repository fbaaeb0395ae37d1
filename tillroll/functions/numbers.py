"""Column expressions for rates, percentages and handling non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return F.when(F.abs(value) < math.inf, value)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator * 100 / denominator` without rounding, or null if the denominator is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def reorder_rate(reorder_count: Column, line_count: Column) -> Column:
    """Return the reorder percentage as stored in the marts, rounded to two decimal places.

    Unlike `percent`, this divides before multiplying, which can change the rounded result: 23 of 160 is 14.37 here
    and 14.38 with `percent`. Published metrics depend on both, so neither formula should change.
    """
    return F.round(F.try_divide(reorder_count, line_count) * 100, 2)


def sum_or_zero(column: str | Column) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def count_reorders() -> Column:
    """Count the lines where `reordered` is exactly 1, so that invalid values such as -1 or 3 don't distort a rate."""
    return F.count_if(F.col("reordered") == 1)
