"""Sums, ratios and swing detection.

Monetary amounts stay decimal until they are divided, so totals never depend on partitioning.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(28,2)"

# Minimum relative change, in either direction, that counts as a swing.
SWING_THRESHOLD = 0.25


def total(measure: ColumnOrName) -> Column:
    """Sum a measure, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(measure), F.lit(0))


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TYPE``, treating null as 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute ``current / previous - 1`` as a double.

    A change from 0 to a non-zero value is infinite, so it always counts as a swing. The result is
    null if both values are 0 or either is null.
    """
    current = as_column(current)
    previous = as_column(previous)
    return F.when(
        (previous == 0) & (current != 0), F.signum(current) * math.inf
    ).otherwise(ratio(current, previous) - 1)


def is_swing(change: ColumnOrName, threshold: float = SWING_THRESHOLD) -> Column:
    """Check whether a relative change reaches the threshold in either direction. Never null."""
    # Spark orders NaN above every number, so it must be excluded explicitly.
    magnitude = F.abs(F.nanvl(change, F.lit(None)))
    return F.coalesce(magnitude >= threshold, F.lit(False))
