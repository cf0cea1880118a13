"""Cleaning rules and null-safe arithmetic for numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NOTATION = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"\A\s*(?:{DECIMAL_NOTATION}|(?i:[+-]?(?:nan|inf|infinity)))\s*\z"


def parse_double(text: Column) -> Column:
    """Parse `text` as a double, returning null if it is invalid.

    The pattern rejects Java-specific literals such as '3d', which a plain cast would parse as 3.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_finite(column: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite; null for null input."""
    return F.abs(column) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Null stays null; NaN sorts above all numbers and becomes `high`."""
    return F.when(value <= low, low).when(value >= high, high).otherwise(value)


def rate(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null. The result may exceed 1."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def percent_deviation(actual: Column, target: Column) -> Column:
    """Return the percentage deviation of `actual` from `target`; null for a zero target."""
    return F.try_divide(actual - target, target) * 100


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion; the default `z` gives 95% confidence."""
    centre = (successes + z**2 / 2) / (trials + z**2)
    margin = (
        z
        * F.sqrt(successes * (1 - F.try_divide(successes, trials)) + z**2 / 4)
        / (trials + z**2)
    )
    # Set the 0 and 1 bounds explicitly to avoid floating-point rounding error.
    low = F.when(successes == 0, 0.0).otherwise(centre - margin)
    high = F.when(successes == trials, 1.0).otherwise(centre + margin)
    return low, high


def share_true(col_name: str) -> Column:
    """Aggregate a boolean column to the fraction of its non-null values that are true."""
    return F.avg(F.col(col_name).cast("int"))
