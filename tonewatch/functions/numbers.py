"""Numeric helpers with consistent handling of missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.when(~F.isnan(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sign(value: Column, zero_below: float = 0.0) -> Column:
    """Return -1, 0 or 1, treating magnitudes below ``zero_below`` as 0. Null and NaN give null."""
    return F.when(F.abs(value) < zero_below, 0).otherwise(
        F.signum(nan_to_null(value)).cast("int")
    )


def sentiment_class(value: Column) -> Column:
    """Map a label or score to its class: 0 if negative, 1 if zero, 2 if positive."""
    return sign(value) + 1


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )
