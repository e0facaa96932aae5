"""Numeric column expressions that handle nulls, non-finite values and overflow."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def null_to_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def to_double_or_zero(col_name: str) -> Column:
    """Cast to double, replacing null, NaN and unparseable strings with 0."""
    return null_to_zero(nanvl(col(col_name).try_cast("double"), lit(0.0)))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(column))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals; null if `denominator` is 0."""
    return try_divide(
        numerator.cast("decimal(19,0)") * 100, denominator.cast("decimal(19,0)")
    ).cast("decimal(5,2)")
