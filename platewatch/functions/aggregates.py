"""Aggregate expressions for selecting and counting values. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    when,
)


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return the non-null value with the lowest `order_by`. Plain `min_by` could select a null."""
    return min_by(value, when(isnotnull(value), order_by))


def last_non_null(value: Column, order_by: Column) -> Column:
    """Return the non-null value with the highest `order_by`."""
    return max_by(value, when(isnotnull(value), order_by))


def count_equal(value: Column, target: str) -> Column:
    """Count the rows where `value` equals `target`, returning 0 if none match."""
    return count_if(value == target)


def any_non_null(value: Column) -> Column:
    """Check whether any row has a non-null value."""
    return bool_or(isnotnull(value))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
