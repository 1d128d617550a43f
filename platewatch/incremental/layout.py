"""Partitioning scheme for incremental tables."""

from pyspark.sql import Column
from pyspark.sql.functions import month, year, zeroifnull


def month_partition_key(date_col: str = "inspection_date") -> Column:
    """Return the month as yyyymm, or 0 for a null date. Most updates affect only the last few months."""
    return zeroifnull(year(date_col) * 100 + month(date_col))
