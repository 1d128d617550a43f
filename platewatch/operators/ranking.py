"""Ranking and rolling-window operators. Ranked results include a 1-based `position` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_position, avg, col, count, lit, row_number, when

from platewatch.operators.ordered import SortKey


def top_k(df: DataFrame, order_by: Sequence[SortKey], k: int) -> DataFrame:
    """Return the first `k` rows ordered by `order_by`. Each task emits only its local top `k`."""
    position = row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(k).select(position.alias("position"), *df.columns)
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[SortKey], k: int
) -> DataFrame:
    """Return the first `k` rows of each group. Spark applies the limit both before and after the shuffle."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def order_by_list(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Return the rows whose `key` is in `values`, in list order. Expects one row per key."""
    list_position = array_position(lit(list(values)), col(key))
    return top_k(df.filter(col(key).isin(*values)), [list_position], len(values))


def rolling_mean(
    value_col: str, order_col: str, rows: int, min_rows: int, keys: Sequence[str] = ()
) -> Column:
    """Return the mean over the `rows` rows ending at the current row, or null with fewer than `min_rows` values.

    This uses a standard window and is intended for pre-aggregated series, such as one row per month.
    """
    frame = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(1 - rows, 0)
    return when(count(value_col).over(frame) >= min_rows, avg(value_col).over(frame))
