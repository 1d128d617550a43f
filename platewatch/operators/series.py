"""Monthly time series operators. With one row per key and month, window partitions stay small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import add_months, coalesce, col, explode, lead

from platewatch.functions.dates import to_month_index, month_sequence


def forward_fill_months(
    df: DataFrame, keys: Sequence[str], month_col: str, until: Column | None = None
) -> DataFrame:
    """Forward-fill missing months for each key and flag the generated rows as `filled`.

    Each series ends at its last row, or extends through the month `until` if given.
    """
    next_month = lead(month_col).over(Window.partitionBy(*keys).orderBy(month_col))
    fill_end_month = coalesce(
        add_months(next_month, -1), col(month_col) if until is None else until
    )
    return (
        df.withColumn("_last", fill_end_month)
        .withColumn("_month", explode(month_sequence(col(month_col), col("_last"))))
        .withColumns(
            {"filled": col("_month") != col(month_col), month_col: col("_month")}
        )
        .drop("_last", "_month")
    )


def trailing_months_window(
    keys: Sequence[str], month_col: str, num_months: int
) -> WindowSpec:
    """Return a window over the `num_months` calendar months ending at the row's month, counting empty months."""
    return (
        Window.partitionBy(*keys)
        .orderBy(to_month_index(month_col))
        .rangeBetween(1 - num_months, 0)
    )
