"""Build entity, lookup and date dimensions for a star schema."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    expr,
    lit,
    month,
    pmod,
    quarter,
    struct,
    when,
    year,
)

from platewatch.functions.aggregates import last_non_null
from platewatch.functions.dates import month_name, weekday_name
from platewatch.functions.rows import column
from platewatch.operators.ordered import add_global_row_number


def recency(timestamp_col: str, order_cols: Sequence[str]) -> Column:
    """Return a sort key that is highest for the latest record.

    Null timestamps rank lowest, and ties go to the row that sorts first by the integer `order_cols`.
    Bitwise NOT reverses their order and, unlike negation, cannot overflow.
    """
    reversed_order = [
        bitwise_not(column(name)).alias(f"not_{name}") for name in order_cols
    ]
    return struct(column(timestamp_col), *reversed_order)


def drop_superseded_duplicates(
    df: DataFrame, columns: Sequence[str], timestamp_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Select the given columns and drop rows that duplicate the `columns` of a row with higher `recency`.

    These rows cannot affect a dimension. Selecting strings by a struct key makes each task sort all its
    rows. Packing the timestamp and last order column into one decimal lets it hold only distinct rows.
    """
    if not order_cols or dict(df.dtypes)[timestamp_col] != "timestamp_ntz":
        return df.select(*map(column, [*columns, timestamp_col, *order_cols]))
    *leading_cols, last_col = order_cols
    radix = lit(Decimal(10**20))
    offset = lit(Decimal(2**63))
    epoch_seconds = (
        column(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("decimal(18,6)")
    # Nulls rank lowest in both parts of the packed key.
    epoch_micros = coalesce(
        (epoch_seconds * 10**6).cast("decimal(18,0)"), lit(Decimal(1 - 10**18))
    )
    tiebreaker = coalesce(offset - column(last_col), lit(0))
    latest = df.groupBy(*map(column, [*columns, *leading_cols])).agg(
        F.max(column(timestamp_col)).alias(timestamp_col),
        pmod(F.max(epoch_micros * radix + tiebreaker), radix).alias(last_col),
    )
    unpacked = when(column(last_col) > 0, offset - column(last_col)).cast(
        df.schema[last_col].dataType
    )
    return latest.select(
        *map(column, [*columns, timestamp_col, *leading_cols]), unpacked.alias(last_col)
    )


def build_entity_dimension(
    df: DataFrame, key: str, attributes: Sequence[str], recency_key: Column
) -> DataFrame:
    """Return one row per non-null key, with each attribute's latest non-null value by `recency_key`.

    Attributes are resolved independently, so a null in a recent row does not overwrite an older value.
    """
    latest_values = [
        last_non_null(column(name), column("_newest")).alias(name)
        for name in attributes
    ]
    keyed_rows = df.dropna(subset=key).withColumn("_newest", recency_key)
    return (
        keyed_rows.groupBy(key).agg(*latest_values)
        if latest_values
        else keyed_rows.select(key).distinct()
    )


def build_lookup_dimension(
    df: DataFrame, value_col: str, surrogate_key: str
) -> DataFrame:
    """Assign consecutive surrogate keys from 1 to a column's distinct non-null values, in code point order."""
    return add_global_row_number(
        df.select(value_col).dropna().distinct(), [value_col], surrogate_key
    )


def build_date_dimension(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return the distinct non-null values of a timestamp column with their calendar attributes."""
    timestamps = df.select(timestamp_col).dropna().distinct()
    return timestamps.select(
        timestamp_col,
        year(timestamp_col).alias("year"),
        month(timestamp_col).alias("month"),
        month_name(timestamp_col).alias("month_name"),
        quarter(timestamp_col).alias("quarter"),
        weekday_name(timestamp_col).alias("day_of_week"),
    )
