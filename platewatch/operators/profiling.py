"""Data profiling: type inference, null counts, value distributions and distinct row counts."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from platewatch.functions.numbers import (
    is_integer_literal,
    is_number,
    long_digits,
    round_half_even,
)
from platewatch.functions.rows import column, quoted, row_digest
from platewatch.functions.text import strip
from platewatch.storage.workspace import materialize

# Ordered from narrowest to widest: each type can represent all values of the preceding types.
_TYPES_BY_WIDTH = ["empty", "bigint", "double", "string"]


def compute_metrics(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    name_col: str = "metric",
    value_col: str = "value",
) -> DataFrame:
    """Compute aggregates of the same type in one pass. Returns one row per aggregate, even for empty input."""
    metrics_map = map_from_arrays(lit(list(aggregates)), array(*aggregates.values()))
    return df.agg(metrics_map.alias("results")).select(
        explode("results").alias(name_col, value_col)
    )


def inferred_type(text: Column) -> Column:
    """Return an aggregate naming the narrowest type that fits all non-null values, or 'empty' if there are none."""
    type_index = (
        when(is_integer_literal(text), 1)
        .when(is_number(text), 2)
        .when(isnotnull(text), 3)
    )
    return get(lit(_TYPES_BY_WIDTH), zeroifnull(F.max(type_index)))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Return the `inferred_type` of each column in an all-string DataFrame."""
    return dict(
        zip(
            df.columns,
            df.agg(*[inferred_type(column(name)) for name in df.columns]).first(),
        )
    )


def distinct_row_count(df: DataFrame, numeric: Collection[str] = ()) -> int:
    """Count distinct rows, treating nulls as equal. String columns in `numeric` are compared as numbers.

    Only one hash per row is shuffled, regardless of the number of columns.
    """
    text_columns = [name for name in df.columns if name not in numeric]
    # Use a single array expression: one expression per column generates a method too large for the JVM to compile.
    numeric_strings = array(*map(column, numeric)).cast("array<string>")
    normalized_df = df.select(
        *map(column, text_columns),
        array_join(transform(numeric_strings, long_digits), ",", ""),
        # Adding zero normalizes -0.0 to 0.0.
        transform(numeric_strings, lambda number: strip(number).cast("double") + 0.0),
    )
    positional_names = [str(index) for index in range(len(normalized_df.columns))]
    return (
        normalized_df.toDF(*positional_names)
        .select(row_digest(positional_names).alias("digest"))
        .distinct()
        .count()
    )


def null_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and percentage (to one decimal place) for each of `columns` that contains nulls."""
    row_count = count("*")
    counts = {name: array(row_count, count(column(name))) for name in columns}
    total_count = col("counts")[0]
    non_null_count = col("counts")[1]
    return (
        compute_metrics(df, counts, "column_name", "counts")
        .filter(non_null_count < total_count)
        .select(
            "column_name",
            (total_count - non_null_count).alias("null_count"),
            round_half_even(
                try_divide(100 * (total_count - non_null_count), total_count), 1
            ).alias("null_pct"),
        )
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and share of all rows for each value, including null, in the given string columns."""
    unpivoted_df = df.unpivot([], list(map(quoted, columns)), "column_name", "value")
    counts = materialize(
        unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("row_count"))
    )
    total_rows = counts.select(F.sum("row_count") / len(columns)).scalar()
    return counts.withColumn("share", col("row_count") / total_rows)


def value_range(df: DataFrame, column_name: str) -> DataFrame:
    """Return a single row with the column's non-null count, minimum and maximum."""
    return df.agg(
        count(column_name).alias("value_count"),
        F.min(column_name).alias("earliest"),
        F.max(column_name).alias("latest"),
    )
