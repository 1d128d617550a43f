"""Flatten semi-structured records, stored as maps, into tables."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, try_element_at

from platewatch.errors import DataError
from platewatch.functions.text import normalize_name
from platewatch.operators.columns import make_unique_name

MAX_COLUMNS = 10_000


def discover_column_names(
    names_df: DataFrame, max_columns: int = MAX_COLUMNS
) -> list[str]:
    """Return the sorted distinct values of the first column, for use as column names.

    Raises `DataError` if there are more than `max_columns`, which indicates that the names are really data.
    If a second column identifies each name's source, the error reports the source with the most names.
    """
    name_col, *source_cols = names_df.columns
    column_names = sorted(
        row[0] for row in names_df.select(name_col).distinct().take(max_columns + 1)
    )
    if len(column_names) <= max_columns:
        return column_names
    message = f"The records have more than max_columns={max_columns} different keys"
    if source_cols:
        widest_source, key_count = (
            names_df.distinct()
            .groupBy(*source_cols)
            .count()
            .orderBy(desc("count"), *source_cols)
            .first()
        )
        message += f"; {source_cols[0]} {widest_source} has the most, {key_count}"
    raise DataError(message)


def expand_map_column(
    df: DataFrame, map_col: str, keys: Sequence[str], exempt: Collection[str] = ()
) -> DataFrame:
    """Replace `map_col` with one column per key, using null where a record lacks the key.

    Keys are matched exactly, but column names must be unique after normalization. Names that would be empty
    or collide with an earlier column get a numeric suffix. Colliding variants of an `exempt` name get trailing
    apostrophes instead; normalization strips these, so every variant is still recognized.
    """
    output_names = [name for name in df.columns if name != map_col]
    columns = [*output_names]
    record_map = col(map_col)
    used_names = set(map(normalize_name, [*output_names, ""]))
    for key in keys:
        name = (
            key if normalize_name(key) in exempt else make_unique_name(key, used_names)
        )
        while normalize_name(name) in exempt and name.lower() in map(
            str.lower, output_names
        ):
            name += "'"
        output_names.append(name)
        used_names.add(normalize_name(name))
        columns.append(try_element_at(record_map, lit(key)).alias(name))
    return df.select(*columns)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
