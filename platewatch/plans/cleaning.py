"""Per-column cleaning rules that convert raw strings to standardized, typed values."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, upper, when

from platewatch.functions.dates import parse_timestamp
from platewatch.functions.numbers import is_number, to_integer
from platewatch.functions.rows import column, alias_columns
from platewatch.functions.text import (
    is_present,
    normalize_name,
    null_if_in,
    null_if_missing,
    strip,
    title_case,
)
from platewatch.operators.columns import normalize_names
from platewatch.schema import COMPUTED_COLUMNS, CRITICAL, NOT_CRITICAL, UNKNOWN_BOROUGH

# Placeholders the source uses for a missing name, postal code or borough, matched after trimming.
LABEL_NULL_TOKENS = ("", "NAN", "None", "nan")
POSTAL_CODE_NULL_TOKENS = (*LABEL_NULL_TOKENS, "0", "0.0", "N/A", "n/a")
BOROUGH_NULL_TOKENS = ("", "0", "0.0", "NAN", "NONE")


def clean_label(text: Column) -> Column:
    """Trim a trade name or cuisine and replace placeholders with null, preserving case."""
    return _if_present(text, null_if_in(strip(text), LABEL_NULL_TOKENS))


def clean_postal_code(text: Column) -> Column:
    """Trim a postal code and replace placeholders with null. It remains a string to preserve leading zeros."""
    return _if_present(text, null_if_in(strip(text), POSTAL_CODE_NULL_TOKENS))


def borough_or_null(text: Column) -> Column:
    """Return the borough in upper case, or null if it is missing."""
    return _if_present(text, null_if_in(upper(strip(text)), BOROUGH_NULL_TOKENS))


def clean_borough(text: Column) -> Column:
    """Return the borough in upper case, defaulting to `UNKNOWN_BOROUGH` so every row has a group in reports."""
    return coalesce(borough_or_null(text), lit(UNKNOWN_BOROUGH))


def clean_flag(text: Column) -> Column:
    """Normalize the critical flag to title case, with a fast path since nearly all values already conform."""
    return when(text.isin(CRITICAL, NOT_CRITICAL), text).otherwise(
        _if_present(text, title_case(strip(text)))
    )


def score_outcome(text: Column) -> Column:
    """Classify the result of parsing a raw score as 'ok', 'missing', 'not_number' or 'not_whole'."""
    return (
        when(to_integer(text).isNotNull(), "ok")
        .when(null_if_missing(text).isNull(), "missing")
        .when(is_number(text), "not_whole")
        .otherwise("not_number")
    )


CLEANING_RULES: dict[str, Callable[[Column], Column]] = {
    "dba": clean_label,
    "boro": clean_borough,
    "zipcode": clean_postal_code,
    "cuisine_description": clean_label,
    "inspection_date": partial(parse_timestamp, keep_placeholder=False),
    "critical_flag": clean_flag,
    "score": to_integer,
    "grade_date": parse_timestamp,
    "record_date": parse_timestamp,
}


@cache
def cleaned_column(name: str) -> Column:
    """Return the cleaning expression for a raw string column. The default rule only nulls missing values.

    Expressions are cached because they are immutable and slow to build from Python.
    """
    return CLEANING_RULES.get(name, null_if_missing)(column(name)).alias(name)


def clean(raw: DataFrame, **derived_columns: Column) -> DataFrame:
    """Normalize column names, drop the computed region columns and clean every string column.

    This is a single row-preserving projection, so it supports streaming DataFrames and column pruning.
    All columns are optional, and unknown columns are retained.
    `derived_columns` adds columns computed from the raw values before cleaning.

    A single generated method containing every rule would be too large for the JVM to compile. This is avoided
    because the lambda in `title_case` makes Spark split the wide projection into several methods.
    """
    renamed_df = normalize_names(raw, COMPUTED_COLUMNS)
    retained_dtypes = [
        (name, dtype)
        for name, dtype in renamed_df.dtypes
        if normalize_name(name) not in COMPUTED_COLUMNS
    ]
    columns = [
        cleaned_column(name) if dtype == "string" else name
        for name, dtype in retained_dtypes
    ]
    return renamed_df.select(*columns, *alias_columns(derived_columns))


def _if_present(raw: Column, cleaned: Column) -> Column:
    return when(is_present(raw), cleaned)
