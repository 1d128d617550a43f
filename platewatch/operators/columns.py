"""Schema operators for renaming, selecting and validating columns."""

import itertools
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from platewatch.errors import DataError
from platewatch.functions.rows import quoted
from platewatch.functions.text import (
    MAX_MISSING_TOKEN_LENGTH,
    MISSING_TOKENS,
    normalize_name,
)


def normalize_names(df: DataFrame, exempt: Collection[str] = ()) -> DataFrame:
    """Convert column names to snake case. Raise `DataError` if any become empty or collide.

    Columns whose normalised name is in `exempt` are not renamed, so several spellings of them can coexist.
    """
    names = [
        name if normalize_name(name) in exempt else normalize_name(name)
        for name in df.columns
    ]
    name_counts = Counter(names)
    invalid_names = [
        raw for raw, name in zip(df.columns, names) if not name or name_counts[name] > 1
    ]
    if invalid_names:
        raise DataError(
            f"These column names are empty or clash once normalised: {invalid_names}"
        )
    return df if names == df.columns else df.toDF(*names)


def make_unique_name(name: str, used_names: Collection[str]) -> str:
    """Return `name`, with a numeric suffix if its normalised form is in `used_names`."""
    candidates = itertools.chain(
        [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
    )
    return next(
        candidate
        for candidate in candidates
        if normalize_name(candidate) not in used_names
    )


def rename_conflicting_column(df: DataFrame, name: str) -> DataFrame:
    """Add a numeric suffix to any column that normalises to `name`, so a new column can use that name."""
    used_names = {name, *map(normalize_name, df.columns)}
    new_names = [
        (
            make_unique_name(col_name, used_names)
            if normalize_name(col_name) == name
            else col_name
        )
        for col_name in df.columns
    ]
    return df if new_names == df.columns else df.toDF(*new_names)


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `df`, in the given order."""
    return [name for name in names if name in df.columns]


def add_missing_columns(
    df: DataFrame, names: Iterable[str], types: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a null column for each name missing from `df`, typed as string unless overridden in `types`."""
    types = types or {}
    missing_cols = {
        name: lit(None).cast(types.get(name, "string"))
        for name in names
        if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens, such as 'N/A' and 'NULL', with null in all string columns."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    template = f"if(octet_length({{0}}) <= {MAX_MISSING_TOKEN_LENGTH} AND {{0}} IN ({tokens}), NULL, {{0}}) AS {{0}}"
    return df.selectExpr(
        *[
            template.format(quoted(n)) if dtype == "string" else quoted(n)
            for n, dtype in df.dtypes
        ]
    )


def require_columns(
    df: DataFrame, required_cols: Sequence[str], table_name: str
) -> None:
    """Raise a single `DataError` listing any missing required columns."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise DataError(
            f"{table_name} lacks required columns: {', '.join(missing_cols)}"
        )


def validate_table(
    df: DataFrame, required_cols: Sequence[str], table_name: str
) -> None:
    """Check that a table has the required columns and at least one row before it is written."""
    require_columns(df, required_cols, table_name)
    if not df.columns or df.isEmpty():
        raise DataError(f"{table_name} is empty")
