"""Helpers for building expressions from column names."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. Source column names may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack columns into a comparable struct. A single column is left unwrapped for performance."""
    return column(columns[0]) if len(columns) == 1 else struct(*map(column, columns))


def row_digest(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 hash of the given columns for row comparison.

    Shuffling a 32-byte hash instead of a row with free text keeps distinct counts cheap.
    Values are serialized as a JSON array to preserve nulls and field boundaries.
    """
    values_sql = ", ".join(f"cast({quoted(name)} AS string)" for name in columns)
    return expr(f"unhex(sha2(to_json(array({values_sql})), 256))")


def isin_integers(expression: str, values: Iterable[int]) -> Column:
    """Build an integer IN predicate for a SQL expression in one JVM call. `isin` makes one call per value."""
    values_sql = ", ".join(str(int(value)) for value in values)
    return expr(f"{expression} IN ({values_sql})") if values_sql else lit(False)
