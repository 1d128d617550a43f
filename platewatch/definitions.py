"""Reference SQL definitions of the queries.

Each definition lives in the `sql` directory next to the code it describes. They run on DuckDB against views
named after the raw tables and favor clarity over speed. The tests check the Spark results against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, recursively expanding references to other definitions."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Inline each `${name}` reference as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
