"""Range lookup against sorted constants, using only built-in DataFrame functions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since `lit` would make a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def find_range_index(key: Column, splitters: Sequence, key_type: str) -> Column:
    """Count the `splitters` less than or equal to `key` by binary search. They must be in ascending order."""
    splitter_array = constant_array(splitters, key_type)
    steps = constant_array(
        [2**power for power in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(splitter_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance_index)
