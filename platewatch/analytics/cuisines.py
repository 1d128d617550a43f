"""Cuisine spelling normalization. Cleaning skips this because the canonical spelling depends on frequency counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count

from platewatch.operators.joins import find_hot_keys, salted_lookup_join
from platewatch.operators.spelling import find_canonical_spellings
from platewatch.storage.workspace import materialize

_CUISINE_COL = "cuisine_description"


def find_spelling_variants(silver: DataFrame) -> DataFrame:
    """Return each cuisine spelling with its `row_count`, `canonical` spelling and edit distance (`edits`)."""
    spelling_counts = (
        silver.dropna(subset=_CUISINE_COL)
        .groupBy(_CUISINE_COL)
        .agg(count("*").alias("row_count"))
    )
    return find_canonical_spellings(
        materialize(spelling_counts), _CUISINE_COL, "row_count"
    )


def normalize_cuisine_spellings(
    restaurants: DataFrame, variants: DataFrame
) -> DataFrame:
    """Replace each cuisine with its canonical spelling. Values missing from `variants` are left unchanged."""
    variants = materialize(variants)
    hot_keys = find_hot_keys(variants, [_CUISINE_COL], weight="row_count")
    joined = salted_lookup_join(
        restaurants,
        variants.select(_CUISINE_COL, "canonical"),
        [_CUISINE_COL],
        ["camis"],
        hot_keys,
    )
    return joined.withColumn(_CUISINE_COL, coalesce("canonical", _CUISINE_COL)).drop(
        "canonical"
    )
