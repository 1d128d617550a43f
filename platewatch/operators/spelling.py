"""Fuzzy-match strings to a canonical spelling without pairwise comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    left,
    length,
    lit,
    lower,
    sequence,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from platewatch.operators.ordered import add_global_row_number
from platewatch.storage.workspace import materialize


def find_canonical_spellings(
    counts: DataFrame, text_col: str, count_col: str
) -> DataFrame:
    """Map each distinct string to the most frequent string within edit distance 1, ignoring case.

    Adds `canonical`, with ties broken by ascending string order, and `edits`, which is 0 or 1.

    Each string is expanded into patterns by substituting or inserting a wildcard at every position. Two
    strings share a pattern if and only if they are at most one edit apart, so only the top-ranked string
    per pattern is needed. The number of strings per pattern is bounded by the alphabet size. Patterns are
    shuffled as 128-bit hashes and strings as their ranks, so row size is independent of string length.
    """
    ranked_df = add_global_row_number(
        counts, [desc(count_col), text_col], "_rank"
    ).withColumn("_folded", lower(text_col))
    # From left to right, even steps insert a wildcard and odd steps replace a character with one.
    prefix_length = shiftright("_step", 1)
    replaced_length = col("_step") % 2
    prefix = left("_folded", prefix_length)
    suffix = substr("_folded", prefix_length + replaced_length + 1)
    pattern_hash = struct(
        xxhash64(prefix_length, prefix, suffix), xxhash64(suffix, prefix, prefix_length)
    )
    lowercase_forms = materialize(
        ranked_df.groupBy("_folded").agg(F.min("_rank").alias("_form"))
    )
    canonical_lookup = (
        lowercase_forms.withColumn(
            "_step", explode(sequence(lit(0), 2 * length("_folded")))
        )
        .select("_form", pattern_hash.alias("_pattern"))
        .withColumn("_best", F.min("_form").over(Window.partitionBy("_pattern")))
        .groupBy("_form")
        .agg(F.min("_best").alias("_rank"))
        .join(ranked_df.select("_rank", col(text_col).alias("canonical")), "_rank")
        .join(lowercase_forms, "_form")
    )
    edit_distance = (lower("canonical") != col("_folded")).cast("int")
    spellings = counts.withColumn("_folded", lower(text_col))
    return spellings.join(canonical_lookup, "_folded").select(
        *counts.columns, "canonical", edit_distance.alias("edits")
    )
