"""Profiling with fixed-size sketches, for datasets where a full shuffle would be too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from platewatch.functions.rows import column, isin_integers, quoted
from platewatch.operators.profiling import compute_metrics

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(_fingerprint(value), _HLL_LG_CONFIG_K)


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count (`filled_rows`) and `distinct_estimate` in one pass."""
    column_stats = {
        name: struct(
            count(column(name)).alias("filled_rows"),
            hll_sketch_estimate(distinct_sketch(column(name))).alias(
                "distinct_estimate"
            ),
        )
        for name in columns
    }
    return compute_metrics(df, column_stats, "column_name", "figures").select(
        "column_name", "figures.*"
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the non-null values that occur in at least `min_share` of all rows, for each given string column.

    The first pass finds candidates using a fixed number of counters per column (Misra-Gries), with no
    false negatives. The second pass counts only those candidates, so the long tail is never shuffled.
    """
    fingerprints = df.select(
        *[_fingerprint(column(name)).alias(name) for name in columns]
    )
    candidates = fingerprints.freqItems(
        list(map(quoted, columns)), min_share / 2
    ).first()
    candidate_values = [
        _value_if_candidate(name, hashes).alias(name)
        for name, hashes in zip(columns, candidates)
    ]
    counts = (
        df.select(*candidate_values)
        .unpivot([], list(map(quoted, columns)), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("count_estimate"))
    )
    # Non-candidate values are counted as null, so each column's counts sum to the total row count.
    share = col("count_estimate") / F.sum("count_estimate").over(
        Window.partitionBy("column_name")
    )
    return (
        counts.withColumn("share", share)
        .filter(isnotnull("value") & (col("share") >= min_share))
        .drop("share")
    )


def _fingerprint(value: Column) -> Column:
    """Return a 64-bit hash of the value, preserving nulls."""
    return when(isnotnull(value), xxhash64(value))


def _value_if_candidate(column_name: str, fingerprints: Sequence[int | None]) -> Column:
    non_null_fingerprints = [
        fingerprint for fingerprint in fingerprints if fingerprint is not None
    ]
    return when(
        isin_integers(f"xxhash64({quoted(column_name)})", non_null_fingerprints),
        column(column_name),
    )
