"""SCD Type 2 restaurant dimension, with a new version for each change of name, borough or cuisine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, isnotnull, lit, when

from platewatch.functions.aggregates import first_non_null
from platewatch.functions.rows import pack_columns
from platewatch.operators.ordered import (
    as_of_join,
    latest,
    previous_non_null,
    add_running_aggregates,
    total,
)
from platewatch.schema import RESTAURANT_LABELS, VISIT_KEY, origin_columns


def build_restaurant_history(citations: DataFrame) -> DataFrame:
    """Build each restaurant's SCD Type 2 history from cleaned citation rows with a non-null `record_date`.

    Each attribute is forward-filled from its latest recorded value. A version is valid from `valid_from`
    (inclusive) to `valid_to` (exclusive), which is null for the current version.
    """
    source_order = pack_columns(origin_columns(citations.columns))
    filings = (
        citations.dropna(subset=["camis", "record_date"])
        .groupBy("camis", col("record_date").alias("valid_from"))
        .agg(
            *[
                first_non_null(col(label), source_order).alias(label)
                for label in RESTAURANT_LABELS
            ]
        )
    )
    snapshots = add_running_aggregates(
        filings,
        ["camis"],
        ["valid_from"],
        filing_no=total(lit(1)),
        **{
            f"old_{label}": previous_non_null(col(label)) for label in RESTAURANT_LABELS
        },
        **{label: latest(col(label)) for label in RESTAURANT_LABELS},
    )
    has_changed = array(*RESTAURANT_LABELS) != array(
        *[f"old_{label}" for label in RESTAURANT_LABELS]
    )
    changes = snapshots.filter((col("filing_no") == 1) | has_changed).select(
        "camis", *RESTAURANT_LABELS, "valid_from"
    )
    versions = add_running_aggregates(
        changes, ["camis"], ["valid_from"], version=total(lit(1))
    )
    next_versions = versions.selectExpr(
        "camis", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(next_versions, ["camis", "version"], "left").select(
        "camis",
        col("version").cast("int"),
        *RESTAURANT_LABELS,
        "valid_from",
        "valid_to",
    )


def join_history_as_of_visit(visits: DataFrame, history: DataFrame) -> DataFrame:
    """Join each visit to the restaurant version that was valid on its inspection date.

    Visits are recorded after they occur, so the first version is backdated to cover earlier visits.
    """
    min_timestamp = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    effective_from = when(col("version") == 1, min_timestamp).otherwise(
        col("valid_from")
    )
    joined = as_of_join(
        visits.select(*VISIT_KEY, "score"),
        history,
        ["camis"],
        col("inspection_date"),
        effective_from,
        "then",
    )
    version_cols = [
        col(f"then.{name}").alias(name) for name in ("version", *RESTAURANT_LABELS)
    ]
    return joined.select(
        *VISIT_KEY,
        "score",
        *version_cols,
        isnotnull("then.valid_to").alias("superseded"),
    )
