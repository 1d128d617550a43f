"""Audits and lineage of Bronze rows through to the fact table. Rows are identified by their origin columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from platewatch.functions.aggregates import sum_or_zero
from platewatch.functions.dates import is_placeholder, parse_timestamp
from platewatch.functions.rows import column, alias_columns, row_digest
from platewatch.functions.text import null_if_missing
from platewatch.operators.columns import (
    add_missing_columns,
    normalize_names,
    rename_conflicting_column,
)
from platewatch.operators.duplicates import drop_copies, split_duplicate_candidates
from platewatch.operators.joins import (
    broadcast_if_small,
    find_hot_keys_from_counts,
    salted_lookup_join,
)
from platewatch.operators.profiling import compute_metrics
from platewatch.plans.cleaning import clean, borough_or_null
from platewatch.schema import (
    COMPUTED_COLUMNS,
    DATA_COLUMNS,
    VISIT_KEY,
    content_columns,
    origin_columns,
)
from platewatch.storage.workspace import materialize, materialize_as_parquet

# Reasons for excluding a row from the fact table, in order of precedence.
EXCLUSION_REASONS = (
    "duplicate",
    "placeholder_date",
    "missing_date",
    "bad_date",
    "no_camis",
    "no_type",
)

# Columns that a cleaning rule can set to null.
_NULLABLE_BY_RULE = (
    "inspection_date",
    "grade_date",
    "record_date",
    "score",
    "cuisine_description",
    "dba",
    "zipcode",
)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return the effect of each cleaning rule as `metric` and `value`, computed in one pass over the raw rows.

    Value-level metrics count every Bronze row, including duplicates. The last three metrics count the
    rows that are retained, removed as duplicates or excluded as undated.
    """
    flags = {
        "was_placeholder": is_placeholder(col("inspection_date")),
        "had_score": ~_is_missing("score"),
        "had_no_borough": borough_or_null(col("boro")).isNull(),
    }
    metrics = {
        "bronze_rows": count("*"),
        "placeholders_nulled": count_if("was_placeholder"),
        **{f"{name}_nulls": count_if(isnull(name)) for name in _NULLABLE_BY_RULE},
        "score_new_nulls": count_if(col("had_score") & isnull("score")),
        "boro_replaced": count_if("had_no_borough"),
    }
    by_silver_row = (
        _with_dedup_key(raw, **flags).groupBy("identity").agg(*alias_columns(metrics))
    )
    totals = {name: sum_or_zero(name) for name in metrics} | {
        "silver_rows": count("*"),
        "duplicates_removed": sum_or_zero("bronze_rows") - count("*"),
        "undated_rows_excluded": count_if(col("inspection_date_nulls") > 0),
    }
    return compute_metrics(by_silver_row, totals)


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return each group of two or more raw rows that deduplicate to one Silver row, with its raw variant count."""
    return (
        _with_dedup_key(raw, raw_identity=row_digest(content_columns(raw.columns)))
        .groupBy("identity", "camis")
        .agg(
            F.min("row_seq").alias("row_seq"),
            F.max("row_seq").alias("last_row_seq"),
            count("*").alias("copies"),
            count_distinct("raw_identity").alias("raw_variants"),
        )
        .filter(col("copies") > 1)
        .select("row_seq", "last_row_seq", "camis", "copies", "raw_variants")
    )


def excluded_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows excluded from the fact table, unchanged, each with the first `reason` that applies.

    Reasons are computed on a narrow projection keyed by the origin columns, then joined back to the wide rows.
    """
    origin = origin_columns(raw.columns)
    deduplicated = drop_copies(clean(raw), origin, keep=[]).withColumn(
        "kept", lit(True)
    )
    defect = (
        when(is_placeholder(col("inspection_date")), "placeholder_date")
        .when(_is_missing("inspection_date"), "missing_date")
        .when(parse_timestamp(col("inspection_date")).isNull(), "bad_date")
        .when(_is_missing("camis"), "no_camis")
        .when(_is_missing("inspection_type"), "no_type")
    )
    reasons = (
        _with_known_columns(raw)
        .select(*origin, defect.alias("defect"))
        .join(deduplicated, origin, "left")
        .select(
            *origin,
            when(isnull("kept"), "duplicate").otherwise(col("defect")).alias("reason"),
        )
        .dropna(subset="reason")
    )
    return broadcast_if_small(materialize(reasons)).join(
        rename_conflicting_column(raw, "reason"), origin
    )


def visit_lineage(scan: DataFrame, run_id: str) -> DataFrame:
    """Map the origin of each raw row in a visit to its Silver row's origin, visit key, source file and run ID.

    `scan` must be file-based, since the file path comes from Spark's metadata column. A row with no duplicates
    is its own Silver row, so only duplicate candidates are shuffled.
    """
    origin = origin_columns(scan.columns)
    cleaned = _with_dedup_key(
        scan, source_file=scan.metadataColumn("_metadata")["file_path"]
    )
    rows = materialize_as_parquet(
        cleaned.dropna(subset=VISIT_KEY).select(
            *origin, *VISIT_KEY, "identity", "source_file"
        )
    )
    candidates, unique_rows = split_duplicate_candidates(rows, "identity")
    groups = candidates.groupBy("identity").agg(
        F.min(struct(*origin)).alias("first"), count("*").alias("copies")
    )
    duplicates = materialize(groups.filter(col("copies") > 1))
    hot_keys = find_hot_keys_from_counts(duplicates, ["identity"], "copies")
    matched = salted_lookup_join(
        candidates, duplicates, ["identity"], spread_by=origin, hot=hot_keys
    )
    return matched.unionByName(unique_rows, allowMissingColumns=True).select(
        *origin,
        *[coalesce(f"first.{name}", name).alias(f"silver_{name}") for name in origin],
        *VISIT_KEY,
        "source_file",
        lit(run_id).alias("run_id"),
    )


def _is_missing(name: str) -> Column:
    return null_if_missing(col(name)).isNull()


def _with_known_columns(raw: DataFrame) -> DataFrame:
    return add_missing_columns(normalize_names(raw, COMPUTED_COLUMNS), DATA_COLUMNS)


def _with_dedup_key(raw: DataFrame, **raw_exprs: Column) -> DataFrame:
    """Return the cleaned known columns, an `identity` deduplication key, and `raw_exprs` evaluated before cleaning.

    `raw_exprs` get temporary names containing a space, so they cannot collide with a normalised source column.
    """
    passthrough = {f"raw {name}": value for name, value in raw_exprs.items()}
    cleaned = clean(_with_known_columns(raw), **passthrough)
    dedup_key = row_digest(
        name for name in content_columns(cleaned.columns) if name not in passthrough
    )
    raw_values = {name: column(f"raw {name}") for name in raw_exprs}
    return cleaned.select(
        *origin_columns(raw.columns),
        *DATA_COLUMNS,
        dedup_key.alias("identity"),
        *alias_columns(raw_values),
    )
