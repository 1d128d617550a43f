"""Incremental fact table maintenance: upsert new and corrected visits and expire old ones."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from platewatch.functions.dates import day_of
from platewatch.functions.rows import alias_columns
from platewatch.incremental.layout import month_partition_key
from platewatch.incremental.stored import IncrementalTable
from platewatch.operators.duplicates import drop_copies, deduplicate_mostly_unique_rows
from platewatch.operators.joins import find_hot_keys_from_counts, salted_lookup_join
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import (
    FACT_INPUT_COLUMNS,
    StarSchema,
    violation_count_aggregates,
    visit_field_aggregates,
)
from platewatch.schema import DATA_COLUMNS, VISIT_KEY, VISIT_ORDER, origin_columns
from platewatch.storage.versioned import VersionedTable
from platewatch.storage.workspace import materialize

# Rows that match on these columns are usually duplicates. The address distinguishes sites under a blanket permit.
_DEDUP_CANDIDATE_COLUMNS = ("camis", "inspection_date", "violation_code", "building")


def build_initial_facts(star: StarSchema) -> DataFrame:
    """Build the fact table from a stored snapshot. Only candidate duplicates are fully cleaned and compared."""
    deduplicated = deduplicate_mostly_unique_rows(
        star.rows,
        origin_columns(star.rows.columns),
        FACT_INPUT_COLUMNS,
        _DEDUP_CANDIDATE_COLUMNS,
    )
    return StarSchema(deduplicated, has_copies=False).fact_inspections


def build_visit_versions(updates: DataFrame) -> DataFrame:
    """Aggregate raw updates into one fact row per visit and `batch_date`. Batches contain complete visits."""
    cleaned = clean(updates.select("update_seq", "batch_date", *DATA_COLUMNS)).dropna(
        subset=VISIT_KEY
    )
    deduplicated = drop_copies(
        cleaned, ["update_seq"], keep=[*FACT_INPUT_COLUMNS, "batch_date"]
    )
    return deduplicated.groupBy(*VISIT_KEY, "batch_date").agg(
        *alias_columns(
            visit_field_aggregates(col("update_seq")) | violation_count_aggregates()
        )
    )


class IncrementalFactTable(IncrementalTable):
    """Fact table partitioned by month. A merge reads only affected partitions and writes only affected visits.

    In addition to the fact columns, each visit has the `batch_date` of its current version and a `change`
    status relative to the initial snapshot: 'kept', 'replaced' or 'inserted'.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, VISIT_KEY, month_partition_key())

    def create(self, facts: DataFrame) -> None:
        self._table.create(
            facts.withColumns(
                {"batch_date": lit(None).cast("date"), "change": lit("kept")}
            )
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read all visits, or only the given month partitions (yyyymm)."""
        return self._table.read(months)

    def upsert(self, updates: DataFrame) -> list[int]:
        """Upsert complete batches of raw updates and return the affected months.

        The version with the latest `batch_date` replaces the entire visit, regardless of arrival order.
        """
        return self._table.merge(
            build_visit_versions(updates).withColumn("change", lit("inserted")),
            _get_latest_versions,
        )

    def expire(self, years: int = 3) -> DataFrame:
        """Delete visits that predate their restaurant's latest visit by more than `years` years.

        Return each restaurant's `cutoff` date, retained and deleted visit counts, and oldest retained visit date.
        """
        visits = materialize(self.read().select(*VISIT_KEY))
        cutoff = add_months(day_of(F.max("inspection_date")), -12 * years)
        cutoffs = materialize(
            visits.groupBy("camis").agg(
                cutoff.alias("cutoff"), count("*").alias("visits")
            )
        )
        hot_keys = find_hot_keys_from_counts(cutoffs, ["camis"], "visits")
        with_cutoffs = materialize(
            salted_lookup_join(
                visits, cutoffs.drop("visits"), ["camis"], VISIT_ORDER, hot_keys
            )
        )
        is_retained = day_of("inspection_date") >= col("cutoff")
        self._table.remove(with_cutoffs.filter(~is_retained))
        return with_cutoffs.groupBy("camis", "cutoff").agg(
            count_if(is_retained).alias("kept_visits"),
            count_if(~is_retained).alias("removed_visits"),
            F.min(when(is_retained, col("inspection_date"))).alias("oldest_kept"),
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    value_cols = [
        name for name in versions.columns if name not in (*VISIT_KEY, "change")
    ]
    change_type = (
        when(F.max("batch_date").isNull(), "kept")
        .when(bool_and(col("change") == "inserted"), "inserted")
        .otherwise("replaced")
    )
    # Snapshot rows have a null batch_date. Wrap it in a struct so max_by ranks them lowest instead of skipping them.
    current_version = max_by(struct(*value_cols), struct("batch_date"))
    latest = versions.groupBy(*VISIT_KEY).agg(
        current_version.alias("current"), change_type.alias("change")
    )
    return latest.select(*VISIT_KEY, "current.*", "change")
