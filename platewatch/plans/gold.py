"""Gold stage: a star schema with a visit-level fact table and three dimension tables.

A *visit* is a unique combination of restaurant, inspection time and inspection type. A visit is
*scored* if its score is not null. Higher scores are worse.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, sort_array

from platewatch.functions.aggregates import any_non_null, count_equal, first_non_null
from platewatch.functions.rows import pack_columns, column, alias_columns
from platewatch.operators.columns import get_existing_columns, add_missing_columns
from platewatch.operators.dimensions import (
    build_date_dimension,
    drop_superseded_duplicates,
    build_entity_dimension,
    build_lookup_dimension,
    recency,
)
from platewatch.operators.duplicates import drop_copies
from platewatch.operators.joins import find_hot_keys, salted_lookup_join
from platewatch.operators.partitioning import row_group_splits
from platewatch.plans.cleaning import clean
from platewatch.plans.lake import GOLD_TABLES, Lake
from platewatch.schema import (
    CLEANED_TYPES,
    CRITICAL,
    DATA_COLUMNS,
    RESTAURANT_ATTRIBUTES,
    RESTAURANT_LABELS,
    VISIT_FIELDS,
    VISIT_KEY,
    VISIT_ORDER,
    origin_columns,
)
from platewatch.session import run_concurrently
from platewatch.sources.tables import read_citations
from platewatch.storage.workspace import materialize
from platewatch.storage.writers import WriteResult, write_parquet

# Silver columns required to build the fact table.
FACT_INPUT_COLUMNS = (*VISIT_KEY, *VISIT_FIELDS, "violation_code", "critical_flag")


def visit_field_aggregates(order_by: Column) -> dict[str, Column]:
    """Return aggregates that select the first non-null value of each visit field, ordered by `order_by`."""
    return {name: first_non_null(column(name), order_by) for name in VISIT_FIELDS}


def violation_count_aggregates() -> dict[str, Column]:
    """Return aggregates that count a visit's violations. The input rows must be deduplicated."""
    return {
        "violation_count": count("violation_code"),
        "critical_violation_count": count_equal(column("critical_flag"), CRITICAL),
        "has_violation": any_non_null(column("violation_code")),
    }


def enrich_visits(
    visits: DataFrame, restaurants: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Add the restaurant's latest name, borough and cuisine to each visit. See `salted_lookup_join` for hot keys."""
    labels = add_missing_columns(restaurants, RESTAURANT_LABELS).select(
        "camis", *RESTAURANT_LABELS
    )
    return salted_lookup_join(
        visits, labels, ["camis"], spread_by=VISIT_ORDER, hot=hot_keys
    )


class StarSchema:
    """Lazily evaluated Gold tables built from cleaned citation rows.

    Deduplication reads and compares every column, and only row counts require it. Everything else
    selects a first or latest value, which duplicates cannot affect. Those tables skip deduplication,
    so Spark can prune their scans to the columns that the downstream query uses.
    """

    def __init__(self, rows: DataFrame, has_copies: bool = True):
        self.rows = add_missing_columns(rows, DATA_COLUMNS, CLEANED_TYPES)
        self._has_copies = has_copies
        self._origin = origin_columns(rows.columns)
        self._attributes = get_existing_columns(rows, RESTAURANT_ATTRIBUTES)

    @classmethod
    def of_snapshot(cls, spark: SparkSession, data_dir: str) -> "StarSchema":
        """Build the star schema from the raw citations in `data_dir` without writing intermediate layers."""
        return cls(clean(read_citations(spark, data_dir)))

    def silver(self, *columns: str) -> DataFrame:
        """Return the lineage columns and `columns` from the deduplicated Silver rows."""
        if self._has_copies:
            return drop_copies(self.rows, self._origin, keep=columns)
        return self.rows.select(*self._origin, *columns)

    @cached_property
    def fact_inspections(self) -> DataFrame:
        """One row per visit, with its fields and violation counts."""
        aggregates = (
            visit_field_aggregates(pack_columns(self._origin))
            | violation_count_aggregates()
        )
        return (
            self.silver(*FACT_INPUT_COLUMNS)
            .dropna(subset=VISIT_KEY)
            .groupBy(*VISIT_KEY)
            .agg(*alias_columns(aggregates))
        )

    @cached_property
    def visits(self) -> DataFrame:
        """The fact table without counts, which is much cheaper when the input is not yet deduplicated.

        The counts are replaced by `has_critical` and the visit's distinct `violation_codes`. That set is
        bounded by the number of codes in the health code, regardless of how many rows the visit has.
        """
        aggregates = visit_field_aggregates(pack_columns(self._origin)) | {
            "has_critical": count_equal(column("critical_flag"), CRITICAL) > 0,
            "has_score_conflict": F.min("score") != F.max("score"),
            "violation_codes": sort_array(collect_set("violation_code")),
        }
        return (
            self.rows.dropna(subset=VISIT_KEY)
            .groupBy(*VISIT_KEY)
            .agg(*alias_columns(aggregates))
        )

    @cached_property
    def dim_restaurant(self) -> DataFrame:
        """One row per restaurant, with the latest recorded value of each attribute present in Silver."""
        return build_entity_dimension(
            self.rows, "camis", self._attributes, recency("record_date", self._origin)
        )

    @cached_property
    def whole_dim_restaurant(self) -> DataFrame:
        """A lower-memory `dim_restaurant`. It always scans every attribute, so use it when all are needed."""
        deduplicated = drop_superseded_duplicates(
            self.rows, ["camis", *self._attributes], "record_date", self._origin
        )
        return build_entity_dimension(
            deduplicated,
            "camis",
            self._attributes,
            recency("record_date", self._origin),
        )

    @cached_property
    def dim_cuisine(self) -> DataFrame:
        """One row per distinct cuisine description, with surrogate keys assigned in alphabetical order."""
        return build_lookup_dimension(self.rows, "cuisine_description", "cuisine_id")

    @cached_property
    def dim_date(self) -> DataFrame:
        """One row per distinct inspection timestamp."""
        return build_date_dimension(self.rows, "inspection_date")

    @cached_property
    def busy_restaurants(self) -> DataFrame:
        """Hot `camis` keys to salt in restaurant joins, detected in a single scan of that column."""
        return materialize(find_hot_keys(self.rows, ["camis"]))


def build_gold(lake: Lake, tables: tuple[str, ...] = GOLD_TABLES) -> list[WriteResult]:
    """Build the Gold tables from the stored Silver table and overwrite them concurrently."""
    star = StarSchema(lake.read("silver"), has_copies=False)

    def write_table(table: str) -> WriteResult:
        df = (
            star.whole_dim_restaurant
            if table == "dim_restaurant"
            else getattr(star, table)
        )
        return write_parquet(df, lake.path(table))

    with row_group_splits(lake.spark, lake.path("silver")):
        return run_concurrently(
            lake.spark, *[partial(write_table, table) for table in tables]
        )
