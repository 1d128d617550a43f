"""Entry points for the incremental jobs. Each takes a SparkSession and a directory of raw tables.

Each job initializes its table in the shared workspace from the snapshot, then applies the updates.
"""

from pyspark.sql import DataFrame, SparkSession

from platewatch.incremental import changes, loads
from platewatch.incremental.dimensions import (
    IncrementalCuisineDimension,
    IncrementalRestaurantDimension,
)
from platewatch.incremental.facts import IncrementalFactTable
from platewatch.incremental.gold import IncrementalLake
from platewatch.incremental.silver import IncrementalSilverTable
from platewatch.incremental.trend import IncrementalTrendTable
from platewatch.plans import bronze
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import StarSchema
from platewatch.plans.publish import PublishTarget, publish
from platewatch.plans.reports import build_reports
from platewatch.schema import REQUIRED_COLUMNS
from platewatch.sources.request_log import PullLog
from platewatch.sources.tables import read_citations, read_request_log, read_updates
from platewatch.storage.workspace import new_workspace_path


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the snapshot and append the update rows that are not already present."""
    silver = IncrementalSilverTable(spark, new_workspace_path(spark, "silver"))
    silver.add_raw(read_citations(spark, data_dir), "base", "row_seq")
    for load in loads.split_by_sequence(read_updates(spark, data_dir)):
        silver.add_raw(load, "update", "update_seq")
    return silver.read()


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the snapshot and upsert new and corrected visits from the daily batches."""
    facts = _build_snapshot_facts(spark, data_dir)
    for load in loads.split_by_arrival(read_updates(spark, data_dir)):
        facts.upsert(load)
    return facts.read()


def dim_restaurant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restaurant dimension from the snapshot and upsert updates at the attribute level."""
    restaurants = IncrementalRestaurantDimension(
        spark, new_workspace_path(spark, "restaurants")
    )
    restaurants.create(read_citations(spark, data_dir))
    for load in loads.split_by_sequence(read_updates(spark, data_dir)):
        restaurants.upsert(load)
    return restaurants.read()


def dim_cuisine_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cuisine dimension from the snapshot and insert new cuisines with new surrogate keys."""
    cuisines = IncrementalCuisineDimension(spark, new_workspace_path(spark, "cuisines"))
    cuisines.create(StarSchema.of_snapshot(spark, data_dir).dim_cuisine)
    for load in loads.split_by_sequence(read_updates(spark, data_dir)):
        cuisines.add_new(load)
    return cuisines.read()


def monthly_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly scores before and after the updates, recomputing only the affected months."""
    facts = _build_snapshot_facts(spark, data_dir)
    trend = IncrementalTrendTable(spark, new_workspace_path(spark, "trend"))
    trend.create(facts)
    trend.refresh(facts, months=facts.upsert(read_updates(spark, data_dir)))
    return trend.read()


def daily_gold_refresh(
    spark: SparkSession, data_dir: str, publish_to: str | None = None
) -> DataFrame:
    """Refresh Gold and the reports from the daily batches, publish Gold, and return the ranking changes."""
    target = PublishTarget(
        spark,
        new_workspace_path(spark, "published") if publish_to is None else publish_to,
    )
    lake = IncrementalLake.fresh(spark)
    lake.create(read_citations(spark, data_dir))
    for load in loads.split_by_arrival(read_updates(spark, data_dir)):
        lake.merge(load)
    build_reports(lake)
    publish(lake, target, ["gold"])
    return lake.movements()


def rolling_window_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a three-year retention window per restaurant to the updated fact table and summarize the deletions."""
    facts = _build_snapshot_facts(spark, data_dir)
    facts.upsert(read_updates(spark, data_dir))
    return facts.expire()


def download_visit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits added, removed or changed in the new downloads relative to the snapshot."""
    pull_log = PullLog(read_request_log(spark, data_dir), REQUIRED_COLUMNS)
    downloaded = StarSchema(
        clean(
            bronze.build_raw_table(
                pull_log.records(), bronze.get_accepted_keys(pull_log)
            )
        )
    )
    return changes.diff_visits(
        StarSchema.of_snapshot(spark, data_dir).fact_inspections,
        downloaded.fact_inspections,
    )


def filing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay in days between an inspection and its first arrival in the daily updates."""
    return changes.compute_filing_delay(
        read_updates(spark, data_dir), StarSchema.of_snapshot(spark, data_dir).visits
    )


def _build_snapshot_facts(spark: SparkSession, data_dir: str) -> IncrementalFactTable:
    facts = IncrementalFactTable(spark, new_workspace_path(spark, "facts"))
    facts.create(StarSchema.of_snapshot(spark, data_dir).fact_inspections)
    return facts
