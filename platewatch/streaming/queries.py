"""Entry points for the streaming jobs. Each takes a Spark session and a directory of raw tables.

Each replays its source table as a stream, writes to a new directory, and returns the final result.
"""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators.records import expand_map_column
from platewatch.plans.gold import StarSchema
from platewatch.schema import REQUIRED_COLUMNS
from platewatch.sources.tables import table_path
from platewatch.storage.workspace import materialize, new_workspace_path
from platewatch.streaming.feeds import REQUEST_LOG_SCHEMA, UPDATES_SCHEMA, replay
from platewatch.streaming.layers import BronzeLanding, SilverFeed, VisitRollup
from platewatch.streaming.monitors import BatchProfile, CriticalWindows
from platewatch.streaming.restaurants import Closures, CurrentGrades, Episodes


def stream_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each successful response into Bronze once and return the required columns of its records."""
    responses_df = replay(
        spark, table_path(data_dir, "api_responses"), REQUEST_LOG_SCHEMA
    )
    bronze_df = BronzeLanding(
        spark, new_workspace_path(spark, "bronze-stream")
    ).catch_up(responses_df)
    return expand_map_column(bronze_df, "record", REQUIRED_COLUMNS)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated rows of the update feed."""
    return SilverFeed(spark, new_workspace_path(spark, "silver-stream")).catch_up(
        _replay_updates(spark, data_dir)
    )


def stream_visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the update feed, with corrections replacing earlier versions."""
    return VisitRollup(spark, new_workspace_path(spark, "visit-stream")).catch_up(
        _replay_updates(spark, data_dir)
    )


def stream_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each daily batch."""
    return BatchProfile(spark, new_workspace_path(spark, "profile-stream")).catch_up(
        _replay_updates(spark, data_dir)
    )


def stream_borough_critical_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critical citations per borough in four-week sliding windows."""
    boroughs_df = materialize(
        StarSchema.of_snapshot(spark, data_dir).dim_restaurant.select("camis", "boro")
    )
    return CriticalWindows(
        spark, new_workspace_path(spark, "window-stream"), boroughs_df
    ).catch_up(_replay_updates(spark, data_dir))


def stream_current_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's current and previous letter grades, with a downgrade flag."""
    return CurrentGrades(spark, new_workspace_path(spark, "grade-stream")).catch_up(
        _replay_updates(spark, data_dir)
    )


def stream_closure_reopening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closure with its matching reopening and the number of days closed."""
    return Closures(spark, new_workspace_path(spark, "closure-stream")).catch_up(
        _replay_updates(spark, data_dir)
    )


def stream_inspection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each restaurant's inspections into episodes of closely spaced visits."""
    return Episodes(spark, new_workspace_path(spark, "episode-stream")).catch_up(
        _replay_updates(spark, data_dir)
    )


def _replay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, table_path(data_dir, "citation_updates"), UPDATES_SCHEMA)
