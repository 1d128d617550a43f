"""Test that streaming jobs recover from failures. Uninterrupted runs are covered in test_definitions."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from platewatch.definitions import load_sql_definition
from platewatch.plans.gold import StarSchema
from platewatch.schema import REQUIRED_COLUMNS
from platewatch.sources.tables import table_path
from platewatch.storage.workspace import materialize
from platewatch.streaming.feeds import (
    REQUEST_LOG_SCHEMA,
    UPDATES_SCHEMA,
    replay,
    read_file_stream,
)
from platewatch.streaming.job import StreamJob
from platewatch.streaming.layers import BronzeLanding, SilverFeed, VisitRollup
from platewatch.streaming.monitors import BatchProfile, CriticalWindows
from platewatch.streaming.queries import stream_pages_to_bronze
from platewatch.streaming.restaurants import Closures, CurrentGrades, Episodes
from tests import brute_force
from tests.builders import update_table
from tests.compare import assert_matches_sql, assert_same_rows, connect, collect_rows

JOBS = {
    "stream_silver": SilverFeed,
    "stream_visit_rollup": VisitRollup,
    "stream_batch_profile": BatchProfile,
    "stream_borough_critical_windows": CriticalWindows,
    "stream_current_grade": CurrentGrades,
    "stream_closure_reopening": Closures,
    "stream_inspection_episodes": Episodes,
}


def stop_before_checkpoint_commit(job: StreamJob, feed: DataFrame) -> None:
    """Fail the job after a micro-batch is written to the table but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_then_fail(batch: DataFrame, batch_id: int) -> None:
        original_store(batch, batch_id)
        raise OSError("stopped for the test")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(feed)


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(spark, awkward_dir, tmp_path, name):
    feed = replay(
        spark, table_path(awkward_dir, "citation_updates"), UPDATES_SCHEMA, portions=2
    )
    job_args = [spark, str(tmp_path)]
    if JOBS[name] is CriticalWindows:
        job_args.append(
            materialize(StarSchema.of_snapshot(spark, awkward_dir).dim_restaurant)
        )
    stop_before_checkpoint_commit(JOBS[name](*job_args), feed)
    assert_matches_sql(
        JOBS[name](*job_args).catch_up(feed),
        connect(awkward_dir),
        load_sql_definition(name),
    )


def _pages(data_dir: str) -> dict[tuple, list[dict] | None]:
    responses = [
        row
        for row in brute_force.read_rows(data_dir, "api_responses")
        if row["http_status"] == 200
    ]
    return {
        (row["pull_id"], row["page_offset"], row["attempt"]): brute_force.parse_page(
            row["body"]
        )
        for row in responses
    }


def test_successful_responses_are_ingested_exactly_once(setting):
    expected = [
        (
            *request_key,
            position,
            *[
                brute_force.to_bronze_text(record.get(name))
                for name in REQUIRED_COLUMNS
            ],
        )
        for request_key, page in _pages(setting[1]).items()
        for position, record in enumerate(page or [])
    ]
    assert_same_rows(stream_pages_to_bronze(*setting), expected)


def test_bronze_landing_restart_preserves_record_keys_and_quarantine(
    spark, awkward_dir, tmp_path
):
    feed = replay(spark, table_path(awkward_dir, "api_responses"), REQUEST_LOG_SCHEMA)
    stop_before_checkpoint_commit(BronzeLanding(spark, str(tmp_path)), feed)
    job = BronzeLanding(spark, str(tmp_path))
    pages = _pages(awkward_dir)
    keys_df = job.catch_up(feed).selectExpr("map_keys(record)")
    assert_same_rows(
        keys_df, [(list(record),) for page in pages.values() for record in page or []]
    )
    malformed_page_keys = [
        request_key for request_key, page in pages.items() if page is None
    ]
    assert_same_rows(
        job.quarantine().select("pull_id", "page_offset", "attempt"),
        malformed_page_keys,
    )


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    source_path = str(tmp_path / "table")
    spark.read.parquet(table_path(awkward_dir, "citation_updates")).repartition(
        11
    ).write.parquet(source_path)
    result = BatchProfile(spark, str(tmp_path / "job")).catch_up(
        replay(spark, source_path, UPDATES_SCHEMA)
    )
    assert_matches_sql(
        result, connect(awkward_dir), load_sql_definition("stream_batch_profile")
    )
    source_logs = [
        log.read_text()
        for log in (tmp_path / "job" / "checkpoint" / "sources" / "0").glob("[0-9]")
    ]
    assert len(source_logs) == 3 and all(
        source_path in source_log for source_log in source_logs
    )


def test_late_arriving_visit_merges_two_episodes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    feed = read_file_stream(spark, str(input_dir), UPDATES_SCHEMA, files_per_batch=1)
    job = Episodes(spark, str(tmp_path / "job"))
    first, middle, last = (
        {"inspection_date": day}
        for day in ("2024-01-01", "2024-03-01 23:00:00", "2024-04-30")
    )
    pq.write_table(update_table(first, last), input_dir / "monday.parquet")
    assert job.catch_up(feed).count() == 2
    job.compact()
    pq.write_table(update_table(middle, first), input_dir / "tuesday.parquet")
    assert collect_rows(job.catch_up(feed)) == [
        ("1", datetime(2024, 1, 1), datetime(2024, 4, 30), 3)
    ]
