"""Tests that the four Gold tables refresh consistently. Full-table results are covered in test_definitions."""

from datetime import date, datetime

import pytest

from platewatch.cli import main
from platewatch.errors import DataError, MissingInputError, SettingsError
from platewatch.incremental.dimensions import IncrementalRestaurantDimension
from platewatch.incremental.gold import IncrementalLake
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import StarSchema
from platewatch.plans.lake import GOLD_TABLES
from platewatch.plans.publish import PublishTarget, publish
from platewatch.plans.reports import build_reports
from platewatch.quality.keys import check_keys
from tests.builders import citations, updates
from tests.compare import assert_same_rows, collect_rows

SNAPSHOT = [{"cuisine_description": "Thai"}, {"camis": "2", "score": "20"}]
RELOCATION_UPDATE = {
    "boro": "Brooklyn",
    "cuisine_description": "Bao",
    "inspection_date": "2025-01-03",
    "record_date": "2025-01-04",
}
CORRECTION_UPDATE = {
    "update_seq": 9,
    "camis": "2",
    "score": "40",
    "batch_date": date(2025, 1, 9),
}
EXPECTED_REPORT_CHANGES = [
    ("borough_summary", 1, "BROOKLYN", 12.0, 2, None, None, None),
    ("borough_summary", 2, "QUEENS", 40.0, 1, 1, 16.0, 2),
]


@pytest.fixture
def gold(spark, tmp_path) -> IncrementalLake:
    lake = IncrementalLake(spark, str(tmp_path / "lake"))
    lake.create(citations(spark, *SNAPSHOT))
    return lake


def test_gold_only_publish_is_consistent_after_late_and_replayed_batches(
    spark, gold, tmp_path
):
    older_df = updates(spark, RELOCATION_UPDATE, {"camis": "2", "score": "99"})
    for batch_df in (updates(spark, CORRECTION_UPDATE), older_df, older_df):
        gold.merge(batch_df)
    gold.compact()
    build_reports(gold)
    assert_same_rows(gold.movements(), EXPECTED_REPORT_CHANGES)

    target = PublishTarget(spark, str(tmp_path / "out"))
    publish(gold, target, ["gold"])
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["gold"]
    assert_same_rows(target.read("dim_cuisine"), [(1, "Thai"), (2, "Bao")])
    dates_df = target.read("dim_date").select("inspection_date", "year")
    assert_same_rows(
        dates_df, [(datetime(2024, 1, 5), 2024), (datetime(2025, 1, 3), 2025)]
    )
    full_build = StarSchema(clean(citations(spark, *SNAPSHOT)))
    assert all(
        target.read(table).dtypes == getattr(full_build, table).dtypes
        for table in GOLD_TABLES
    )
    check_keys(target)


def test_interrupted_merge_blocks_reports_until_next_merge_recovers(
    spark, gold, monkeypatch
):
    def simulate_outage(*_) -> None:
        raise OSError("a made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(IncrementalRestaurantDimension, "upsert", simulate_outage)
        gold.merge(updates(spark, RELOCATION_UPDATE))
    reopened = IncrementalLake(spark, gold.root)
    with pytest.raises(MissingInputError, match="stopped midway"):
        build_reports(reopened)
    assert collect_rows(reopened.movements()) == [
        ("borough_summary", 1, "QUEENS", 16.0, 2, 1, 16.0, 2)
    ]
    reopened.merge(updates(spark, CORRECTION_UPDATE))
    with pytest.raises(DataError, match="lacks required columns: score"):
        reopened.merge(updates(spark, {}).drop("score"))
    build_reports(reopened)
    assert_same_rows(reopened.movements(), EXPECTED_REPORT_CHANGES)
    with pytest.raises(SettingsError, match="already"):
        reopened.create(citations(spark, {}))


def test_merge_fails_before_tables_are_created(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Create it first"):
        IncrementalLake(spark, str(tmp_path)).merge(updates(spark, {}))


def test_refresh_command_initializes_with_empty_batch_then_merges_and_publishes(
    spark, tmp_path
):
    batch_df = updates(spark, RELOCATION_UPDATE, CORRECTION_UPDATE)
    for name, df in {
        "snapshot": citations(spark, *SNAPSHOT),
        "quiet": batch_df.limit(0),
        "busy": batch_df,
    }.items():
        df.write.parquet(str(tmp_path / name))
    refresh_args = ["refresh", "--lake", f"{tmp_path}/lake", "--updates"]
    assert (
        main([*refresh_args, f"{tmp_path}/quiet", "--snapshot", f"{tmp_path}/snapshot"])
        == 0
    )
    assert (
        main([*refresh_args, f"{tmp_path}/busy", "--publish-to", f"{tmp_path}/out"])
        == 0
    )
    assert_same_rows(
        IncrementalLake(spark, f"{tmp_path}/lake").movements(), EXPECTED_REPORT_CHANGES
    )
    assert PublishTarget(spark, f"{tmp_path}/out").read("fact_inspections").count() == 3
