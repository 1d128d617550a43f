"""Tests for merging late, out-of-order and replayed batches. Full-table results are covered in test_definitions."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from platewatch.incremental import loads
from platewatch.incremental.dimensions import (
    IncrementalCuisineDimension,
    IncrementalRestaurantDimension,
)
from platewatch.incremental.facts import IncrementalFactTable
from platewatch.incremental.silver import IncrementalSilverTable
from platewatch.incremental.trend import IncrementalTrendTable
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import StarSchema
from tests.builders import citations, updates
from tests.compare import assert_same_rows, collect_rows

EARLY, LATE = date(2025, 1, 1), date(2025, 1, 9)


@pytest.fixture
def facts(spark, tmp_path) -> IncrementalFactTable:
    days = [
        "2024-01-05",
        "2024-02-29",
        "2021-02-28 08:00:00",
        "2021-02-27",
        "2019-01-01",
    ]
    facts = IncrementalFactTable(spark, str(tmp_path / "facts"))
    facts.create(
        StarSchema(
            clean(citations(spark, *[{"inspection_date": day} for day in days]))
        ).fact_inspections
    )
    return facts


def test_each_update_is_assigned_to_exactly_one_batch(spark):
    updates_df = updates(
        spark,
        {"update_seq": -(2**63), "batch_date": EARLY},
        {"update_seq": 5, "batch_date": LATE, "received_at": datetime(2025, 1, 9)},
        {
            "update_seq": 2**63 - 1,
            "batch_date": EARLY,
            "received_at": datetime(2025, 2, 1),
        },
    )
    assert [df.count() for df in loads.split_by_sequence(updates_df)] == [1, 2]
    assert [
        collect_rows(df.select("batch_date"))
        for df in loads.split_by_arrival(updates_df)
    ] == [[(LATE,)], [(EARLY,)] * 2]
    assert loads.split_by_sequence(updates_df.limit(0)) == []


def test_silver_deduplicates_across_batches(spark, tmp_path):
    silver = IncrementalSilverTable(spark, str(tmp_path))
    silver.add_raw(citations(spark, {}), "base", "row_seq")
    for _ in range(2):
        batch_df = updates(
            spark,
            {"score": "12.0"},
            {"inspection_date": "?"},
            {"inspection_date": None},
        )
        silver.add_raw(batch_df, "update", "update_seq")
    assert_same_rows(
        silver.read().select("origin", "source_seq"), [("base", 1), ("update", 2)]
    )


def test_late_arriving_batch_does_not_overwrite_newer_data(spark, facts):
    newer_df = updates(
        spark, {"batch_date": LATE, "score": None}, {"batch_date": LATE, "camis": "2"}
    )
    older_df = updates(
        spark,
        {"batch_date": EARLY, "score": "99"},
        {"batch_date": EARLY, "camis": "2", "score": "99"},
    )
    for batch_df in (newer_df, older_df, newer_df):
        facts.upsert(batch_df)
    changed_df = (
        facts.read()
        .filter("change <> 'kept'")
        .select("camis", "score", "batch_date", "change")
    )
    assert_same_rows(
        changed_df, [("1", None, LATE, "replaced"), ("2", 12, LATE, "inserted")]
    )


def test_expire_deletes_stored_rows_and_is_idempotent(facts):
    oldest_retained = datetime(2021, 2, 28, 8)
    assert collect_rows(facts.expire()) == [
        ("1", date(2021, 2, 28), 3, 2, oldest_retained)
    ]
    assert facts.read().count() == 3
    facts.compact()
    assert collect_rows(facts.expire()) == [
        ("1", date(2021, 2, 28), 3, 0, oldest_retained)
    ]


def test_trend_refresh_writes_only_affected_months(spark, facts, tmp_path):
    trend = IncrementalTrendTable(spark, str(tmp_path / "trend"))
    trend.create(facts)
    before = set((tmp_path / "trend").rglob("*.parquet"))
    for _ in range(2):
        trend.refresh(
            facts, facts.upsert(updates(spark, {"camis": "2", "score": "20"}))
        )
    after = set((tmp_path / "trend").rglob("*.parquet"))
    written_months = {
        month
        for file in after - before
        for month in pq.read_table(file)["year_month"].to_pylist()
    }
    assert before < after and written_months == {date(2024, 1, 1)}
    assert collect_rows(trend.read(min_visits=1).filter("refreshed")) == [
        (date(2024, 1, 1), 2, 16.0, 1, 12.0, True)
    ]


def test_upsert_does_not_overwrite_values_with_nulls_or_stale_records(spark, tmp_path):
    restaurants = IncrementalRestaurantDimension(spark, str(tmp_path))
    restaurants.create(
        citations(
            spark, *[{"camis": camis, "record_date": "2024-06-01"} for camis in "12"]
        )
    )
    batch_df = updates(
        spark,
        {"camis": "1", "dba": "Tie", "record_date": "2024-06-01"},
        {"camis": "1", "dba": None, "record_date": "2025-01-01"},
        {"camis": "2", "dba": "Old", "phone": "555", "record_date": "2020-01-01"},
        {"camis": "3"},
    )
    for _ in range(2):
        restaurants.upsert(batch_df)
    expected = [
        ("1", "Alpha", None, "unchanged"),
        ("2", "Alpha", "555", "changed"),
        ("3", "Alpha", None, "inserted"),
    ]
    assert_same_rows(
        restaurants.read().select("camis", "dba", "phone", "change"), expected
    )


def test_cuisine_surrogate_keys_are_stable(spark, tmp_path):
    cuisines = IncrementalCuisineDimension(spark, str(tmp_path))
    cuisines.create(
        StarSchema(clean(citations(spark, {"cuisine_description": "Thai"}))).dim_cuisine
    )
    for _ in range(2):
        cuisines.add_new(
            updates(
                spark,
                *[
                    {"cuisine_description": name}
                    for name in ("Soup", " Thai", "Bao", "Soup")
                ]
            )
        )
    assert_same_rows(
        cuisines.read(), [(1, "Thai", None), (2, "Soup", 1), (3, "Bao", 3)]
    )
