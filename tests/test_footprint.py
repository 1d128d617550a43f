"""Tests that jobs limit file, shuffle and buffer sizes without changing their results."""

import csv
import gzip
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import arrow_udf

from platewatch.catalog import discover_queries
from platewatch.incremental import silver as growing
from platewatch.incremental.gold import IncrementalLake
from platewatch.operators import duplicates, sieve
from platewatch.operators.dimensions import drop_superseded_duplicates
from platewatch.plans.bronze import land_table
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import StarSchema
from platewatch.plans.lake import Lake
from platewatch.plans.run import resume
from platewatch.sources import json_pages, request_log
from tests import builders
from tests.compare import assert_same_rows, explain_plan

QUERIES = discover_queries()

# Forty synthetic citations, plus a duplicate of the first that differs only in case and whitespace.
ROWS = [
    {"camis": str(i), "violation_description": "Floor not clean. " * 50}
    for i in range(40)
]
ROWS.append(ROWS[0] | {"boro": " QUEENS"})


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(builders.citation_table(*ROWS), tmp_path / "citations.parquet")
    pq.write_table(builders.update_table({}), tmp_path / "citation_updates.parquet")
    return str(tmp_path)


@pytest.fixture
def compared_rows(monkeypatch) -> list[int]:
    """Record the number of rows shuffled for full-row comparison in each `drop_copies` call."""
    counts = []
    original_drop_copies = duplicates.drop_copies

    def spy_drop_copies(df, *args):
        counts.append(df.count())
        return original_drop_copies(df, *args)

    monkeypatch.setattr(duplicates, "drop_copies", spy_drop_copies)
    return counts


@pytest.mark.parametrize(
    "name",
    [
        "publish_layers",
        "bronze_profile",
        "bronze_csv_round_trip",
        "bronze_typed_scan",
    ],
)
def test_bronze_is_written_as_standard_gzipped_csv(
    spark, lake, data_dir, monkeypatch, name
):
    monkeypatch.setattr(Lake, "fresh", lambda _: lake)
    QUERIES[name](spark, data_dir)
    files = list(Path(lake.path("raw")).glob("part-*"))
    texts = [gzip.decompress(file.read_bytes()).decode() for file in files]
    assert sum(file.stat().st_size for file in files) < sum(map(len, texts)) / 5
    bronze_rows = [row for text in texts for row in csv.DictReader(text.splitlines())]
    assert sorted(row["camis"] for row in bronze_rows) == sorted(
        row["camis"] for row in ROWS
    )


@pytest.mark.parametrize(
    "name",
    [
        "publish_layers",
        "visit_lineage",
        "snapshot_full_run",
        "silver_build",
        "silver_partitioned_slice",
        "expose_reports",
        "gold_key_checks",
        "gold_star_schema",
        "silver_null_share",
    ],
)
def test_shuffles_full_rows_only_for_duplicate_candidates(
    spark, data_dir, compared_rows, name
):
    QUERIES[name](spark, data_dir)
    assert compared_rows == [2]


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_hash_collisions_and_saturated_bitmap_do_not_drop_distinct_rows(
    strained, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    # Spark's hash skips nulls, so the first two rows collide. The ordering column may contain ties or nulls.
    expected = [
        (1, "x", None),
        (1, None, "x"),
        (None, None, None),
        *[(n, str(n), "y") for n in range(600)],
    ]
    duplicate_rows = [
        (1, "x", None),
        (None, None, "x"),
        *[(n + 1, str(n), "y") for n in range(300)],
    ]
    df = builders.make_df(
        strained, **dict(zip(["place", "a.b", "c"], zip(*duplicate_rows, *expected)))
    )
    assert_same_rows(duplicates.deduplicate_wide_rows(df, ["place"]), expected)


def test_large_page_batch_is_split_into_chunks():
    large_page = '[{"note": "' + "x" * 2**19 + '"}]'
    chunks = list(
        json_pages._convert_pages(
            [pa.array([large_page] * 4 + ["[]"] * 300 + [None])], len, pa.int32()
        )
    )
    assert list(map(len, chunks)) == [2, 2, 256, 45]
    assert pa.concat_arrays(chunks).to_pylist() == [1] * 4 + [0] * 300 + [None]


@pytest.mark.parametrize(
    "name",
    [
        "medallion_full_run",
        "download_visit_diff",
        "api_record_keys",
        "lake_audit",
        "bronze_ingest",
    ],
)
def test_page_udf_receives_small_arrow_batches(spark, data_dir, monkeypatch, name):
    page = [
        builders.DEFAULT_CITATION
        | {"score": "30", "violation_description": "x" * 200_000}
    ]
    log = builders.table(
        "api_responses", [builders.response(pull_id, 0, page) for pull_id in range(30)]
    )
    pq.write_table(log, f"{data_dir}/api_responses.parquet")

    @arrow_udf("string")
    def check_size(bodies: pa.Array) -> pa.Array:
        if bodies.nbytes > 2 * 2**20:
            raise ValueError(f"A batch of {bodies.nbytes} bytes")
        return bodies

    monkeypatch.setattr(
        request_log,
        "decode_page",
        lambda body, **kw: json_pages.decode_page(check_size(body), **kw),
    )
    assert not QUERIES[name](spark, data_dir).isEmpty()


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_bulk_load_skips_repartitioning_and_is_idempotent(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    monkeypatch.setattr(growing, "BULK_ROWS", 1)
    silver = growing.IncrementalSilverTable(spark, str(tmp_path))
    silver.add_raw(builders.citations(spark, *ROWS).repartition(2), "base", "row_seq")
    assert len(list((tmp_path / "data" / "part=202401").glob("*.parquet"))) > 1
    batch_df = builders.updates(
        spark, {"camis": "new"}, {"camis": "new"}, {"inspection_date": None}, *ROWS
    )
    for _ in range(2):
        silver.add_raw(batch_df, "update", "update_seq")
    expected = [("base", seq) for seq in range(1, 41)] + [("update", 1), ("update", 3)]
    assert_same_rows(silver.read().select("origin", "source_seq"), expected)


def test_resumed_run_shuffles_full_rows_only_for_duplicate_candidates(
    spark, lake, compared_rows
):
    land_table(lake, builders.citations(spark, *ROWS))
    resume(lake)
    assert (compared_rows, lake.read("silver").count()) == ([2], 40)


def test_initial_fact_load_compares_only_duplicate_candidates(
    spark, tmp_path, compared_rows
):
    lake = IncrementalLake(spark, str(tmp_path))
    violation_rows = [
        row | {"violation_code": "07A"}
        for row in [*ROWS, ROWS[0] | {"phone": "0000000000"}]
    ]
    lake.create(builders.citations(spark, *violation_rows))
    assert compared_rows == [3]
    expected = [("0", 2), *[(str(i), 1) for i in range(1, 40)]]
    assert_same_rows(
        lake.read("fact_inspections").select("camis", "violation_count"), expected
    )


def test_drop_superseded_duplicates_keeps_latest_record(strained):
    skipped_day = datetime(2011, 12, 30, 12)
    next_day = datetime(2011, 12, 31, 1)
    expected = [
        ("a", datetime.min, 2**63 - 1),
        ("b", datetime.max, -(2**63)),
        ("c", next_day, 9),
        ("d", None, 5),
    ]
    expected += [("e", datetime.max, None), (None, None, None)]
    superseded = [
        ("a", None, -(2**63)),
        ("b", datetime.max, 0),
        ("c", skipped_day, 1),
        ("d", None, None),
    ]
    superseded += [("e", datetime.max.replace(microsecond=999_998), 1)]
    df = builders.make_df(
        strained, **dict(zip(["name", "seen", "place"], zip(*superseded, *expected)))
    )
    assert_same_rows(
        drop_superseded_duplicates(df, ["name"], "seen", ["place"]), expected
    )


def test_restaurant_dimension_avoids_sorting_all_rows(spark):
    restaurants_df = StarSchema(
        clean(builders.citations(spark, *ROWS))
    ).whole_dim_restaurant
    first_stage = explain_plan(restaurants_df, "simple").rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage
    assert restaurants_df.count() == 40
