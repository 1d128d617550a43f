"""Test reading paginated downloads from the request log against a sequential Python reference."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from platewatch.definitions import load_sql_definition
from platewatch.errors import DataError
from platewatch.incremental.queries import download_visit_diff
from platewatch.plans.bronze import land_downloads
from platewatch.plans.queries import bronze_ingest, medallion_full_run
from platewatch.plans.silver import silver_rows
from platewatch.schema import DATA_COLUMNS
from platewatch.sources.json_pages import page_records
from platewatch.sources.queries import api_pull_status, api_record_keys
from tests import brute_force
from tests.builders import DEFAULT_CITATION, make_df, request_log, response
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_records,
    collect_rows,
)


def test_pull_status(setting):
    pulls = brute_force.read_pulls(setting[1])
    assert {pull.status for pull in pulls} == {
        "ok",
        "failed",
        "bad_page",
        "unfinished",
        "empty",
        "missing_columns",
    }
    expected = [
        (p.pull_id, p.status, p.pages, len(p.records), p.retries, p.missing_columns)
        for p in pulls
    ]
    assert_same_rows(api_pull_status(*setting), expected)


def test_record_keys(setting):
    records = brute_force.accepted_records(setting[1])
    type_counts = defaultdict(Counter)
    pull_ids = defaultdict(set)
    for (pull_id, _, _), record in records.items():
        for key, value in record.items():
            type_counts[key][type(value)] += 1
            pull_ids[key].add(pull_id)
    expected = [
        (
            key,
            n.total(),
            len(pull_ids[key]),
            n[str],
            n[type(None)],
            n[dict] + n[list],
            n[brute_force.JsonNumber] + n[bool],
        )
        + (len(records) - n.total(),)
        for key, n in type_counts.items()
    ]
    assert_same_rows(api_record_keys(*setting), expected)


def test_bronze_contains_records_from_accepted_pulls(setting):
    expected = [
        (
            *lineage,
            *[brute_force.to_bronze_text(record.get(name)) for name in DATA_COLUMNS],
        )
        for lineage, record in brute_force.accepted_records(setting[1]).items()
    ]
    assert_same_rows(bronze_ingest(*setting), expected)


def test_full_run_from_downloads(setting):
    connection = brute_force.connect_with_citations(
        brute_force.downloaded_rows(setting[1])
    )
    assert_matches_sql(
        medallion_full_run(*setting),
        connection,
        load_sql_definition("snapshot_full_run"),
    )


def test_diffs_downloaded_visits_against_snapshot(setting):
    columns = "camis, inspection_date, inspection_type, score, grade, violation_count"
    sql = f"SELECT {columns} FROM ({load_sql_definition('fact_inspections')})"
    connection = brute_force.connect_with_citations(
        brute_force.downloaded_rows(setting[1])
    )
    new_visits = {row[:3]: row[3:] for row in connection.sql(sql).fetchall()}
    downloaded_camis = {camis for camis, _, _ in new_visits}
    old_visits = {
        row[:3]: row[3:]
        for row in connect(setting[1]).sql(sql).fetchall()
        if row[0] in downloaded_camis
    }
    nulls = (None, None, None)
    expected = [
        (
            *key,
            (
                "added"
                if key not in old_visits
                else "removed" if key not in new_visits else "changed"
            ),
        )
        + sum(zip(old_visits.get(key, nulls), new_visits.get(key, nulls)), ())
        for key in old_visits | new_visits
        if old_visits.get(key) != new_visits.get(key)
    ]
    assert {row[3] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(download_visit_diff(*setting), expected)


def test_page_records_preserve_json_literal_formatting(spark):
    body = '[{"a":1.50,"b":1e2,"c":-0,"d":true,"e":[1.0,{"k":"\\""}],"f":"\\ud83d\\ude00\\ud800","a":12.50,"g":""}]'
    ((page,),) = collect_rows(
        make_df(spark, body=[body]).select(page_records(col("body")))
    )
    expected = {
        "a": "12.50",
        "b": "1e2",
        "c": "-0",
        "d": "true",
        "e": '[1.0,{"k":"\\""}]',
        "f": "😀?",
        "g": "",
    }
    assert [dict(record) for record in page] == [expected]


def test_maps_all_keys_to_columns_and_records_rejection_reasons(spark, lake):
    record = DEFAULT_CITATION | {
        "CAMIS": "shouted",
        "position": "corner",
        "a.b `c`": "dotted",
        "": "nameless",
    }
    land_downloads(
        lake, request_log(spark, response(1, 0, [record]), response(2, 0, "<html>"))
    )
    (bronze_record,) = collect_records(lake.read("raw"))
    lineage = {"pull_id": 1, "page_offset": 0, "position": 0}
    extra_fields = {
        "CAMIS_2": "shouted",
        "position_2": "corner",
        "a.b `c`": "dotted",
        "_2": "nameless",
    }
    assert bronze_record == lineage | DEFAULT_CITATION | extra_fields
    assert {"camis", "camis_2", "position_2", "ab_c", "_2"} < set(
        silver_rows(lake.read("raw")).columns
    )
    assert collect_rows(lake.read("rejected_pulls").select("pull_id", "status")) == [
        (2, "bad_page")
    ]


def test_bronze_is_unchanged_when_all_pulls_are_rejected(spark, lake):
    land_downloads(lake, request_log(spark, response(1, 0, [DEFAULT_CITATION])))
    with pytest.raises(DataError, match="No pull passed"):
        land_downloads(
            lake,
            request_log(spark, response(2, 0, []), response(3, 0, [{"camis": "2"}])),
        )
    assert collect_rows(lake.read("raw").select("pull_id")) == [(1,)]
