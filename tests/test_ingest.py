"""Ingestion preserves rows and column alignment for any source column names. Malformed files are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewatch.cli import main
from platewatch.errors import DataError
from platewatch.plans import bronze, run
from platewatch.plans.audit import build_audit
from platewatch.plans.lake import Lake
from platewatch.plans.silver import build_silver_from_exports
from platewatch.schema import REQUIRED_COLUMNS
from platewatch.sources.request_log import PullLog
from platewatch.streaming.feeds import REQUEST_LOG_SCHEMA, read_file_stream
from platewatch.streaming.layers import BronzeLanding
from tests.builders import (
    DEFAULT_CITATION,
    citations,
    export_table,
    request_log,
    response,
)
from tests.compare import assert_same_rows, explain_plan, collect_rows

HEADER = "camis,boro,inspection_date,score,grade,dba"
VALID_CSV = f"{HEADER}\n1,Queens,2024-01-05,10,A,Alpha\n"


def ingest(lake: Lake, folder: Path, **files: str) -> int:
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, newline="")
    return main(["run", "--lake", lake.root, "--only", "ingest", "--csv", str(folder)])


@pytest.mark.parametrize(
    "damaged",
    [
        f'{HEADER}\n2,Queens,2024-01-05,10,A,"Beta\n3,Queens,2024-01-05,10,A,Gamma\n',
        f'{HEADER}\n2,Queens,2024-01-05,10,A,9" Pizza\n3,Queens,2024-01-05,10,A,"Gamma\n4,,,,,\n',
        f'{HEADER}\n2,Queens,2024-01-05,10,A,"Beta\n3,Queens,2024-01-05,10,A,"Gamma"\n',
        f"{HEADER}\n2,Queens,2024-01-05,10,A,Beta,,extra\n",
    ],
)
def test_malformed_csv_logs_filename_and_leaves_bronze_unchanged(
    spark, lake, tmp_path, caplog, damaged
):
    bronze.land_table(lake, citations(spark, {"camis": "old"}))
    assert (
        ingest(
            lake, tmp_path / "in", sound=VALID_CSV + "5,,,,,\n" * 30, damaged=damaged
        )
        == 1
    )
    assert "damaged.csv" in caplog.text
    assert collect_rows(lake.read("raw").select("camis")) == [("old",)]


def test_rejects_csv_files_with_mismatched_headers(lake, tmp_path, caplog):
    reordered_csv = (
        "score,boro,inspection_date,camis,grade,dba\n30,Queens,2024-01-05,2,C,Beta\n"
    )
    assert ingest(lake, tmp_path / "in", a=VALID_CSV, b=reordered_csv) == 1
    assert ".csv cannot be read: CSV header does not conform" in caplog.text
    assert lake.finished_at("raw") is None


def test_csv_row_seq_follows_file_path_and_row_order(lake, tmp_path):
    multiline_csv = f"{HEADER}\r\n" + "".join(
        f'{camis},Queens,,99,,"two\n""lines"","\r\n' for camis in range(2, 50)
    )
    assert (
        ingest(
            lake,
            tmp_path / "in",
            a=VALID_CSV,
            b=multiline_csv,
            c=f'{HEADER}\n50,"Short, and\nsound"\n51,,,,,9" Pizza',
        )
        == 0
    )
    expected = [
        (1, "1", "Alpha"),
        *[(row_seq, str(row_seq), 'two\n"lines",') for row_seq in range(2, 50)],
    ]
    expected += [(50, "50", None), (51, "51", '9" Pizza')]
    assert_same_rows(lake.read("raw").select("row_seq", "camis", "dba"), expected)


def test_parquet_row_seq_follows_file_path_order(lake, tmp_path):
    (tmp_path / "in").mkdir()
    for name, camis_ids in {"a": range(1, 3), "b": range(3, 900)}.items():
        rows = [DEFAULT_CITATION | {"camis": str(camis)} for camis in camis_ids]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "in" / f"{name}.parquet")
    assert (
        main(
            [
                "run",
                "--lake",
                lake.root,
                "--only",
                "ingest",
                "--parquet",
                str(tmp_path / "in"),
            ]
        )
        == 0
    )
    assert_same_rows(
        lake.read("raw").select("row_seq", "camis"),
        [(row_seq, str(row_seq)) for row_seq in range(1, 900)],
    )


def test_preserves_source_columns_that_collide_with_metadata_columns(lake, tmp_path):
    header = f"{HEADER},inspection_type,position,file_id,row_seq,# First,identity,reason,source_file\n"
    lines = [
        f"1,Queens,2024-01-05,10,A,Alpha,Cycle,{position},f,r,x,i,why,s\n"
        for position in ("corner", "mall", "mall")
    ]
    assert ingest(lake, tmp_path / "in", a=header + "".join(lines)) == 0
    run.resume(lake)
    silver_df = lake.read("silver").select(
        "row_seq", "position", "file_id", "row_seq_2", "_first"
    )
    assert_same_rows(
        silver_df, [(1, "corner", "f", "r", "x"), (2, "mall", "f", "r", "x")]
    )
    build_audit(lake)
    assert collect_rows(
        lake.read("excluded_rows").select("row_seq", "reason", "reason_2")
    ) == [(3, "duplicate", "why")]


def test_exports_preserve_unknown_columns(spark, lake):
    export = f"{HEADER},# First,Position,Row Seq\n1,Queens,2024-01-05,10,A,Alpha,x,corner,r\n"
    build_silver_from_exports(lake, spark.createDataFrame(export_table(export, export)))
    assert collect_rows(
        lake.read("silver").select("file_id", "_first", "position", "row_seq")
    ) == [(1, "x", "corner", "r")]


def test_downloads_drop_computed_region_variants_and_can_be_audited(spark, lake):
    key_variants = [
        ":@computed_region_f5dn_yrer",
        "computed_region_f5dn_yrer",
        "COMPUTED_REGION_F5DN_YRER",
    ]
    responses = [
        response(pull_id, 0, [DEFAULT_CITATION | {key: "7"}])
        for pull_id, key in enumerate(key_variants)
    ]
    bronze.land_downloads(lake, request_log(spark, *responses))
    run.resume(lake)
    assert (
        lake.read("silver").count() == 1
        and "computed" not in str(lake.read("silver").columns).lower()
    )
    build_audit(lake)
    assert_same_rows(
        lake.read("visit_lineage").select("pull_id", "silver_pull_id"),
        [(0, 0), (1, 0), (2, 0)],
    )
    assert_same_rows(
        lake.read("excluded_rows").select("pull_id", "reason"),
        [(1, "duplicate"), (2, "duplicate")],
    )


def test_max_columns_error_reports_pull_with_most_keys(spark, lake):
    wide_record = DEFAULT_CITATION | {f"key{i}": "x" for i in range(20)}
    log_df = request_log(
        spark, response(1, 0, [DEFAULT_CITATION]), response(2, 0, [wide_record])
    )
    with pytest.raises(DataError, match="max_columns=10 .* pull_id 2 has the most, 27"):
        bronze.land_downloads(lake, log_df, max_columns=10)


def test_ingests_deeply_nested_json_in_batch_and_streaming(spark, lake, tmp_path):
    nested_json = '[{"a":' * 600 + "1e2" + "}]" * 600
    log_df = request_log(
        spark,
        response(1, 0, json.dumps([DEFAULT_CITATION]).replace('"Alpha"', nested_json)),
    )
    bronze.land_downloads(lake, log_df)
    assert collect_rows(lake.read("raw").select("dba")) == [(nested_json,)]
    log_df.write.parquet(str(tmp_path / "inbox"))
    stream_df = read_file_stream(
        spark, str(tmp_path / "inbox"), REQUEST_LOG_SCHEMA, files_per_batch=9
    )
    assert collect_rows(
        BronzeLanding(spark, str(tmp_path / "job"))
        .catch_up(stream_df)
        .select("record.dba")
    ) == [(nested_json,)]


def test_records_are_read_without_reparsing_or_reshuffling_pages(strained):
    page = response(1, 0, [DEFAULT_CITATION])
    records_df = PullLog(
        request_log(strained, page, page, response(2, 0, [{}])), REQUIRED_COLUMNS
    ).records()
    assert records_df.count() == 1
    assert not any(
        operator in explain_plan(records_df)
        for operator in ("Python", "Aggregate", "Sort", "hashpartitioning")
    )
