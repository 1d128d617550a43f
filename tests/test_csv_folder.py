"""Tests for complete, ordered ingestion of a CSV folder. All files, including the invalid ones, are synthetic."""

from pathlib import Path
from urllib.parse import unquote

import pytest

from platewatch.cli import main
from platewatch.errors import DataError, SettingsError
from platewatch.operators.joins import BROADCAST_BYTES_SETTING, MAX_BROADCAST_BYTES
from platewatch.plans.bronze import land_csv_folder, land_table
from platewatch.plans.silver import build_silver
from platewatch.session import session_settings
from tests.builders import DEFAULT_CITATION, citations, make_df
from tests.compare import assert_same_rows, collect_rows

HEADER = "camis,boro,inspection_date,score,grade,dba"
VALID_CSV = f"{HEADER}\n1,Queens,2024-01-05,10,A,Alpha\n"


def write_csv_folder(tmp_path: Path, file_contents: dict[str, str | bytes]) -> str:
    folder = tmp_path / "my downloads"
    folder.mkdir()
    for name, content in file_contents.items():
        (folder / f"{name}.csv").write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_matches_columns_by_name_and_preserves_raw_values(
    spark, lake, tmp_path, broadcast_bytes
):
    reordered_header = '\ufeffDBA,Grade,SCORE,Inspection Date,boro,"camis",Row Seq'
    file_contents = {
        "b": f'{reordered_header}\r\n\r\n" a\r\n""b"" ",N/A,012,,,007,x\r\nShort',
        "a 100%": VALID_CSV + VALID_CSV.splitlines()[1],
        "ab": f"{HEADER}\n1,,,,,,too long\n",
        "c": f"{HEADER},:@computed_region_f5dn_yrer\n9,,,,,back\\,41\n",
    }
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}):
        assert (
            land_csv_folder(lake, write_csv_folder(tmp_path, file_contents)).rows == 5
        )
    columns = "row_seq file_id record_no camis dba score grade row_seq_2 computed_region_f5dn_yrer".split()
    expected = [
        (1, 1, 1, "1", "Alpha", "10", "A", None, None),
        (2, 1, 2, "1", "Alpha", "10", "A", None, None),
        (3, 3, 1, "007", ' a\r\n"b" ', "012", "N/A", "x", None),
        (4, 3, 2, None, "Short", None, None, None, None),
        (5, 4, 1, "9", "back\\", None, None, None, "41"),
    ]
    assert_same_rows(lake.read("raw").select(columns), expected)


def test_lists_rejected_files_by_path_and_preserves_existing_bronze(
    spark, lake, tmp_path
):
    land_table(lake, citations(spark, {"camis": "old"}))
    invalid_files = {
        "no bytes": ("", "empty"),
        "header": (HEADER, "empty"),
        "quote": (VALID_CSV + '2,"Queens', "malformed"),
        "latin": (VALID_CSV.replace("Alpha", "Café").encode("latin-1"), "malformed"),
        "clash": (f"{HEADER},CAMIS\n1\n", "bad_names"),
        "narrow": ("camis,dba\n1,Alpha\n", "missing_columns"),
    }
    folder = write_csv_folder(
        tmp_path, {name: content for name, (content, _) in invalid_files.items()}
    )
    with pytest.raises(DataError, match="No file passed"):
        land_csv_folder(lake, folder)
    actual = [
        (unquote(path), status)
        for path, status in collect_rows(
            lake.read("rejected_files").select("path", "status")
        )
    ]
    assert_same_rows(
        actual,
        [
            (f"file:{folder}/{name}.csv", status)
            for name, (_, status) in invalid_files.items()
        ],
    )
    assert collect_rows(lake.read("raw").select("camis")) == [("old",)]


def test_rejects_empty_folder_and_folder_containing_lake(lake, tmp_path):
    with pytest.raises(DataError, match="No file passed"):
        land_csv_folder(lake, write_csv_folder(tmp_path, {}))
    with pytest.raises(SettingsError, match="its own source"):
        land_csv_folder(lake, str(tmp_path))


def test_rejects_filename_without_id(lake, tmp_path):
    with pytest.raises(DataError, match="other.csv has no number"):
        land_csv_folder(
            lake,
            write_csv_folder(tmp_path, {"export-7": VALID_CSV, "other": VALID_CSV}),
            r"-(\d+)",
        )


def test_pipeline_deduplicates_across_files(lake, tmp_path):
    reordered = (
        "dba,camis,boro,inspection_date,score,grade\nAlpha,1,Queens,01/05/2024,10,A\n"
    )
    assert (
        main(
            [
                "run",
                "--lake",
                lake.root,
                "--csv-folder",
                write_csv_folder(tmp_path, {"a": VALID_CSV, "b": reordered}),
            ]
        )
        == 0
    )
    assert collect_rows(
        lake.read("silver").select("row_seq", "file_id", "record_no", "score")
    ) == [(1, 1, 1, 10)]
    assert_same_rows(
        lake.read("excluded_rows").select("file_id", "reason"),
        [(1, "no_type"), (2, "duplicate")],
    )


def test_source_columns_are_not_mistaken_for_csv_lineage_columns(spark, lake):
    duplicate_data = {name: [value] * 2 for name, value in DEFAULT_CITATION.items()}
    land_table(
        lake, make_df(spark, file_id=["f", "g"], record_no=["r", "r"], **duplicate_data)
    )
    build_silver(lake)
    assert_same_rows(
        lake.read("silver").select("file_id", "record_no"), [("f", "r"), ("g", "r")]
    )
