"""Test the five pipeline stages on twelve synthetic rows with hand-computed results, plus failure handling."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from platewatch.cli import main
from platewatch.definitions import load_sql_definition
from platewatch.errors import DataError, MissingInputError, SettingsError, StageError
from platewatch.plans import queries, receipts, reports, run
from platewatch.plans.bronze import land_table
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import build_gold, enrich_visits
from platewatch.plans.lake import GOLD_TABLES, Lake
from platewatch.plans.publish import PUBLISHED_TABLES, PublishTarget, publish
from platewatch.plans.silver import build_silver
from platewatch.quality.keys import check_keys
from platewatch.schema import REQUIRED_COLUMNS
from platewatch.sources.csv_tables import read_csv_inferred
from platewatch.storage.workspace import materialize
from platewatch.storage.writers import write_parquet
from tests.builders import citations, make_df, updates
from tests.compare import assert_same_rows, connect, collect_records, collect_rows

RAW_INSPECTIONS_CSV = """\
CAMIS,DBA,BORO,ZIPCODE,CUISINE DESCRIPTION,INSPECTION DATE,INSPECTION TYPE,ACTION,VIOLATION CODE,\
VIOLATION DESCRIPTION,CRITICAL FLAG,SCORE,GRADE,GRADE DATE,RECORD DATE
1,Alpha,Manhattan,10001,Pizza,2024-01-05,Cycle,Cited,04L,Mice,Critical,12,,,2024-06-01
1,Alpha,Manhattan,10001,Pizza,2024-01-05,Cycle,Cited,04L,Mice,Critical,12,,,2024-06-01
1," Alpha "," manhattan",10001,Pizza,2024-01-05,Cycle,Cited,04L,Mice,CRITICAL,12.0,,,2024-06-01
1,Alpha,Manhattan,10001,Pizza,2024-01-05,Cycle,Cited,10F,"Surface, ""worn""\",not critical,12,A,2024-01-05,2024-06-01
1,Alpha,Manhattan,10002,Pizza,2024-02-10,Cycle,Clear,,,Not Applicable,0,A,2024-02-10,2024-06-02
1,Alpha II,Manhattan,0,Pizza,2024-02-10,Repeat,Cited,02B,Heat,Critical,28,C,2024-02-10,2024-06-03
1,Alpha II,Manhattan,0,Pizza,2024-02-10,Repeat,Cited,02G,Cold,Critical,28,C,2024-02-10,2024-06-03
2,Beta,0,N/A,,1900-01-01,,,,,Not Applicable,,,,2024-06-01
3," ",Queens,01101,Thai,2024-03-01,Cycle,Cited,06C,Food,Critical,abc,,,2024-06-01
3," ",Queens,01101,Thai,2024-03-09,,Cited,06C,Food,Critical,20,B,2024-03-09,2024-06-01
4,Delta,Bronx,10451,thai,junk,Cycle,Cited,08A,Pests,,9,A,,2024-06-01
4,Delta,Bronx,10451,thai,2024-03-01,Cycle,Cited,08A,Pests,,15,B,1900-01-01,2024-06-01
"""
JAN_5 = datetime(2024, 1, 5)
FEB_10 = datetime(2024, 2, 10)
MAR_1 = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def download(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("download") / "inspections.csv"
    path.write_text(RAW_INSPECTIONS_CSV, encoding="utf-8-sig", newline="\r\n")
    return str(path)


@pytest.fixture(scope="module")
def built(spark, download, tmp_path_factory) -> Lake:
    root = str(tmp_path_factory.mktemp("built"))
    assert main(["run", "--csv", download, "--lake", root]) == 0
    return Lake(spark, root)


@pytest.fixture
def copied(built, lake) -> Lake:
    """Return a copy of the fully built lake that a test can safely modify."""
    shutil.copytree(built.root, lake.root)
    return lake


def read_report_lines(lake: Lake, report: str) -> list[str]:
    (file,) = Path(lake.path(report)).glob("*.csv")
    return file.read_text().splitlines()


def test_profile_metrics_match_expected_values(built):
    values = [
        int(line.split(",")[2])
        for line in read_report_lines(built, "profile_metrics")[1:]
    ]
    assert values == [12, 15, 1, 5, 6, 2, 2, 1, 1, 1, 1, 3, 1]


def test_profile_matches_sql_definition(setting):
    counts = connect(setting[1]).sql(load_sql_definition("profile_counts"))
    metrics = enumerate(zip(counts.columns, counts.fetchall()[0]), start=1)
    expected = [
        (position, name, str(value), "computed") for position, (name, value) in metrics
    ]
    assert (
        collect_rows(queries.bronze_profile(*setting).dropna().drop("description"))
        == expected
    )


def test_schema_inference_handles_missing_values(spark, download):
    typed_df = read_csv_inferred(spark, download)
    assert {name for name, dtype in typed_df.dtypes if dtype != "string"} == {
        "CAMIS",
        "ZIPCODE",
    }
    assert collect_rows(typed_df.select("ZIPCODE"))[6:9] == [(0,), (None,), (1101,)]


def test_typed_scan_preserves_all_values(spark, awkward_dir):
    typed_df = queries.bronze_typed_scan(spark, awkward_dir)
    numeric_types = {
        "row_seq": "bigint",
        "council_district": "bigint",
        "longitude": "double",
    }
    assert numeric_types.items() | {("score", "string")} <= set(typed_df.dtypes)
    casts = ", ".join(f"{name}::{dtype}" for name, dtype in typed_df.dtypes)
    expected = connect(awkward_dir).sql(
        f"SELECT {casts} FROM ({load_sql_definition('bronze_csv_round_trip')})"
    )
    assert_same_rows(typed_df, expected.fetchall())


def test_gold_tables_match_expected_rows(built):
    assert built.read("silver").count() == 10
    assert_same_rows(
        built.read("fact_inspections"),
        [
            ("1", JAN_5, "Cycle", "Cited", 12, "A", JAN_5, 2, 1, True),
            ("1", FEB_10, "Cycle", "Clear", 0, "A", FEB_10, 0, 0, False),
            ("1", FEB_10, "Repeat", "Cited", 28, "C", FEB_10, 2, 2, True),
            ("3", MAR_1, "Cycle", "Cited", None, None, None, 1, 1, True),
            ("4", MAR_1, "Cycle", "Cited", 15, "B", datetime(1900, 1, 1), 1, 0, True),
        ],
    )
    assert_same_rows(
        built.read("dim_restaurant"),
        [
            ("1", "Alpha II", "MANHATTAN", "10002", "Pizza"),
            ("2", "Beta", "UNKNOWN", None, None),
            ("3", None, "QUEENS", "01101", "Thai"),
            ("4", "Delta", "BRONX", "10451", "thai"),
        ],
    )
    assert_same_rows(
        built.read("dim_cuisine"), [(1, "Pizza"), (2, "Thai"), (3, "thai")]
    )
    assert (FEB_10, 2024, 2, "February", 1, "Saturday") in collect_rows(
        built.read("dim_date")
    )


def test_reports_are_single_sorted_files(built):
    assert read_report_lines(built, "borough_summary")[1:] == [
        "1,MANHATTAN,13.33,3,2,0,1,66.7",
        "2,BRONX,15.0,1,0,1,0,0.0",
    ]
    assert read_report_lines(built, "worst_restaurants")[1:] == [
        "1,1,Alpha II,MANHATTAN,Pizza,13.33,3,28"
    ]
    assert read_report_lines(built, "monthly_trend") == [
        "year_month,avg_score,inspection_count,year_month_dt,rolling_avg"
    ]


def test_min_visits_threshold_is_inclusive(built):
    fact = built.read("fact_inspections")
    restaurants = built.read("dim_restaurant")
    assert collect_rows(reports.cuisine_summary(fact, restaurants, min_visits=3)) == [
        (1, "Pizza", 13.33, 3, 3, 100.0)
    ]
    assert collect_rows(
        reports.monthly_trend(fact, min_visits=2).select(
            "avg_score", "inspection_count"
        )
    ) == [(14.0, 2)]


def test_ranking_uses_unrounded_scores(spark):
    visits = make_df(
        spark, camis=["a"] * 1000 + ["b"] * 1000, score=[21] + [20] * 1998 + [24]
    )
    restaurants = make_df(
        spark,
        camis=["a", "b"],
        dba=["A", "B"],
        boro=["X", "X"],
        cuisine_description=["T", "T"],
    )
    assert collect_rows(
        reports.worst_restaurants(visits, restaurants, length=1).select(
            "camis", "avg_score"
        )
    ) == [("b", 20)]


def test_enrichment_keeps_visits_without_matching_restaurant(built):
    enriched_df = enrich_visits(
        built.read("fact_inspections"),
        built.read("dim_restaurant").filter("camis <> '4'"),
    )
    assert collect_rows(enriched_df.filter("camis = '4'").select("score", "dba")) == [
        (15, None)
    ]


def test_missing_optional_columns_are_skipped_and_unknown_columns_pass_through(
    spark, lake
):
    extras = {
        ":@computed_region_f5dn_yrer": ["1", "2"],
        "computed_region_other": [" x", " x"],
        "Seats.": ["N/A", None],
    }
    land_table(
        lake, make_df(spark, **dict.fromkeys(REQUIRED_COLUMNS, ["7", "7"]), **extras)
    )
    write_result = build_silver(lake)
    assert write_result.rows == 1 and write_result.size_in_bytes > 0
    cleaned = dict.fromkeys(REQUIRED_COLUMNS, "7") | {
        "inspection_date": None,
        "score": 7,
    }
    assert collect_records(lake.read("silver").drop("row_seq")) == [
        cleaned | {"computed_region_other": " x", "seats": None}
    ]
    assert list(run.resume(lake)) == ["profile", "silver", "gold", "expose"]
    assert lake.read("dim_restaurant").columns == ["camis", "dba", "boro"]


def test_missing_input_error_names_upstream_stage(lake):
    for stage, upstream in zip(
        run.STAGES_AFTER_INGEST, ["ingest", "ingest", "silver", "gold"], strict=True
    ):
        with pytest.raises(MissingInputError, match=f"Run the {upstream} stage first"):
            stage.build(lake)


def test_missing_required_columns_fail_run_and_preserve_bronze(spark, copied):
    invalid_df = citations(spark, {}).drop("score", "grade")
    with pytest.raises(StageError, match="'ingest' failed.*score, grade"):
        run.run_stages(
            copied, run.all_stages(lambda lake: land_table(lake, invalid_df))
        )
    assert copied.read("raw").count() == 12
    assert run.resume(copied) == {}


def test_resume_rebuilds_stale_and_partially_written_tables(spark, copied):
    def fail_during_gold(lake: Lake) -> None:
        build_gold(lake, tables=("dim_date",))
        raise OSError("stopped for the test")

    stages = run.all_stages(
        lambda lake: land_table(lake, citations(spark, {"camis": "9"}))
    )
    with pytest.raises(StageError, match="'gold' failed"):
        run.run_stages(
            copied,
            [
                s._replace(build=fail_during_gold) if s.name == "gold" else s
                for s in stages
            ],
        )
    assert [stage.name for stage in run.unfinished_stages(copied)] == ["gold", "expose"]
    os.remove(f"{copied.path('dim_date')}/_SUCCESS")

    ingested_at = copied.finished_at("raw")
    assert main(["resume", "--lake", copied.root]) == 0
    assert copied.finished_at("raw") == ingested_at
    assert collect_rows(receipts.visit_totals(copied)) == [
        ("QUEENS", 2024, 1, 1, 12, 0)
    ]
    assert run.unfinished_stages(copied, audit=True) == ()


def test_publish_is_idempotent(spark, built, tmp_path):
    target = PublishTarget(spark, str(tmp_path), gold=(tmp_path / "elsewhere").as_uri())
    publish(built, target)
    publish(built, target)
    assert sorted(os.listdir(tmp_path / "elsewhere")) == sorted(GOLD_TABLES)
    for table in PUBLISHED_TABLES:
        assert_same_rows(target.read(table), collect_rows(built.read(table)))


def test_fractional_score_fails_only_in_strict_mode(spark, lake, caplog):
    land_table(
        lake, citations(spark, {"score": "abc"}, {"score": "12.0"}, {"score": "12.5"})
    )
    command = ["run", "--lake", lake.root, "--only", "silver"]
    assert (
        main([*command, "--strict-scores"]) == 1
        and "'12.5' is not a whole number" in caplog.text
    )
    assert main(command) == 0


def test_publishes_single_layer(spark, lake, tmp_path):
    land_table(lake, citations(spark, {}))
    target = PublishTarget(spark, str(tmp_path / "out"), bronze="landing")
    command = [
        "publish",
        "--lake",
        lake.root,
        "--to",
        target.root,
        "--bronze-location",
        "landing",
    ]
    assert main(command) == 1 and main([*command, "--layer", "bronze"]) == 0
    assert os.listdir(target.root) == ["landing"] and target.read("raw").count() == 1


def test_run_writes_audit_and_lineage_tables(built):
    counts = dict(collect_rows(built.read("cleaning_audit")))
    metrics = [
        "bronze_rows",
        "placeholders_nulled",
        "score_new_nulls",
        "duplicates_removed",
        "undated_rows_excluded",
    ]
    assert [counts[metric] for metric in metrics] == [12, 1, 1, 2, 2]
    assert ("dba", 2, 20.0) in collect_rows(built.read("null_share"))
    reasons = {
        2: "duplicate",
        3: "duplicate",
        8: "placeholder_date",
        10: "no_type",
        11: "bad_date",
    }
    assert_same_rows(
        built.read("excluded_rows").select("row_seq", "reason"), reasons.items()
    )
    expected_lineage = [
        (1, 1),
        (2, 1),
        (3, 1),
        *[(row_seq, row_seq) for row_seq in (4, 5, 6, 7, 9, 12)],
    ]
    assert_same_rows(
        built.read("visit_lineage").select("row_seq", "silver_row_seq"),
        expected_lineage,
    )
    assert {("fact_to_restaurant", 5, 0), ("restaurant_to_fact", 4, 1)} <= set(
        collect_rows(built.read("key_checks"))
    )


def test_publish_rejects_invalid_targets_and_unbuilt_lakes(
    spark, built, lake, tmp_path
):
    for target_root in (None, " "):
        with pytest.raises(SettingsError):
            PublishTarget(spark, target_root)
    with pytest.raises(SettingsError, match="its own source"):
        publish(built, PublishTarget(spark, Path(built.root).as_uri()))
    with pytest.raises(MissingInputError):
        publish(lake, PublishTarget(spark, str(tmp_path / "out")))


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.union(df), "repeated in dim_restaurant"),
        (lambda df: df.filter(col("camis") != "1"), "3 in fact_to_restaurant"),
    ],
)
def test_duplicate_or_orphaned_gold_keys_raise_data_error(
    spark, copied, damage, message
):
    write_parquet(
        materialize(damage(copied.read("dim_restaurant"))),
        copied.path("dim_restaurant"),
    )
    with pytest.raises(DataError, match=message):
        check_keys(copied, clean(updates(spark)))


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["--endpoint", "https://data.example", "--page-size", "0"],
        ["--csv", "inspections.csv", "--publish-to", ""],
        ["--only", "gold"],
    ],
)
def test_cli_fails_fast_without_creating_lake(lake, arguments):
    assert main(["run", "--lake", lake.root, *arguments]) == 1
    assert not os.path.exists(lake.root)


def test_publish_fails_on_unwritable_target(spark, built, tmp_path):
    (tmp_path / "silver").write_text("a file where the layer's folder should go")
    with pytest.raises(Exception, match="silver"):
        publish(built, PublishTarget(spark, str(tmp_path)))


def test_only_flag_runs_single_stage(copied):
    before = {
        table: copied.finished_at(table) for table in ("raw", "silver", "dim_date")
    }
    assert main(["run", "--lake", copied.root, "--only", "silver"]) == 0
    assert [
        table
        for table, timestamp in before.items()
        if copied.finished_at(table) != timestamp
    ] == ["silver"]


def test_ingest_rejects_bronze_path_as_source(copied):
    assert main(["run", "--lake", copied.root, "--csv", copied.path("raw")]) == 1
    assert copied.read("raw").count() == 12


def test_cli_lists_and_runs_queries(spark, tiny_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "borough_summary" in capsys.readouterr().out
    assert main(["query", "no_such_query", "--data", tiny_dir]) == 1
    assert (
        main(
            [
                "query",
                "borough_summary",
                "--data",
                tiny_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
