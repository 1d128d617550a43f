"""Tests for CSV exports stored as strings, using Python's csv module as the reference."""

import itertools
import re

from pyspark.sql.functions import spark_partition_id

from platewatch.definitions import load_sql_definition
from platewatch.functions.text import MISSING_TOKENS
from platewatch.plans.queries import exports_to_silver
from platewatch.plans.silver import build_silver_from_exports
from platewatch.schema import COMPUTED_COLUMNS, DATA_COLUMNS
from platewatch.sources.csv_exports import validate_and_read, validate_files
from platewatch.sources.queries import (
    export_header_names,
    export_infer_types,
    export_validate,
)
from tests import brute_force
from tests.builders import export_table
from tests.compare import assert_same_rows, collect_rows

HEADER = "camis,dba,boro,inspection_date,score,grade"


def test_file_validation_matches_reference(setting):
    expected = [
        (
            (e.file_id, e.status, None, None, None)
            if e.status == "malformed"
            else (e.file_id, e.status, len(e.records), len(e.header), e.missing_columns)
        )
        for e in brute_force.read_exports(setting[1])
    ]
    assert {row[1] for row in expected} == {
        "ok",
        "malformed",
        "empty",
        "bad_names",
        "missing_columns",
    }
    assert_same_rows(export_validate(*setting), expected)


def test_header_normalization(setting):
    expected = [
        (e.file_id, index + 1, e.header[index], name, name in COMPUTED_COLUMNS)
        + ("empty" if not name else "clash" if e.names.count(name) > 1 else None,)
        for e in brute_force.read_exports(setting[1])
        if e.status != "malformed"
        for index, name in enumerate(e.names)
    ]
    assert_same_rows(export_header_names(*setting), expected)


def test_column_type_inference(setting):
    expected = []
    for export in _accepted_exports(setting[1]):
        for index, name in enumerate(export.names):
            cells = [record[index] for record in export.records if index < len(record)]
            values = [cell.strip() for cell in cells if cell not in MISSING_TOKENS]
            expected.append(
                (
                    export.file_id,
                    name,
                    _infer_type(values),
                    len(values),
                    len(export.records) - len(values),
                )
            )
    assert_same_rows(export_infer_types(*setting), expected)


def test_silver_from_exports(setting):
    records = {
        (export.file_id, record_no): dict(zip(export.names, record))
        for export in _accepted_exports(setting[1])
        for record_no, record in enumerate(export.records, start=1)
    }
    record_keys = sorted(records)
    connection = brute_force.connect_with_citations(
        [records[key] for key in record_keys]
    )
    silver = connection.sql(
        f"SELECT row_seq, {', '.join(DATA_COLUMNS)} FROM ({load_sql_definition('silver_build')})"
    )
    assert_same_rows(
        exports_to_silver(*setting),
        [record_keys[row[0]] + row[1:] for row in silver.fetchall()],
    )


def test_parsing_matches_csv_module_on_all_short_inputs(spark):
    tokens = ["a", ",", '"', "\n", "\r\n"]
    bodies = [
        "".join(text)
        for size in range(6)
        for text in itertools.product(tokens, repeat=size)
    ]
    # The csv module rejects text after a closing quote, so that case is tested separately below.
    texts = ["x,y\n" + body for body in bodies if not re.search(r'(?s)".*"a', body)]
    exports_df = spark.createDataFrame(export_table(*texts))
    expected = [
        brute_force.parse_export(file_id, text)
        for file_id, text in enumerate(texts, start=1)
    ]
    assert_same_rows(
        validate_files(exports_df, ["camis"]).select("file_id", "status"),
        [(e.file_id, e.status) for e in expected],
    )
    assert_same_rows(
        validate_and_read(exports_df, [])[1].select(
            "file_id", "record_no", "record.x", "record.y"
        ),
        [
            (e.file_id, record_no, *(record + [None])[:2])
            for e in expected
            if e.status != "malformed"
            for record_no, record in enumerate(e.records, start=1)
        ],
    )


def test_preserves_text_after_closing_quote_and_bare_carriage_return(spark):
    exports_df = spark.createDataFrame(export_table('x,y\n"a,"b,c\rd'))
    assert collect_rows(
        validate_and_read(exports_df, [])[1].select("record.x", "record.y")
    ) == [("a,b", "c\rd")]


def test_large_file_is_read_intact_across_partitions(strained):
    value = 'x",\n' * 300_000
    exports_df = strained.createDataFrame(
        export_table('x\n"' + value.replace('"', '""') + '"' + "\nshort" * 100)
    )
    records_df = validate_and_read(exports_df, [])[1].select(
        "record_no", "record.x", spark_partition_id()
    )
    _, values, partition_ids = zip(*sorted(collect_rows(records_df)))
    assert list(values) == [value] + ["short"] * 100 and len(set(partition_ids)) > 1


def test_preserves_unknown_columns_and_quarantines_rejected_files(spark, lake):
    exports = export_table(
        f"{HEADER},Seats\n1,,,,,, 4\n1,,,,,,N/A", f"{HEADER}\n1", "camis\n1"
    )
    build_silver_from_exports(lake, spark.createDataFrame(exports))
    assert_same_rows(
        lake.read("silver").select("file_id", "record_no", "seats"),
        [(1, 1, " 4"), (1, 2, None)],
    )
    assert collect_rows(lake.read("rejected_exports").select("file_id", "status")) == [
        (3, "missing_columns")
    ]


def _accepted_exports(data_dir: str) -> list[brute_force.Export]:
    return [
        export for export in brute_force.read_exports(data_dir) if export.status == "ok"
    ]


def _infer_type(values: list[str]) -> str:
    if not values:
        return "empty"
    if all(
        re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        for value in values
    ):
        return "bigint"
    all_numeric = all(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
        for value in values
    )
    return "double" if all_numeric else "string"
