"""Builders for small raw test tables. All names, permits and phone numbers in the tests are synthetic."""

import json
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from platewatch.schema import COMPUTED_COLUMNS, DATA_COLUMNS

_DATA_FIELDS = [(name, pa.string()) for name in DATA_COLUMNS]

SCHEMAS = {
    "citations": pa.schema(
        [
            ("row_seq", pa.int64()),
            *_DATA_FIELDS,
            *[(n, pa.string()) for n in COMPUTED_COLUMNS],
        ]
    ),
    "citation_updates": pa.schema(
        [
            ("update_seq", pa.int64()),
            ("batch_date", pa.date32()),
            ("received_at", pa.timestamp("us")),
            *_DATA_FIELDS,
        ]
    ),
    "api_responses": pa.schema(
        [
            ("pull_id", pa.int64()),
            ("page_offset", pa.int64()),
            ("attempt", pa.int32()),
            ("page_limit", pa.int32()),
            ("fetched_at", pa.timestamp("us")),
            ("http_status", pa.int32()),
            ("body", pa.string()),
        ]
    ),
    "export_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("file_name", pa.string()),
            ("exported_at", pa.timestamp("us")),
            ("content", pa.string()),
        ]
    ),
}

DEFAULT_CITATION = {
    "camis": "1",
    "dba": "Alpha",
    "boro": "Queens",
    "inspection_date": "2024-01-05",
    "inspection_type": "Routine / First visit",
    "score": "12",
    "grade": "A",
}


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a DataFrame from the given columns, with types inferred by Arrow."""
    return _from_arrow(spark, pa.table(columns))


def citation_table(*rows: dict) -> pa.Table:
    """Build citations numbered from 1, with each row's values overriding `DEFAULT_CITATION`."""
    return table(
        "citations",
        [
            DEFAULT_CITATION | {"row_seq": seq} | row
            for seq, row in enumerate(rows, start=1)
        ],
    )


def citations(spark: SparkSession, *rows: dict) -> DataFrame:
    return _from_arrow(spark, citation_table(*rows))


def update_table(*rows: dict) -> pa.Table:
    """Build updates numbered from 1, with each row's values overriding the citation and first-batch defaults."""
    batch_defaults = {
        "batch_date": date(2025, 1, 1),
        "received_at": datetime(2025, 1, 1, 12),
    }
    records = [
        DEFAULT_CITATION | batch_defaults | {"update_seq": seq} | row
        for seq, row in enumerate(rows, start=1)
    ]
    return table("citation_updates", records)


def updates(spark: SparkSession, *rows: dict) -> DataFrame:
    return _from_arrow(spark, update_table(*rows))


def response(
    pull_id: int,
    offset: int,
    body: list | str | None,
    attempt=1,
    status: int | None = 200,
    limit=2,
) -> dict:
    """Build a request log row. A list body is serialized to JSON; any other body is left unchanged."""
    return {
        "pull_id": pull_id,
        "page_offset": offset,
        "attempt": attempt,
        "page_limit": limit,
        "fetched_at": datetime(2025, 7, 1),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def request_log(spark: SparkSession, *responses: dict) -> DataFrame:
    return _from_arrow(spark, table("api_responses", list(responses)))


def export_table(*contents: str | None) -> pa.Table:
    files = [
        {
            "file_id": file_id,
            "file_name": "export.csv",
            "exported_at": datetime(2025, 7, 1),
            "content": content,
        }
        for file_id, content in enumerate(contents, start=1)
    ]
    return table("export_files", files)


def _from_arrow(spark: SparkSession, arrow_table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )
