"""Row-by-row Python reference implementations of JSON and CSV ingestion, which is hard to express in SQL."""

import csv
import io
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from platewatch.schema import COMPUTED_COLUMNS, DATA_COLUMNS, REQUIRED_COLUMNS


class JsonNumber(str):
    """A JSON number that preserves its original text."""


@dataclass
class Pull:
    pull_id: int
    status: str = "unfinished"
    missing_columns: str | None = None
    pages: int = 0
    retries: int = 0
    records: dict[tuple[int, int, int], dict] = field(default_factory=dict)


@dataclass
class Export:
    file_id: int
    status: str
    header: list[str]
    names: list[str]
    records: list[list[str]]
    missing_columns: str | None


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_page(body: str | None) -> list[dict] | None:
    try:
        page = json.loads(
            body, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return None
    return (
        page
        if isinstance(page, list) and all(isinstance(record, dict) for record in page)
        else None
    )


def to_bronze_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return str(value) if value else None
    return _json_text(value)


def read_pulls(data_dir: str) -> list[Pull]:
    log = sorted(
        read_rows(data_dir, "api_responses"),
        key=lambda r: (r["pull_id"], r["page_offset"], r["attempt"]),
    )
    return [
        _walk(Pull(pull_id), requests)
        for pull_id, requests in itertools.groupby(log, lambda r: r["pull_id"])
    ]


def accepted_records(data_dir: str) -> dict[tuple[int, int, int], dict]:
    """Return the records of successful pulls, keyed and ordered by pull ID, page offset and position."""
    return {
        key: record
        for pull in read_pulls(data_dir)
        if pull.status == "ok"
        for key, record in pull.records.items()
    }


def downloaded_rows(data_dir: str) -> list[dict]:
    records = accepted_records(data_dir).values()
    return [
        {clean_name(key): to_bronze_text(value) for key, value in record.items()}
        for record in records
    ]


def connect_with_citations(rows: list[dict]) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with `rows` registered as `citations`, using the row index as `row_seq`."""
    unknown_columns = sorted(
        {name for row in rows for name in row} - {*DATA_COLUMNS, *COMPUTED_COLUMNS}
    )
    column_mapping = dict(zip(DATA_COLUMNS, DATA_COLUMNS)) | {
        name: f"unknown_{name}" for name in unknown_columns
    }
    columns = {
        new: pa.array([row.get(old) for row in rows], pa.string())
        for old, new in column_mapping.items()
    }
    connection = duckdb.connect()
    connection.register("citations", pa.table({"row_seq": range(len(rows))} | columns))
    return connection


def clean_name(name: str) -> str:
    return re.sub("[^a-z0-9_]", "", "_".join(name.lower().split()))


def read_exports(data_dir: str) -> list[Export]:
    return [
        parse_export(row["file_id"], row["content"])
        for row in read_rows(data_dir, "export_files")
    ]


def parse_export(file_id: int, content: str | None) -> Export:
    buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    try:
        header, *records = [
            record for record in csv.reader(buffer, strict=True) if record
        ] or [[]]
    except csv.Error:
        return Export(file_id, "malformed", [], [], [], None)
    columns = [clean_name(name) for name in header]
    missing = _missing_columns(columns)
    failure_conditions = {
        "malformed": any(len(record) > len(header) for record in records),
        "empty": not records,
        "bad_names": "" in columns or len(set(columns)) < len(columns),
        "missing_columns": missing,
    }
    status = next(
        (status for status, failed in failure_conditions.items() if failed), "ok"
    )
    return Export(
        file_id,
        status,
        header,
        columns,
        records,
        missing if status == "missing_columns" else None,
    )


def _walk(pull: Pull, requests: Iterator[dict]) -> Pull:
    for offset, attempts in itertools.groupby(
        requests, lambda request: request["page_offset"]
    ):
        response = next(
            (a for a in attempts if a["http_status"] == 200 and 1 <= a["attempt"] <= 4),
            None,
        )
        page = response and parse_page(response["body"])
        if page is None or response["page_limit"] < 1:
            pull.status = "bad_page" if response else "failed"
            break
        pull.pages += 1
        pull.retries += response["attempt"] - 1
        pull.records |= {
            (pull.pull_id, offset, position): record
            for position, record in enumerate(page)
        }
        if len(page) < response["page_limit"]:
            keys = {key for record in pull.records.values() for key in record}
            pull.missing_columns = _missing_columns(keys) if pull.records else None
            pull.status = (
                "missing_columns"
                if pull.missing_columns
                else "ok" if pull.records else "empty"
            )
            break
    return pull


def _missing_columns(columns) -> str | None:
    return ",".join(name for name in REQUIRED_COLUMNS if name not in columns) or None


def _json_text(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_json_text(key)}:{_json_text(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )
