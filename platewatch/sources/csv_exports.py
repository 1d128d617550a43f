"""Parsing and validation of CSV exports, each with its own header, stored as rows of `file_id` and `content`.

Spark's CSV reader requires one schema for all files and cannot report which file is malformed, so the
content is parsed with regular expressions instead. Each file is validated within its own row, without a
shuffle, so files cannot affect each other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    get,
    greatest,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
    zeroifnull,
)

from platewatch.functions.text import normalize_header, null_if_missing
from platewatch.operators.profiling import inferred_type
from platewatch.storage.workspace import materialize

LARGE_FILE_BYTES = 2**20

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'

# Matches the next record, skipping empty lines. No record can match after an unclosed quote, so
# the second branch consumes the remaining text and leaves the capture group empty.
_NEXT_RECORD_PATTERN = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)(?:({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?=\r?\n|\z)|(?s:.++))"
_UNCLOSED_QUOTE_MARKER = ""


def validate_files(exports: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return one row per file with its `status`, `row_count`, `column_count`, `missing_columns` and `names`.

    The status is the first that applies of 'malformed' (an unclosed quote, a record longer than the
    header, or invalid UTF-8), 'empty', 'bad_names' (column names that are empty or collide once normalised),
    'missing_columns' and 'ok'. Short records are allowed. Counts are null for a malformed file.
    """
    return _verdicts(_parse_and_validate_files(exports, required), required)


def header_names(exports: DataFrame, dropped_columns: Sequence[str]) -> DataFrame:
    """Return one row per header field with its normalised name, skipping malformed files.

    `dropped` flags the names in `dropped_columns`, and `problem` is 'empty', 'clash' or null.
    """
    fields = when(col("status") != "malformed", arrays_zip("header", "names"))
    name = col("field.names")
    occurrences = size("names") - size(array_remove("names", name))
    return (
        _parse_and_validate_files(exports, required=())
        .select("file_id", "names", posexplode(fields).alias("index", "field"))
        .select(
            "file_id",
            (col("index") + 1).alias("position"),
            col("field.header").alias("raw_name"),
            name.alias("clean_name"),
            name.isin(*dropped_columns).alias("dropped"),
            when(name == "", "empty").when(occurrences > 1, "clash").alias("problem"),
        )
    )


def infer_column_types(exports: DataFrame, required: Sequence[str]) -> DataFrame:
    """Infer the type of each column in each accepted file, and count its present and missing values."""
    cells = _parse_accepted_records(
        _parse_and_validate_files(exports, required)
    ).select("file_id", inline(arrays_zip("names", "fields")))
    values = cells.withColumn("value", null_if_missing(col("fields")))
    return values.groupBy("file_id", col("names").alias("column_name")).agg(
        inferred_type(col("value")).alias("inferred_type"),
        count("value").alias("value_count"),
        count_if(isnull("value")).alias("missing_count"),
    )


def validate_and_read(
    exports: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the `validate_files` results and the accepted files' records, parsing and validating each file once.

    The records have `file_id`, `record_no` (1-based) and a `record` map keyed by normalised column name.
    Fields missing from a short record are null.
    """
    validated = materialize(_parse_and_validate_files(exports, required))
    record = map_from_entries(arrays_zip("names", "fields")).alias("record")
    return materialize(_verdicts(validated, required)), _parse_accepted_records(
        validated
    ).select("file_id", "record_no", record)


def field_count(record: Column) -> Column:
    """Count the fields in a raw CSV record."""
    return size(_extract_raw_fields(record))


def ends_in_quotes(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    return line.rlike(rf'\A\ufeff?+(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z')


def _verdicts(validated: DataFrame, required: Sequence[str]) -> DataFrame:
    status = col("status")
    is_readable = status != "malformed"
    return validated.select(
        "file_id",
        "status",
        when(is_readable, greatest(size("lines") - 1, lit(0)))
        .cast("bigint")
        .alias("row_count"),
        when(is_readable, size("names")).alias("column_count"),
        when(
            status == "missing_columns", array_join(_missing_columns(required), ",")
        ).alias("missing_columns"),
        "names",
    )


def _parse_accepted_records(validated: DataFrame) -> DataFrame:
    """Return each accepted record's `fields` and `names`. Large files are repartitioned first for parallelism."""
    small, large = (
        _explode_accepted_lines(validated.filter(predicate))
        for predicate in ("NOT is_large", "is_large")
    )
    lines = small.union(large.repartition("file_id", "record_no"))
    return lines.withColumn("fields", _parse_fields(col("line")))


def _explode_accepted_lines(validated: DataFrame) -> DataFrame:
    # A filter on the status would be pushed down below the projections and parse each file a second time.
    accepted = when(col("status") == "ok", col("lines"))
    numbered = posexplode(accepted).alias("record_no", "line")
    return validated.select("file_id", "names", numbered).filter(col("record_no") > 0)


def _parse_and_validate_files(exports: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each file's `lines` (the raw records, header first), `header`, `names` and `status`."""
    lines = regexp_extract_all(
        coalesce("content", lit("")), lit(_NEXT_RECORD_PATTERN), 1
    )
    is_large = zeroifnull(octet_length("content")) > LARGE_FILE_BYTES
    is_invalid_utf8 = ~is_valid_utf8("content")
    parsed = (
        exports.select(
            "file_id",
            is_large.alias("is_large"),
            is_invalid_utf8.alias("is_garbled"),
            lines.alias("lines"),
        )
        .withColumn(
            "header",
            coalesce(_parse_fields(get("lines", 0)), array().cast("array<string>")),
        )
        .withColumn("names", transform("header", normalize_header))
    )
    has_extra_fields = exists("lines", lambda line: field_count(line) > size("header"))
    has_bad_names = array_contains("names", "") | (
        size(array_distinct("names")) < size("names")
    )
    status = (
        when(
            array_contains("lines", _UNCLOSED_QUOTE_MARKER)
            | has_extra_fields
            | col("is_garbled"),
            "malformed",
        )
        .when(size("lines") < 2, "empty")
        .when(has_bad_names, "bad_names")
        .when(size(_missing_columns(required)) > 0, "missing_columns")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status)


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(rf"\G,({_FIELD_PATTERN})"), 1)


def _parse_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = replace(
            regexp_replace(field, f"^{_QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unquoted).otherwise(field)

    return transform(_extract_raw_fields(line), unquote)


def _missing_columns(required: Sequence[str]) -> Column:
    return array_except(lit(list(required)).cast("array<string>"), "names")
