"""Readers for a CSV file, or a folder of CSV files that share one header."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    contains,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
)

from platewatch.errors import DataError
from platewatch.functions.rows import column
from platewatch.functions.text import WHITESPACE_CHARS
from platewatch.operators.columns import nullify_missing_values
from platewatch.operators.joins import salted_lookup_join
from platewatch.operators.profiling import infer_types
from platewatch.sources.csv_exports import ends_in_quotes, field_count
from platewatch.sources.file_order import SOURCE_FILE_COLUMN, number_rows_in_file_order
from platewatch.storage.workspace import materialize
from platewatch.storage.writers import CSV_DIALECT

_CORRUPT_RECORD_COLUMN = "text of an uneven record"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files known to be well-formed, with all values as strings exactly as they were written.

    Padding, leading zeros and line breaks inside quotes are preserved. Only an empty field becomes null.
    """
    return spark.read.options(**CSV_DIALECT, multiLine=True).csv(path)


def read_csv_validated(spark: SparkSession, path: str) -> DataFrame:
    """Read external files as `read_csv` does, adding a `row_seq` ordered by file path and position in the file.

    Raises `DataError` naming the file if a value would be lost or misaligned because of an unclosed quote,
    a record longer than the header, or a header that differs from the other files'. Short records are allowed.
    """
    if unclosed := _files_with_unclosed_quotes(spark, path).first():
        raise DataError(f"{unclosed.file} has a quote that is never closed")
    # Omit lineSep so that Spark detects each file's line separator.
    dialect = {
        name: value for name, value in CSV_DIALECT.items() if name != "lineSep"
    } | {"multiLine": True}
    schema = spark.read.options(**dialect).csv(path).schema
    column_count = len(schema)
    reader = spark.read.options(
        **dialect, enforceSchema=False, unescapedQuoteHandling="RAISE_ERROR"
    )
    scan = reader.csv(
        path,
        schema.add(_CORRUPT_RECORD_COLUMN, "string"),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    try:
        rows = number_rows_in_file_order(scan)
    except Py4JJavaError as error:
        if error_match := re.search(
            r"(?s)while reading file (\S+)\.\s.*?Caused by: [\w.]+: (.*?)\n\tat ",
            str(error),
        ):
            raise DataError(
                f"{error_match[1]} cannot be read: {error_match[2][:1000]}"
            ) from error
        raise
    rows_with_extra_fields = rows.filter(
        field_count(btrim(column(_CORRUPT_RECORD_COLUMN), lit("\r\n"))) > column_count
    )
    if invalid_row := rows_with_extra_fields.select(column(SOURCE_FILE_COLUMN)).first():
        raise DataError(
            f"{invalid_row[0]} has a record with more than the {column_count} fields of its header"
        )
    return rows.drop(_CORRUPT_RECORD_COLUMN, SOURCE_FILE_COLUMN)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read with missing values as null, casting each column to bigint or double if all its values fit.

    Types are inferred in one pass over all rows. Spark's schema inference would treat a numeric
    column as a string if it contained a single 'N/A'.
    """
    untyped = nullify_missing_values(read_csv(spark, path))
    numeric_types = {
        name: dtype
        for name, dtype in infer_types(untyped).items()
        if dtype in ("bigint", "double")
    }
    padding = lit(WHITESPACE_CHARS)
    return untyped.withColumns(
        {
            name: btrim(column(name), padding).cast(dtype)
            for name, dtype in numeric_types.items()
        }
    )


def _files_with_unclosed_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Find files with an unclosed quote, after which Spark would silently read the rest as one value.

    Most lines with quotes end in the same quote state regardless of their starting state. A file's final
    state therefore follows from its last such line and the number of later lines that toggle the state.
    """
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    lines = spark.read.text(path, lineSep="\n").filter(contains("value", lit('"')))
    lines = materialize(
        lines.select(
            col("_metadata.file_path").alias("file"),
            position.alias("place"),
            ends_in_quotes(col("value")).alias("from_outside"),
            ends_in_quotes(concat(lit('"'), "value")).alias("from_inside"),
        )
    )
    state_resets = lines.filter("from_outside = from_inside").groupBy("file")
    state_resets = state_resets.agg(F.max(struct("place", "from_inside")).alias("last"))
    trailing_lines = salted_lookup_join(
        lines, state_resets, ["file"], ["place"]
    ).filter("last IS NULL OR place >= last.place")
    return (
        trailing_lines.groupBy("file")
        .agg(count_if("from_outside").alias("changes"))
        .filter("changes % 2 = 1")
    )
