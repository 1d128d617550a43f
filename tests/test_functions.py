"""Tests for scalar column functions against hand-computed results and their Python equivalents."""

import sys
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col

from platewatch.functions import dates, numbers, text
from platewatch.functions.rows import row_digest
from platewatch.plans import cleaning
from tests.builders import make_df
from tests.compare import collect_rows

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
number_texts = st.from_regex(
    r"[+-]?([0-9]{1,21}\.?|[019]{0,3}\.[005]{1,45})([eE][+-]?[0-9]{1,2})?",
    fullmatch=True,
)


@pytest.fixture(scope="module")
def apply(strained) -> Callable:
    def evaluate(
        function: Callable[[Column], Column], values, dtype=pa.string()
    ) -> list:
        df = make_df(strained, value=pa.array(list(values), dtype))
        return [row[0] for row in collect_rows(df.select(function(col("value"))))]

    return evaluate


CASES = {
    "borough": (
        cleaning.clean_borough,
        {
            " bronx": "BRONX",
            "0.0": "UNKNOWN",
            "none": "UNKNOWN",
            None: "UNKNOWN",
            "n/a": "UNKNOWN",
            "00": "00",
        },
    ),
    "label": (
        cleaning.clean_label,
        {
            "\tThai\xa0": "Thai",
            "a  b": "a  b",
            "NAN": None,
            " nan": None,
            "NONE": "NONE",
            " NA": "NA",
            " ": None,
        },
    ),
    "postal code": (
        cleaning.clean_postal_code,
        {"01101": "01101", "0.0": None, " N/A ": None, "10001.0": "10001.0"},
    ),
    "flag": (
        cleaning.clean_flag,
        {
            "NOT CRITICAL": "Not Critical",
            "not-critical": "Not-Critical",
            "éA2b": "Éa2B",
            None: None,
            " ": "",
        },
    ),
    "missing": (
        text.null_if_missing,
        {"NA": None, "#N/A N/A": None, "": None, " NA": " NA", "NONE": "NONE"},
    ),
    "integer": (
        numbers.to_integer,
        {
            "012": 12,
            "12.": 12,
            "1e2": 100,
            " -1\xa0": -1,
            "0e999999999999": 0,
            "-9223372036854775808.0": -(2**63),
        }
        | dict.fromkeys(
            [
                "12.5",
                "12d",
                "inf",
                "1,5",
                "٣",
                "9223372036854775808",
                "1e-999999999",
                "1e999999999",
                ".",
            ]
        ),
    ),
    "score outcome": (
        cleaning.score_outcome,
        {
            "12.0": "ok",
            "N/A": "missing",
            None: "missing",
            " ": "not_number",
            "12d": "not_number",
            ".5": "not_whole",
        },
    ),
    "zero": (
        numbers.is_zero,
        {
            "0": True,
            " 00 ": True,
            "-.0e9": True,
            "0.1": False,
            "1e-999": False,
            None: None,
        },
    ),
    "timestamp": (
        dates.parse_timestamp,
        dict.fromkeys(
            ["2024-01-05T00:00:00.000", "01/05/2024", "\u20031/5/2024\n", "2024-01-05"],
            datetime(2024, 1, 5),
        )
        | {
            "2011-12-30 23:59:59.000001": datetime(2011, 12, 30, 23, 59, 59, 1),
            "1/1/0001": datetime(1, 1, 1),
        }
        | {"1582-10-10": datetime(1582, 10, 10), "1900-01-01": datetime(1900, 1, 1)}
        | dict.fromkeys(
            [
                "2023-02-30",
                "31/12/2023",
                "0000-01-01",
                "2024-1-5",
                "2024",
                "2024-01-05T24:00:00",
            ]
        )
        | dict.fromkeys(
            [
                "2024-01-05T10:00",
                "2024-01-05T10:00:60",
                "2024-01-05T10:00:00Z",
                "1/5/24",
                None,
            ]
        ),
    ),
    "inspection date": (
        cleaning.CLEANING_RULES["inspection_date"],
        {
            "1900-01-01 08:00:00": None,
            " 01/1/1900": None,
            "1900-01-02": datetime(1900, 1, 2),
        },
    ),
    "placeholder": (
        dates.is_placeholder,
        {
            " 1/1/1900": True,
            "1900-01-01T08:00:00": True,
            "1900-01-01x": False,
            "11/1/1900": False,
            None: False,
        },
    ),
    "match key": (text.match_key, {" Straße\t\xa0Nord ": "STRASSE NORD"}),
}


@pytest.mark.parametrize("name", CASES)
def test_scalar_function_returns_expected_values(apply, name):
    function, expected = CASES[name]
    assert dict(zip(expected, apply(function, expected))) == expected


def test_whitespace_chars_match_python_isspace():
    assert set(text.WHITESPACE_CHARS) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


@few_large_examples
@given(st.lists(st.text(text.WHITESPACE_CHARS + "aZé_-9\u200b😀"), min_size=100))
def test_strip_and_header_normalization_match_python(apply, values):
    assert apply(text.strip, values) == [value.strip() for value in values]
    names = apply(text.normalize_header, values)
    assert (
        names
        == list(map(text.normalize_name, values))
        == list(map(text.normalize_name, names))
    )


@few_large_examples
@given(st.lists(number_texts, min_size=60))
def test_parses_numbers_without_precision_loss(apply, values):
    decimals = list(map(Decimal, values))
    integers = [
        int(x) if x == int(x) and -(2**63) <= x < 2**63 else None for x in decimals
    ]
    assert apply(numbers.to_integer, values) == integers
    numeric_keys = list(
        zip(apply(numbers.to_double, values), apply(numbers.long_digits, values))
    )
    assert (
        len(set(numeric_keys))
        == len(set(decimals))
        == len(set(zip(numeric_keys, decimals)))
    )


def test_rounding_matches_numpy(apply):
    values = np.arange(40_000) / 400
    assert (
        apply(lambda x: numbers.round_half_even(x, 2), values, pa.float64())
        == values.round(2).tolist()
    )


def test_date_functions_ignore_session_time_zone(apply):
    skipped_day = [datetime(2011, 12, 30, 23, 30)]
    parts = [
        apply(part, skipped_day, pa.timestamp("us"))
        for part in (dates.weekday_name, dates.month_name)
    ]
    assert parts == [["Friday"], ["December"]]
    assert apply(dates.day_of, skipped_day, pa.timestamp("us")) == [date(2011, 12, 30)]


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    df = make_df(
        spark,
        a=["ab", "a", None, "", "null", "ab", 'a","b'],
        b=["", "b", "ab", "ab", "ab", None, None],
    )
    assert df.select(row_digest(["a", "b"])).distinct().count() == 7


def test_title_case_follows_the_full_unicode_rules(apply):
    flags = [
        "ßa",
        "ǆ",
        "aǅ",
        "中a",
        "aאb",
        "ﬁN",
        "ΟΔΟΣ",
        "ΑΣ",
        "aİ",
        "e\u0301a",
        "ªB",
        "o'NEIL\tx",
        "ŉa",
        "ⅷa",
    ]
    assert apply(text.title_case, flags) == [flag.title() for flag in flags]
