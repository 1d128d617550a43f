"""String expressions for trimming, missing values, case conversion and column name normalization."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    upper,
    when,
)

# Characters to trim: Unicode whitespace and the four ASCII separator control characters.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"

# Missing-value tokens that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Used to skip the token lookup for longer values, such as free text.
MAX_MISSING_TOKEN_LENGTH = max(map(len, MISSING_TOKENS))

_CASED_CHAR_CLASSES = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_NAME_SEPARATOR_PATTERN = f"[{WHITESPACE_CHARS}]+"
_INVALID_NAME_CHAR_PATTERN = "[^a-z0-9_]"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace. Spark's `trim` only removes ASCII spaces.

    Most values start and end with visible ASCII characters and take a fast path, since that check
    is four times faster than trimming.
    """
    return when(text.rlike(r"(?s)^[!-~](?:.*[!-~])?\z"), text).otherwise(
        btrim(text, lit(WHITESPACE_CHARS))
    )


def null_if_in(text: Column, tokens: Iterable[str]) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    return when(~text.isin(*tokens), text)


def is_present(text: Column) -> Column:
    """Check that the text is not a missing-value token. Matching is case-sensitive and does not trim."""
    return (octet_length(text) > MAX_MISSING_TOKEN_LENGTH) | ~text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(is_present(text), text)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"\p{IsWhite_Space}+", " ")


def match_key(text: Column) -> Column:
    """Normalize a name for matching by trimming, uppercasing and collapsing whitespace."""
    return collapse_whitespace(upper(strip(text)))


def title_case(text: Column) -> Column:
    """Title-case each run of cased letters, so that 'not-critical' gives 'Not-Critical' and 'ßa' gives 'Ssa'.

    `initcap` starts a word only after a space, so text with other separators is cut into runs first.
    """
    tokens = regexp_extract_all(
        text, lit(f"[{_CASED_CHAR_CLASSES}]+|[^{_CASED_CHAR_CLASSES}]+"), 0
    )
    title_cased = array_join(transform(tokens, lambda token: initcap(token)), "")
    return when(text.rlike(r"^[A-Za-z ]*+\z"), initcap(text)).otherwise(title_cased)


def words(text: Column) -> Column:
    """Tokenize the text into lowercase alphanumeric words, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def normalize_name(name: str) -> str:
    """A column name in snake case: ' INSPECTION  DATE ' gives 'inspection_date', 'Zip-Code' 'zipcode'."""
    return re.sub(
        _INVALID_NAME_CHAR_PATTERN,
        "",
        re.sub(_NAME_SEPARATOR_PATTERN, "_", name.strip(WHITESPACE_CHARS).lower()),
    )


def normalize_header(name: Column) -> Column:
    """Apply the `normalize_name` rules to a column of names, such as headers read from multiple files."""
    return regexp_replace(
        regexp_replace(lower(strip(name)), _NAME_SEPARATOR_PATTERN, "_"),
        _INVALID_NAME_CHAR_PATTERN,
        "",
    )
