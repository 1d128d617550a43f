"""Numeric parsing and report arithmetic. These expressions never raise on any input value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    octet_length,
    regexp_replace,
    rint,
    try_divide,
    when,
)

from platewatch.functions.text import WHITESPACE_PATTERN, strip

_EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"^{WHITESPACE_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++){_EXPONENT_PATTERN}{WHITESPACE_PATTERN}\z"
_ZERO_PATTERN = rf"^{WHITESPACE_PATTERN}[+-]?(?:0++\.?0*+|\.0++){_EXPONENT_PATTERN}{WHITESPACE_PATTERN}\z"
_INTEGER_PATTERN = rf"^{WHITESPACE_PATTERN}[+-]?[0-9]++{WHITESPACE_PATTERN}\z"


def is_number(text: Column) -> Column:
    """Check whether the trimmed text is a decimal number. Unlike a cast, this rejects '12d' and 'inf'."""
    return text.rlike(_NUMBER_PATTERN)


def is_zero(text: Column) -> Column:
    """Check whether the text represents zero, such as '0', '00' or '0.0'."""
    return text.rlike(_ZERO_PATTERN)


def is_integer_literal(text: Column) -> Column:
    """Check whether the trimmed text is an optionally signed string of digits that fits in a bigint."""
    return text.rlike(_INTEGER_PATTERN) & (
        (octet_length(text) <= 18) | strip(text).try_cast("bigint").isNotNull()
    )


def to_double(text: Column) -> Column:
    """Parse the text as a double, returning null if it is not numeric."""
    return when(is_number(text), strip(text).try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse integer-valued text ('012', '12.0', '1e2') as a bigint, returning null otherwise.

    Values that have any fractional part or overflow 64 bits become null rather than being rounded or clamped.
    """
    trimmed = strip(text)
    in_range = F.abs(to_double(text)).between(0.5, 1e19)
    rounded = when(in_range, trimmed.try_cast("decimal(20,0)").try_cast("bigint"))
    # Rounding is lossless if and only if the significant digits are unchanged.
    is_integral = _significant_digits(trimmed) == _significant_digits(
        rounded.cast("string")
    )
    return (
        when(text.rlike(r"^[0-9]{1,18}\z"), text.cast("bigint"))
        .when(is_zero(text), lit(0))
        .when(is_integral, rounded)
    )


def long_digits(text: Column) -> Column:
    """Return the significant digits of a number that exceeds double precision (15 digits), otherwise null.

    Two numbers are equal if both this result and their double values match.
    """
    digits = _significant_digits(text)
    return when((octet_length(text) > 15) & (length(digits) > 15), digits)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `(numerator / denominator) * 100`, or null if `denominator` is zero."""
    return try_divide(numerator, denominator) * 100


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double to `decimals` places by scaling, rounding half to even and scaling back.

    This matches NumPy. Spark's `round` and `bround` use the double's decimal representation
    and produce a different last digit for values such as 10.075.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, r"(?s)[eE].*|[^0-9]", ""), lit("0"))
