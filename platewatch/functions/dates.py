"""Timezone-naive date and timestamp expressions, independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    datediff,
    get,
    lit,
    month,
    regexp_replace,
    sequence,
    to_date,
    transform,
    trunc,
    weekday,
    when,
    year,
)

from platewatch.functions.text import WHITESPACE_PATTERN, strip

MONTH_NAMES = "January February March April May June July August September October November December".split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = (
    _YEAR_PATTERN
    + r"-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?"
)
_SLASH_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/(" + _YEAR_PATTERN + ")"

# The source's placeholder date for permits that have not been inspected yet, in both date formats.
_PLACEHOLDER_DATE_PATTERN = "(?:1900-01-01|0?1/0?1/1900)"


def parse_timestamp(text: Column, keep_placeholder: bool = True) -> Column:
    """Parse `yyyy-MM-dd` (time optional) or `M/d/yyyy`, with or without padding. Return null otherwise.

    The format is detected per value, so a column may mix both. If `keep_placeholder` is false,
    timestamps on the placeholder date also become null.
    """
    guard = "" if keep_placeholder else f"(?!{_PLACEHOLDER_DATE_PATTERN})"
    slash_pattern = (
        rf"^{WHITESPACE_PATTERN}{guard}{_SLASH_DATE_PATTERN}{WHITESPACE_PATTERN}\z"
    )
    iso_text = (
        when(text.rlike(rf"^{guard}{_ISO_DATE_PATTERN}\z"), text)
        .when(
            text.rlike(
                rf"^{WHITESPACE_PATTERN}{guard}{_ISO_DATE_PATTERN}{WHITESPACE_PATTERN}\z"
            ),
            strip(text),
        )
        .when(
            text.rlike(slash_pattern), regexp_replace(text, slash_pattern, "$3-$1-$2")
        )
    )
    return iso_text.try_cast("timestamp_ntz")


def starts_with_placeholder(text: Column) -> Column:
    """Check whether the trimmed text starts with the placeholder date, even if the rest is malformed."""
    return text.rlike(f"^{WHITESPACE_PATTERN}{_PLACEHOLDER_DATE_PATTERN}")


def is_placeholder(text: Column) -> Column:
    """Check whether the text is a valid timestamp on the placeholder date (1900-01-01). Never returns null."""
    return coalesce(
        starts_with_placeholder(text) & parse_timestamp(text).isNotNull(), lit(False)
    )


def date_literal(value: date) -> Column:
    """Build a date literal, avoiding the Python and JVM time zone conversions that `lit` applies to dates."""
    return to_date(lit(value.isoformat()))


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date. `date_trunc` would return a timezone-aware timestamp."""
    return trunc(day_of(timestamp), "month")


def start_of_day(date_col: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return date_col.cast("timestamp_ntz")


def to_month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month index for range window frames and trends."""
    return year(date_col) * 12 + month(date_col)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(day_of(end), day_of(start))


def month_name(timestamp: Column | str) -> Column:
    """Return the full English month name."""
    return get(lit(MONTH_NAMES), month(timestamp) - 1)


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English weekday name."""
    return get(lit(WEEKDAY_NAMES), weekday(timestamp))


def month_sequence(start_month: Column, end_month: Column) -> Column:
    """Return an array of month start dates from `start_month` to `end_month`, inclusive."""
    offsets = sequence(lit(0), to_month_index(end_month) - to_month_index(start_month))
    return transform(offsets, lambda offset: add_months(start_month, offset))
