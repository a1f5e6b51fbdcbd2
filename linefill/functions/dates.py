"""Parsing of source date formats. All expressions use UTC, regardless of the session time zone.

The largest expressions take a column name and are cached, since building one costs a thousand calls into the JVM.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from linefill.functions import ColumnOrName, as_column
from linefill.functions.numbers import DECIMAL_PATTERN, parse_number
from linefill.functions.text import normalize_whitespace

SECONDS_PER_DAY = 86_400
# Spreadsheet serial dates count days from 1899-12-30, so 1970-01-01 is day 25569.
UNIX_EPOCH_SERIAL = 25_569
# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Patterns for dates embedded in free text: 2026-9-5, September 5, 2026 and 5 September 2026.
NUMERIC_DATE_PATTERN = r"[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"
MONTH_FIRST_PATTERN = r"(?<![A-Za-z])[A-Za-z]++ [0-9]{1,2},? [0-9]{4}"
DAY_FIRST_PATTERN = r"[0-9]{1,2} [A-Za-z]++ [0-9]{4}"
REPORT_DATE_PATTERNS = (NUMERIC_DATE_PATTERN, MONTH_FIRST_PATTERN)
UPDATE_DATE_PATTERNS = (*REPORT_DATE_PATTERNS, DAY_FIRST_PATTERN)

# Capture groups: date, hour, minute, second, offset sign, offset hour, offset minute.
ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?"
    r"(?:Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?\z"
)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month number for use in month arithmetic and window range frames."""
    return F.year(date) * 12 + F.month(date)


def days_in_month(date: ColumnOrName) -> Column:
    """Return the number of days in the date's month, accounting for leap years."""
    return F.dayofmonth(F.last_day(date))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date formatted exactly as ``2026-09-05`` or ``2026-9-5``, or return null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )


def parse_month_name(name: ColumnOrName) -> Column:
    """Map a full English month name (case-insensitive) to 1-12, or 0 if unrecognized."""
    return F.find_in_set(F.lower(name), F.lit(",".join(MONTH_NAMES)))


def parse_month_abbreviation(name: ColumnOrName) -> Column:
    """Map a three-letter English month abbreviation (case-insensitive) to 1-12, or 0 if unrecognized."""
    return F.find_in_set(
        F.lower(name), F.lit(",".join(month[:3] for month in MONTH_NAMES))
    )


def parse_day_serial(text: ColumnOrName) -> Column:
    """Convert a spreadsheet serial date (1 to 99999) to days since the Unix epoch, or null if it is invalid.

    The fractional part is the time of day.
    """
    serial = parse_number(text)
    is_numeric = as_column(text).rlike(rf"(?U)^\s*+{DECIMAL_PATTERN}\s*+\z")
    return F.when(is_numeric & serial.between(1, 99_999), serial - UNIX_EPOCH_SERIAL)


@cache
def parse_month_label(name: str) -> Column:
    """Parse a label like ``Jan-25`` or a serial date to the first day of its month, or null if it is invalid."""
    label = F.col(name)
    year = F.substring(label, 5, 2)
    century = F.when(year >= str(CENTURY_PIVOT), "19").otherwise("20")
    iso_text = F.format_string(
        "%s%s-%d-1", century, year, parse_month_abbreviation(F.substring(label, 1, 3))
    )
    serial_month = F.trunc(
        F.date_from_unix_date(F.floor(parse_day_serial(label))), "month"
    )
    return F.when(
        label.rlike(r"^[A-Za-z]{3}-[0-9]{2}\z"), iso_text.try_cast("date")
    ).otherwise(serial_month)


@cache
def parse_report_date(name: str) -> Column:
    """Parse a report cell to a timestamp. Accepts serial dates, ISO timestamps, plain dates and dates in free text."""

    def parse(text: Column) -> Column:
        serial_timestamp = F.timestamp_seconds(
            F.round(parse_day_serial(text) * SECONDS_PER_DAY)
        )
        return F.coalesce(
            serial_timestamp, _parse_date_text(text, REPORT_DATE_PATTERNS)
        )

    return _evaluate_once(_normalize_date_text(name), parse)


@cache
def parse_update_date(name: str) -> Column:
    """Parse an update label to a timestamp.

    Unlike ``parse_report_date``, this rejects serial dates and accepts day-first dates in free text.
    """
    return _evaluate_once(
        _normalize_date_text(name),
        lambda text: _parse_date_text(text, UPDATE_DATE_PATTERNS),
    )


def contains_update_date(text: ColumnOrName) -> Column:
    """Check whether the text contains a date pattern, even if the date itself is invalid."""
    return _normalize_date_text(text).rlike("|".join(UPDATE_DATE_PATTERNS))


def _normalize_date_text(text: ColumnOrName) -> Column:
    return F.regexp_replace(
        normalize_whitespace(text), r"(?i)\b([0-9]{1,2})(?:st|nd|rd|th)\b", "$1"
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return F.get(F.transform(F.array(value), func), 0)


def _parse_date_text(text: Column, patterns: Sequence[str]) -> Column:
    candidates = F.array(
        text, *(F.regexp_extract(text, pattern, 0) for pattern in patterns)
    )
    first_valid_date = F.get(
        F.array_compact(F.transform(candidates, _parse_plain_date)), 0
    )
    return F.coalesce(_parse_iso_timestamp(text), utc_midnight(first_valid_date))


def _parse_plain_date(text: Column) -> Column:
    month_first = F.regexp_replace(
        text, r"^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})\z", "$2 $1, $3"
    )
    month_name, day, year = (
        F.get(F.split(month_first, ",? "), index) for index in range(3)
    )
    iso_from_name = F.concat_ws(
        "-",
        year,
        F.greatest(parse_month_name(month_name), parse_month_abbreviation(month_name)),
        day,
    )
    hyphenated = F.regexp_replace(text, r"^([0-9]+)/([0-9]+)/", "$1-$2-")
    return parse_iso_date(
        F.when(
            month_first.rlike(r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"), iso_from_name
        ).otherwise(hyphenated)
    )


def _parse_iso_timestamp(text: Column) -> Column:
    def extract_int(group: int) -> Column:
        return F.lpad(
            F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, group), 2, "0"
        ).cast("int")

    midnight_seconds = F.unix_seconds(
        utc_midnight(parse_iso_date(F.substring(text, 1, 10)))
    )
    offset_sign = F.when(
        F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 5) == "-", -1
    ).otherwise(1)
    utc_minutes = (
        extract_int(2) * 60
        + extract_int(3)
        - offset_sign * (extract_int(6) * 60 + extract_int(7))
    )
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.timestamp_seconds(midnight_seconds + utc_minutes * 60 + extract_int(4)),
    )
