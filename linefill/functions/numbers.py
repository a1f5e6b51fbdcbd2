"""Strict number parsing and unit conversion constants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linefill.functions import ColumnOrName, as_column

BARRELS_PER_CUBIC_METRE = 6.2898
# Throughput files report volumes in thousands of cubic metres per day.
CUBIC_METRES_PER_SOURCE_UNIT = 1000

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal as a double, ignoring surrounding whitespace. Return null if it is invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal, and parse ``1e999`` as infinity.
    """
    value = _parse_double_strict(text, DECIMAL_PATTERN, plain_characters="-.0-9")
    # Infinity minus itself is NaN, so non-finite values become null.
    return F.nanvl(value - value + value, F.lit(None))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed ASCII integer, ignoring surrounding whitespace. Return null if it is invalid.

    The result is a double to avoid integer overflow on long inputs.
    """
    return _parse_double_strict(text, INTEGER_PATTERN, plain_characters="0-9")


def _parse_double_strict(
    text: ColumnOrName, pattern: str, plain_characters: str
) -> Column:
    """Cast text matching ``pattern`` to a double.

    Nearly all values contain only ``plain_characters``. These skip the pattern, as the cast alone is strict enough.
    """
    text = as_column(text)
    trimmed = F.regexp_extract(text, rf"(?U)^\s*+({pattern})\s*+\z", 1)
    return (
        F.when(text.rlike(rf"^[{plain_characters}]++\z"), text)
        .otherwise(trimmed)
        .try_cast("double")
    )
