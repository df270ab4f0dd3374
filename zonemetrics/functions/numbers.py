"""Ratios, number parsing, and number formatting for cache keys and histogram labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    substring_index,
    try_divide,
    when,
)

from zonemetrics.functions import ColumnOrName, as_column

_JSON_NUMBER = r"\A\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\z"

# A double needs at most 17 significant digits to round-trip. A representation with fewer than 15 digits
# equals the 15-digit one with trailing zeros removed.
_DIGITS_TO_TRY = (1, 15, 16, 17)
_MAX_ZEROS = 324


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a JSON number as a double, ignoring surrounding whitespace; null if invalid or not finite."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_JSON_NUMBER) & (F.abs(number) < float("inf")), number)


def format_plain_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest round-trip decimal without an exponent, e.g. 1.0, 0.0005, -0.2.

    Casting is much cheaper than formatting, so it is used for the range where it produces no exponent.
    """
    scientific = _format_scientific(value)
    zeros = lit("0" * _MAX_ZEROS)
    padded = concat(zeros, regexp_replace(scientific, r"\A-|\.|e.*", ""), zeros)
    exponent = substring_index(scientific, "e", -1).try_cast("int")
    padded_decimal = overlay(padded, lit("."), exponent + _MAX_ZEROS + 2, 0)
    sign = when(value < 0, "-").otherwise("")
    formatted = concat(
        sign, regexp_extract(padded_decimal, r"0*(\d+\.\d(\d*[1-9])?)", 1)
    )
    return when(
        (value == 0) | F.abs(value).between(1e-3, 1e6), value.cast("string")
    ).otherwise(formatted)


def compact_text(value: Column) -> Column:
    """Format like :func:`format_plain_decimal`, but with an exponent for magnitudes below 0.0001, e.g. 9.5e-05."""
    use_scientific = (value != 0) & (F.abs(value) < 1e-4)
    return when(
        use_scientific, regexp_replace(_format_scientific(value), r"\.?0*e", "e")
    ).otherwise(format_plain_decimal(value))


def format_whole_number(value: Column) -> Column:
    """Format a whole number of any magnitude without a fractional part or exponent."""
    formatted = substring_index(format_plain_decimal(value.cast("double")), ".", 1)
    return when(
        F.abs(value.cast("double")) < 2**53, value.cast("long").cast("string")
    ).otherwise(formatted)


def _format_scientific(value: Column) -> Column:
    """Format ``value`` in the shortest round-trip scientific notation, e.g. 1.5e+00; trailing zeros may remain."""
    candidates = [format_string(f"%.{digits - 1}e", value) for digits in _DIGITS_TO_TRY]
    return coalesce(
        *[when(text.try_cast("double") == value, text) for text in candidates]
    )
