"""Strict parsing of numeric strings in source data.

A plain cast is too permissive (``1.5d``, ``inf``, tabs around the digits), so the text is validated
against a regex first. Leading and trailing spaces are allowed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Round sums before comparing them, so that floating-point summation order cannot break a tie.
SUM_DECIMALS = 6
# Derived statistics are rounded to this many decimal places.
STATISTIC_DECIMALS = 9


def _as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return F.trim(text).rlike(rf"\A(?:{pattern})\z")


def is_integer(text: Column | str) -> Column:
    """Check whether the text consists of ASCII digits with an optional sign."""
    # Fast path that skips the regex for most years: four bytes that cast to >= 1000 must be digits.
    is_four_digits = (F.octet_length(text) == 4) & (
        _as_column(text).try_cast("int") >= 1000
    )
    return F.when(is_four_digits, True).otherwise(
        _matches_pattern(text, INTEGER_PATTERN)
    )


def is_decimal(text: Column | str) -> Column:
    """Check whether the text is a number with an optional sign, decimal point and exponent."""
    return _matches_pattern(text, DECIMAL_PATTERN)


def to_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse the text as an integer; null if it is invalid or overflows ``data_type``."""
    return F.when(is_integer(text), _as_column(text).try_cast(data_type))


def to_decimal(text: Column | str, *, allow_nan: bool = False) -> Column:
    """Parse a number such as ``+1.5`` or ``1.5E+00`` as a double; null if it is invalid.

    With ``allow_nan``, the string ``NaN`` is parsed as NaN instead of null.
    """
    pattern = f"{DECIMAL_PATTERN}|NaN" if allow_nan else DECIMAL_PATTERN
    return F.when(_matches_pattern(text, pattern), _as_column(text).try_cast("double"))


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change from ``previous`` to ``value``; null if the base is null or 0."""
    return F.try_divide((value.cast("double") - previous) * 100, previous)
