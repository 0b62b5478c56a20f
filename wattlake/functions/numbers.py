"""Column helpers for numbers: strict text parsing, rounding, NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, an
# optional exponent. 'NaN', 'Infinity', hex and type suffixes are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(text: Column) -> Column:
    """Text trimmed of spaces and parsed as a decimal number, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.when(~F.isnan(col), col)


def round_to(col: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals (the usual report rounding)."""
    return F.round(col, digits)


def zero_to_null(col: Column) -> Column:
    return F.when(col != 0, col)
