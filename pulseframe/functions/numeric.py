"""Numeric parsing, division and rounding helpers that never raise on invalid values."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric patterns, ASCII digits only. Possessive quantifiers keep matching time linear on long inputs.
INTEGER = r"[+-]?[0-9]++"
FIXED_POINT = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
DECIMAL = rf"{FIXED_POINT}(?:[eE]{INTEGER})?"

# Splits a double into high and low parts whose products with a low-precision number are exact (Dekker, 1971).
_SPLITTER = 2.0**27 + 1


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire ``text`` matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_decimal(text: Column, unreadable: Column | float = math.nan) -> Column:
    """Parse ``text`` as a double, ignoring surrounding whitespace. Nulls stay null; invalid text gives ``unreadable``.

    A plain cast would also accept ``50d``, ``NaN`` and ``Infinity``.
    """
    is_number = is_full_match(text, rf"\s*+{DECIMAL}\s*+")
    return F.when(is_number, text.try_cast("double")).when(text.isNotNull(), unreadable)


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), part), total)


def double_array(columns: Iterable[str]) -> Column:
    """Combine the named columns into one ``array<double>``."""
    return F.array(*columns).cast("array<double>")


def round_half_even(value: Column, digits: int) -> Column:
    """Round the exact binary value of a double to a small number of decimal places, matching Python's ``round``.

    ``bround`` uses the shortest decimal representation, so it treats 2.675 (actually 2.67499...) as a tie.
    This function breaks apparent ties using the rounding error of the scaling multiplication.
    """
    scale = 10.0**digits
    scaled = value * scale
    nearest = F.rint(scaled)
    high_part = value * _SPLITTER - (value * _SPLITTER - value)
    rounding_error = (high_part * scale - scaled) + (value - high_part) * scale
    tie_result = F.rint(scaled + F.signum(rounding_error) * 0.5)
    return F.when(F.abs(scaled - nearest) == 0.5, tie_result).otherwise(nearest) / scale
